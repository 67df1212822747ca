"""Scaler, encoder, feature assembly and the split."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from carelane.operators import features as fe
from carelane.plans import features as pf
from carelane.schema import FEATURES, SCALED_FEATURES, TEXT_FEATURES
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["fit_standard_scaler", "fit_ordinal_encoder"])
def test_fit_matches_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    assert_same(getattr(pf, name)(spark, folder), duck(folder), getattr(pf, f"{name.upper()}_SQL"))


def test_population_deviation(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 3, 4)], "time_in_hospital int")
    row = fe.fit_standard_scaler(df, ["time_in_hospital"]).first()
    assert row.mean == 2.5 and row.std == pytest.approx(1.118034, rel=1e-6)


def test_encoder_order(spark):
    df = spark.createDataFrame([(v,) for v in ("unknown", "Up", "No", "Down", "Steady", "Asian", None)], "metformin string")
    rows = sorted(fe.fit_ordinal_encoder(df, ["metformin"]).collect(), key=lambda r: r.code)
    assert [r.category for r in rows] == ["Asian", "Down", "No", "Steady", "Up", "unknown"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_assemble_against_python(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = pf.assemble_features(spark, folder).collect()
    con = duckdb.connect()
    cols = ["patient_nbr"] + FEATURES + ["readmitted"]
    rows = con.execute(f"SELECT {', '.join(cols)} FROM '{folder}/readmission_history.parquet'").fetchall()
    data = [dict(zip(cols, r)) for r in rows]
    stats = {}
    for c in SCALED_FEATURES:
        xs = [float(d[c] or 0) for d in data]
        mean = sum(xs) / len(xs)
        stats[c] = (mean, math.sqrt(sum((x - mean) ** 2 for x in xs) / len(xs)))
    cats = {c: sorted({d[c] if d[c] is not None else "unknown" for d in data}) for c in TEXT_FEATURES}

    def vec(d):
        out = []
        for c in FEATURES:
            if c in TEXT_FEATURES:
                out.append(float(cats[c].index(d[c] if d[c] is not None else "unknown")))
            elif c in stats:
                m, s = stats[c]
                out.append(0.0 if s == 0 else (float(d[c] or 0) - m) / s)
            else:
                out.append(float(d[c] or 0))
        return out

    want = sorted((d["patient_nbr"] or -1, d["readmitted"], tuple(round(x, 9) for x in vec(d)))
                  for d in data if d["readmitted"] in (0, 1))
    have = sorted((r.patient_nbr or -1, r.readmitted, tuple(round(x, 9) for x in r.features)) for r in got)
    assert have == want


def test_split_share_and_stability(spark, sf_small):
    split = pf.train_test_split(spark, sf_small)
    n = split.count()
    test = split.filter(F.col("split") == "test").count()
    assert abs(test / n - 0.3) <= 0.05
    again = pf.train_test_split(spark, sf_small).repartition(7)
    assert split.exceptAll(again).count() == 0
    sizes = {r.split: (r.rows, r.features) for r in pf.split_sizes(spark, sf_small).collect()}
    assert sizes["train"][0] + sizes["test"][0] == n and sizes["test"][1] == 41


def test_split_and_features_do_not_depend_on_partitioning(spark, sf_small):
    history = spark.read.parquet(f"{sf_small}/readmission_history.parquet")
    first, *others = [sorted(map(str, fe.train_test_split(history.repartition(n, "age")).collect())) for n in (1, 3, 8)]
    assert all(other == first for other in others)
