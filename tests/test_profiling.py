"""Profiling, label audits and diagnosis grouping."""

import pytest
from carelane.plans import profiling as pp
from tests.oracle import assert_same, duck

JOBS = [
    ("missing_ratio", False), ("sparse_columns", False), ("describe_numeric", False), ("sample_head", True),
    ("class_balance", True), ("null_label_audit", False), ("feedback_label_audit", False),
    ("group_diagnoses", False), ("strict_diagnosis_check", False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,ordered", JOBS)
def test_job_matches_sql(spark, data_root, folder_name, name, ordered):
    folder = f"{data_root}/{folder_name}"
    assert_same(getattr(pp, name)(spark, folder), duck(folder), getattr(pp, f"{name.upper()}_SQL"), ordered=ordered)


def test_sparse_columns_on_tables(spark, sf_small):
    names = {r.column_name for r in pp.sparse_columns(spark, sf_small).collect()}
    assert names == {"weight", "payer_code", "medical_specialty", "max_glu_serum", "a1c_result"}


def test_approx_quartiles_rank_error(spark, sf_small):
    import duckdb
    exact = {r.column_name: r for r in pp.describe_numeric(spark, sf_small).collect()}
    approx = {r.column_name: r for r in pp.approx_quartiles(spark, sf_small).collect()}
    con = duckdb.connect()
    for name, row in approx.items():
        vals = sorted(v for (v,) in con.execute(
            f"SELECT {name} FROM '{sf_small}/encounter_history.parquet' WHERE {name} IS NOT NULL").fetchall())
        n = len(vals)
        assert (row["count"], row.min, row.max) == (exact[name]["count"], exact[name].min, exact[name].max)
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks, (name, q)
            target = p * (n - 1)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n
