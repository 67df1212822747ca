"""Dashboard panels against DuckDB statements of the same results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelane.plans import dashboard as d
from carelane.operators import dashboard as ops
from tests.oracle import assert_same, duck

PANELS = [
    ("count_by_race", False), ("count_by_gender", False), ("count_by_age", True),
    ("count_by_insulin", False), ("avg_stay_by_race", False), ("medication_usage", True),
    ("top_diagnoses", True), ("total_encounters", False), ("readmission_rate", False),
    ("mean_probability", False), ("outcomes_by_race", False), ("outcomes_by_age", True),
    ("recent_positives", True), ("recent_positives_30h", False), ("readmissions_over_time", True),
    ("daily_readmissions_30d", True), ("distinct_patients", False), ("duplicate_scored_rows", False),
    ("readmission_rate_by_discharge", False), ("score_drift", True),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,ordered", PANELS)
def test_panel_matches_sql(spark, data_root, folder_name, name, ordered):
    folder = f"{data_root}/{folder_name}"
    got = getattr(d, name)(spark, folder)
    assert_same(got, duck(folder), getattr(d, f"{name.upper()}_SQL"), ordered=ordered)


def test_readmission_rate_counts_sentinels(spark):
    df = spark.createDataFrame([(1,), (1,), (0,), (-1,)], "prediction int")
    assert ops.readmission_rate(df).first()[0] == 25.0


def test_empty_table(spark):
    df = spark.createDataFrame([], "prediction int, proba_1 float, timestamp timestamp, patient_nbr long")
    assert ops.readmission_rate(df).first()[0] is None
    assert ops.mean_probability(df).first()[0] is None
    assert ops.total_encounters(df).first()[0] == 0
    assert ops.approx_distinct_patients(df).first()[0] == 0
    assert ops.daily_readmissions(df).count() == 0


def test_approx_distinct_within_bounds(spark, sf_small):
    scored = spark.read.parquet(f"{sf_small}/scored_encounters.parquet")
    exact = ops.distinct_patients(scored).first()[0]
    approx = ops.approx_distinct_patients(scored).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    small = spark.range(0, 99).union(spark.range(0, 99)).withColumnRenamed("id", "patient_nbr")
    assert ops.approx_distinct_patients(small).first()[0] == 99


def test_daily_calendar_fills_empty_days(spark):
    rows = [(dt.datetime(2025, 3, 1, 12), 1), (dt.datetime(2025, 3, 3, 1), -1), (dt.datetime(2025, 3, 3, 2), 0)]
    df = spark.createDataFrame(rows, "timestamp timestamp, prediction int")
    out = ops.daily_readmissions(df, days=4).collect()
    assert [r.day for r in out] == [dt.date(2025, 2, 28), dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)]
    assert [(r.readmissions, r.unscored, r.total) for r in out] == [(0, 0, 0), (1, 0, 1), (0, 0, 0), (0, 1, 2)]


def test_medication_panel_is_one_scan(spark, sf_small):
    plan = ops.medication_usage(spark.read.parquet(f"{sf_small}/scored_encounters.parquet"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan") == 1 or text.count("Scan parquet") == 1
