"""The monthly backtest learns only from what was known, and counts every stay once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelane.operators import backtest
from carelane.sources.tables import read_table


def test_a_stay_is_known_thirty_days_later(spark):
    times = ["2025-01-02 00:00:00", "2025-01-02 00:00:01", "2025-01-30 00:00:00", "2025-03-02 00:00:00", "2025-12-31 23:00:00"]
    rows = spark.createDataFrame([(dt.datetime.fromisoformat(t),) for t in times], "at timestamp")
    got = [str(r[0]) for r in rows.select(backtest.first_model_month(F.col("at"))).collect()]
    # 30 days after 2 January is exactly 1 February
    assert got == ["2025-02-01", "2025-03-01", "2025-03-01", "2025-04-01", "2026-02-01"]


@pytest.fixture(scope="module")
def history(spark, sf_small):
    return read_table(spark, sf_small, "dated_history").where("discharge_ts < '2025-06-01'").cache()


def test_counts_match_a_plain_loop_and_later_months_change_nothing(spark, history):
    got = backtest.backtest_by_month(backtest.labelled_stays(history).cache()).orderBy("month").collect()
    stays = {r.encounter_id: r for r in history.collect() if r.readmitted in (0, 1) and r.discharge_ts}
    want = []
    for month in (dt.datetime(2025, m, 1) for m in range(1, 6)):
        known = [r for r in stays.values() if r.discharge_ts + dt.timedelta(days=30) <= month]
        judged = [r for r in stays.values() if (r.discharge_ts.year, r.discharge_ts.month) == (month.year, month.month)]
        if judged and {r.readmitted for r in known} == {0, 1}:
            want.append((month.date(), len(known), len(judged)))
    assert [(r.month, r.train_rows, r.test_rows) for r in got] == want and len(want) >= 3
    assert got[0].auc_before is None and all(0 <= r.auc_before <= 1 for r in got[1:])
    later = F.col("discharge_ts") >= "2025-05-01"
    changed = history.withColumn("readmitted", F.when(later, 1 - F.col("readmitted")).otherwise(F.col("readmitted"))) \
                     .withColumn("race", F.when(later, F.lit("a new value")).otherwise(F.col("race")))
    again = backtest.backtest_by_month(backtest.labelled_stays(changed).cache()).orderBy("month").collect()
    for a, b in zip(got[:-1], again[:-1]):
        assert tuple(a)[:3] == tuple(b)[:3] and tuple(a)[3:8] == pytest.approx(tuple(b)[3:8])
    assert again[-1].test_rows == got[-1].test_rows  # stays with a new category are scored too


def test_nothing_to_learn_from(spark, history):
    one_label = backtest.labelled_stays(history.where("readmitted = 0"))
    assert backtest.backtest_by_month(one_label).count() == 0
    assert backtest.backtest_by_month(one_label.limit(0)).count() == 0
