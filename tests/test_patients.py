"""Stays over time against plain loops, and the case review against SQL."""

import datetime as dt
import random

import pytest

from carelane.operators import stays
from carelane.plans import patients
from carelane.schema import PLACEHOLDER_PATIENT
from tests.oracle import assert_same, duck

DAY = dt.timedelta(days=1)
SCHEMA = "patient_nbr long, race string, age string, timestamp timestamp, prediction int, proba_0 float, proba_1 float"


def made_up_rows(seed):
    """Stays of few patients that crowd together, with ties, replays and unscored rows."""
    draw = random.Random(seed)
    rows = []
    for patient in [1, 2, 3, 4, 5, None, PLACEHOLDER_PATIENT]:
        for _ in range(draw.choice([1, 3, 9, 60])):
            at = dt.datetime(2025, 1, 1) + draw.randrange(200 if patient != 3 else 20) * DAY
            prediction = draw.choice([0, 0, 1, -1])
            p = draw.choice([0.25, 0.5, 0.75]) if prediction >= 0 else -1.0
            row = (patient, draw.choice(["a", None, "b"]), draw.choice(["a", None]), at, prediction, draw.choice([0.0, -0.0]), p)
            rows += [row] * draw.choice([1, 1, 2])
            if draw.random() < 0.2:
                rows.append((*row[:3], at + draw.choice([1, 40]) * DAY, *row[4:]))  # replayed later
    return rows


def plain_stays(rows):
    first = {}
    for r in rows:
        if r[0] not in (None, PLACEHOLDER_PATIENT):
            key = (*r[:3], *r[4:5], r[5] + 0.0, r[6])
            first[key] = min(r[3], first.get(key, r[3]))
    return [(k[0], at, k[3], k[5]) for k, at in first.items()]


@pytest.mark.parametrize("seed", range(4))
def test_frequent_readmissions_equal_a_plain_loop(spark, seed):
    rows = made_up_rows(seed)
    want = []
    for patient in {r[0] for r in plain_stays(rows)}:
        readmissions = sorted(s[1] for s in plain_stays(rows) if s[0] == patient)[1:]
        spans = [(sum(s <= r <= s + 30 * DAY for r in readmissions), s) for s in readmissions]
        if spans and max(spans)[0] > 3:
            most = max(spans)[0]
            start = min(s for n, s in spans if n == most)
            want.append((patient, most, start, max(r for r in readmissions if start <= r <= start + 30 * DAY)))
    got = stays.frequent_readmissions(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("seed", range(4))
def test_live_quality_equals_a_plain_loop(spark, seed):
    rows = made_up_rows(seed)
    found, latest = plain_stays(rows), max(r[3] for r in rows)
    months = {}
    for patient, at, prediction, p in found:
        if prediction >= 0 and at <= latest - 30 * DAY:
            returned = any(s[0] == patient and at < s[1] <= at + 30 * DAY for s in found)
            months.setdefault(at.date().replace(day=1), []).append((returned, prediction, p))
    want = {}
    for month, judged in months.items():
        returned, predicted = sum(r for r, _, _ in judged), sum(p for _, p, _ in judged)
        hits = sum(r and p for r, p, _ in judged)
        pairs = [(a > b) + (a == b) / 2 for r, _, a in judged if r for q, _, b in judged if not q]
        want[month] = (len(judged), returned, predicted, hits, hits / returned if returned else 0.0, hits / predicted if predicted else 0.0,
                       pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
    got = {r.month: tuple(r)[1:] for r in stays.live_model_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want


def test_no_rows_give_no_alerts(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert stays.frequent_readmissions(none).count() == 0 and stays.live_model_quality(none).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_case_review_matches_sql(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same(patients.patient_history_summary(spark, folder), duck(folder), patients.PATIENT_HISTORY_SUMMARY_SQL)
