"""Evaluation metrics, AUC and the run-log jobs."""

import datetime as dt
import json

import pytest

from carelane.operators import evaluation as ev


def test_auc_with_ties(spark):
    rows = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.4), (0, 0.3), (0, 0.1)]
    df = spark.createDataFrame([("m", y, s) for y, s in rows], "g string, readmitted int, proba_1 double")
    assert ev.roc_auc(df, ["g"]).first().auc == pytest.approx(5 / 6)
    assert ev.approx_roc_auc(df, ["g"]).first().auc == pytest.approx(5 / 6)


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([("m", 1, 0.2), ("m", 1, 0.3), ("m", 2, 0.1)], "g string, readmitted int, proba_1 double")
    assert ev.roc_auc(df, ["g"]).first().auc is None


def test_auc_small_buckets_agree_with_pairs(spark):
    import random
    rnd = random.Random(7)
    rows = [("g", rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, readmitted int, proba_1 double")
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert ev.roc_auc(df, ["g"], buckets=3).first().auc == pytest.approx(brute, abs=1e-12)
    assert ev.roc_auc(df, ["g"]).first().auc == pytest.approx(brute, abs=1e-12)


CHAMPION_CASES = [
    ([("A", .90, .80, .80), ("B", .885, .82, .80), ("C", .87, .84, .80)], "C"),
    ([("A", .90, .80, .80), ("C", .87, .84, .80)], "A"),
    ([("A", .90, .80, .80), ("B", .89, .805, .83)], "B"),
    ([("A", .90, .80, .80), ("B", .90, .80, .80)], "A"),
]
