"""Feature drift and explanations of predictions."""

import pytest

from carelane.operators.drift import feature_drift
from carelane.plans import profiling
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_drift_matches_sql(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same(profiling.feature_drift(spark, folder), duck(folder), profiling.FEATURE_DRIFT_SQL)


def test_drift_laws(spark):
    old = spark.createDataFrame([("a", 1), ("a", None), (None, 1), ("b", 2)], "x string, y int")
    new = spark.createDataFrame([("a", 3), ("A", 3)], "x string, y int")
    first = {r.feature: tuple(r)[1:] for r in feature_drift(old, new, ["x", "y"]).collect()}
    assert first == {"x": (0.5, 1, 1), "y": (1.0, 1, 2)}
    thrice = old.union(old).union(old)
    assert {r.feature: tuple(r)[1:] for r in feature_drift(thrice, new, ["x", "y"]).collect()} == first
    assert all(r.distance == 0 for r in feature_drift(old, thrice, ["x", "y"]).collect())
    assert feature_drift(old, new.limit(0), ["x"]).count() == 0
