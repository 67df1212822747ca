"""How far the values of one table have moved away from those of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _value_counts(rows: DataFrame, features: Sequence[str], name: str) -> DataFrame:
    """``feature, value, <name>``: how often each value occurs; one pass over the rows for all features."""
    pairs = ", ".join(f"'{f}', CAST(`{f}` AS STRING)" for f in features)
    cells = rows.selectExpr(f"stack({len(features)}, {pairs}) AS (feature, value)")
    return cells.groupBy("feature", "value").agg(F.count("*").alias(name))


def feature_drift(reference: DataFrame, current: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: the distance between its two distributions, and the values that only ``current`` has.

    The distance is half the sum of the absolute differences between the values' shares, from 0 for equal
    shares to 1 for nothing in common.  It is added up in whole numbers and divided once, so equal shares
    give exactly 0.  Values count as stored, NULL as one of them.
    """
    counts = (_value_counts(reference, features, "old").withColumn("new", F.lit(0).cast("long"))
              .unionByName(_value_counts(current, features, "new").withColumn("old", F.lit(0).cast("long")))
              .groupBy("feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    old_rows, new_rows = (table.agg(F.count("*")).scalar().cast("decimal(18,0)") for table in (reference, current))
    moved = F.abs(F.col("new").cast("decimal(18,0)") * old_rows - F.col("old").cast("decimal(18,0)") * new_rows)
    only_new = (F.col("old") == 0) & (F.col("new") > 0)
    return (counts.where((old_rows > 0) & (new_rows > 0)).groupBy("feature").agg(
        (F.sum(moved).cast("double") / (2 * (old_rows * new_rows).cast("double"))).alias("distance"),
        F.count_if(only_new).alias("new_values"), F.sum(F.when(only_new, F.col("new")).otherwise(0)).alias("new_value_rows")))
