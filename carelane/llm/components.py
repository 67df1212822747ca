"""Connected components of a large graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.llm.frames import checkpointed


def _to_smallest(pairs: DataFrame, keep_self: bool) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` to the smallest value among ``a`` and its neighbours."""
    low = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = pairs.join(low, "a")
    linked = moved.where("b > a" if not keep_self else "true").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.union(low.select("a", F.col("low").alias("b"))) if keep_self else linked


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``root`` (the component's smallest node) for every node that has a link.

    Every pass is two aggregations and two joins over the links that remain, written to the
    checkpoint folder; a few passes are enough even for long chains.  The links end up as one star
    per component.
    """
    pairs = checkpointed(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b"))
    seen = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, keep_self=False).where("a <> b").distinct()
        small = _to_smallest(large, keep_self=True).where("a <> b").distinct()
        pairs = checkpointed(small)
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
