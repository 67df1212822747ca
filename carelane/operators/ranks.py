"""Exact running sums over ordered values, without ordering a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64


def sums_below(rows: DataFrame, keys: Sequence[str], value: str, columns: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """``rows`` with ``below_<column>``: the column's sum over the group's rows with a smaller ``value``.

    ``rows`` hold each value once per group.  Values are cut into buckets at approximate quantiles of
    their group, so that clustered values spread over the tasks too.  The limits only decide where the
    work is done: the sums of whole buckets and those inside a bucket always add up exactly.
    """
    keys = list(keys)
    shares = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    limits = rows.groupBy(*keys).agg(F.percentile_approx(value, shares, F.lit(100 * buckets)).alias("_limits"))
    bucket = F.size(F.filter("_limits", lambda limit: limit < F.col(value)))
    placed = rows.join(limits, keys).withColumn("_bucket", bucket).drop("_limits")
    lower = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(f"_sum_{c}") for c in columns])
    totals = totals.select(*keys, "_bucket", *[F.coalesce(F.sum(f"_sum_{c}").over(lower), F.lit(0)).alias(f"_lower_{c}") for c in columns])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumns({f"_inside_{c}": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in columns})
            .join(totals, [*keys, "_bucket"])
            .select(*rows.columns, *[(F.col(f"_lower_{c}") + F.col(f"_inside_{c}")).alias(f"below_{c}") for c in columns]))
