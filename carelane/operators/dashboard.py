"""Clinical dashboard panels over the scored table.

Every panel reads all rows of the scored table: micro-batches that were
written twice count twice and rows marked unscorable (prediction -1) count,
exactly as the panel SQL over the raw table does.  Groups compare text
exactly, and NULL is a group of its own.  Each panel is one aggregation
with map-side partial aggregation; the two top-k panels plan as a
``TakeOrderedAndProject`` and never sort the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.functions.dates import utc_date
from carelane.functions.numeric import percent_half_up, round_half_up

# The five drugs of the medication panel, in panel order.
PANEL_MEDICATIONS = ["metformin", "glipizide", "glyburide", "pioglitazone", "rosiglitazone"]


def count_by(scored: DataFrame, column: str) -> DataFrame:
    return scored.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def count_by_race(scored: DataFrame) -> DataFrame:
    return count_by(scored, "race")


def count_by_gender(scored: DataFrame) -> DataFrame:
    return count_by(scored, "gender")


def count_by_age(scored: DataFrame) -> DataFrame:
    return count_by(scored, "age").orderBy(F.col("age").asc_nulls_first())


def count_by_insulin(scored: DataFrame) -> DataFrame:
    return count_by(scored, "insulin")


def avg_stay_by_race(scored: DataFrame) -> DataFrame:
    return scored.groupBy("race").agg(F.avg(F.col("time_in_hospital").cast("double")).alias("avg_time"))


def medication_usage(scored: DataFrame) -> DataFrame:
    """Rows using each panel drug (any value but NULL or exactly ``No``).

    One scan computes all five counts, then ``stack`` turns them into rows;
    the panel SQL's five-way UNION ALL would scan the table five times.
    """
    sums = scored.agg(*[
        F.sum(F.when(F.col(m).isNotNull() & (F.col(m) != "No"), 1).otherwise(0)).cast("long").alias(m)
        for m in PANEL_MEDICATIONS
    ])
    pairs = ", ".join(f"'{m}', `{m}`" for m in PANEL_MEDICATIONS)
    return sums.selectExpr(f"stack({len(PANEL_MEDICATIONS)}, {pairs}) as (med, count)")


def top_diagnoses(scored: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent primary diagnosis groups; ties by group name."""
    return (
        count_by(scored, "diag_1")
        .orderBy(F.col("count").desc(), F.col("diag_1").asc_nulls_last())
        .limit(n)
    )


def total_encounters(scored: DataFrame) -> DataFrame:
    return scored.agg(F.count(F.lit(1)).alias("total"))


def readmission_rate(scored: DataFrame) -> DataFrame:
    """100 × sum(prediction) / rows, rounded exactly to 2 places; sentinels lower it."""
    agg = scored.agg(F.sum("prediction").alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select(percent_half_up(F.coalesce("s", F.lit(0)), F.col("n")).alias("readmission_rate"))


def mean_probability(scored: DataFrame) -> DataFrame:
    """100 × mean of proba_1 (float widened to double), rounded to 2 places."""
    return scored.agg(
        round_half_up(F.avg(F.col("proba_1").cast("double")) * 100, 2).alias("avg_proba")
    )


def _outcomes(scored: DataFrame, column: str) -> DataFrame:
    return scored.groupBy(column).agg(
        F.count_if(F.col("prediction") == 1).alias("readmitted"),
        F.count_if(F.col("prediction") == 0).alias("not_readmitted"),
    )


def outcomes_by_race(scored: DataFrame) -> DataFrame:
    return _outcomes(scored, "race")


def outcomes_by_age(scored: DataFrame) -> DataFrame:
    return _outcomes(scored, "age").orderBy(F.col("age").asc_nulls_first())


def _positive_listing(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("prediction") == 1).select(
        "patient_nbr", "race", "gender", "age", "prediction",
        F.round(F.col("proba_1").cast("double").cast("decimal(38,12)"), 3).cast("double").alias("proba_readmission"),
        "timestamp", "proba_1",
    )


def recent_positives(scored: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest rows predicted 1, with a total tie-break order."""
    return (
        _positive_listing(scored)
        .orderBy(
            F.col("timestamp").desc_nulls_last(), F.col("proba_1").desc_nulls_last(),
            F.col("patient_nbr").asc_nulls_first(), F.col("race").asc_nulls_first(),
            F.col("gender").asc_nulls_first(), F.col("age").asc_nulls_first(),
        )
        .limit(n)
        .drop("proba_1")
    )


def recent_positives_window(scored: DataFrame, hours: int = 30) -> DataFrame:
    """Every row predicted 1 within ``hours`` of the table's latest timestamp.

    The latest timestamp is a scalar subquery: one small aggregation job whose
    single value is then used as a filter literal.
    """
    latest = scored.select(F.max("timestamp")).scalar()
    start = latest - F.expr(f"INTERVAL {int(hours)} HOURS")
    return _positive_listing(scored).filter(F.col("timestamp") >= start).drop("proba_1")


def readmissions_over_time(scored: DataFrame) -> DataFrame:
    return (
        scored.groupBy(F.col("timestamp").alias("time"))
        .agg(F.sum("prediction").cast("long").alias("readmissions"), F.count(F.lit(1)).alias("total"))
        .orderBy("time")
    )


def daily_readmissions(scored: DataFrame, days: int = 30) -> DataFrame:
    """Per UTC day of the last ``days`` days up to the latest day: readmissions, unscored, total.

    Only rows of those days are aggregated; the calendar of all days, empty
    ones included, comes from ``sequence`` over the latest date.
    """
    latest_day = utc_date(scored.select(F.max("timestamp")).scalar())
    first_day = F.date_sub(latest_day, days - 1)
    daily = (
        scored.withColumn("day", utc_date(F.col("timestamp")))
        .filter(F.col("day") >= first_day)
        .groupBy("day")
        .agg(
            F.count_if(F.col("prediction") == 1).alias("readmissions"),
            F.count_if(F.col("prediction") == -1).alias("unscored"),
            F.count(F.lit(1)).alias("total"),
        )
    )
    spark = scored.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(first_day, latest_day)).alias("day")
    ).filter(F.col("day").isNotNull())
    return (
        calendar.join(daily, "day", "left")
        .select(
            "day",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("readmissions", "unscored", "total")],
        )
        .orderBy("day")
    )


def distinct_patients(scored: DataFrame) -> DataFrame:
    return scored.agg(F.count_distinct("patient_nbr").alias("patients"))


def approx_distinct_patients(scored: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct patients from an HLL sketch: bounded memory, one pass.

    A sketch of ``2^lg_config_k`` slots keeps small counts in exact list mode
    and gives about 1% relative error beyond.
    """
    sketch = scored.agg(F.hll_sketch_agg(F.col("patient_nbr"), lg_config_k).alias("s"))
    return sketch.select(F.coalesce(F.hll_sketch_estimate("s"), F.lit(0)).cast("long").alias("patients"))


def readmission_rate_by_discharge(scored: DataFrame) -> DataFrame:
    """Per discharge disposition: rows, rows predicted readmitted and their exact percentage."""
    agg = scored.groupBy("discharge_disposition_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prediction") == 1).alias("readmitted")
    )
    return agg.select("discharge_disposition_id", "rows", "readmitted",
                      percent_half_up(F.col("readmitted"), F.col("rows")).alias("readmission_rate"))


def score_drift(scored: DataFrame) -> DataFrame:
    """Per UTC day: rows, mean class-1 probability of the scored rows, and the unscored share."""
    valid = F.col("prediction") != -1
    return (
        scored.groupBy(utc_date(F.col("timestamp")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.when(valid, F.col("proba_1").cast("double"))).alias("mean_proba"),
            F.avg(F.when(valid, 0.0).otherwise(1.0)).alias("unscored_share"),
        )
        .orderBy("day")
    )
