"""Patients' stays over time: returns within a span, dense spans, and each patient's last stay.

The scored table may hold a stay several times, since micro-batches are replayed and messages
redelivered.  ``distinct_stays`` merges such rows before anything is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.functions.dates import month_start
from carelane.functions.numeric import ratio_or_zero
from carelane.operators.evaluation import auc_from_counts
from carelane.schema import FEATURES, PLACEHOLDER_PATIENT

DAY = 86_400_000_000  # microseconds


def _fingerprint(df: DataFrame, columns: list[str], seed: int) -> Column:
    """64-bit hash of a row in which NULL is a value of its own and 0.0 equals -0.0."""
    nulls = [F.col(c).isNull() for c in columns]
    values = [F.col(c) + 0.0 if t in ("float", "double") else F.col(c) for c, t in df.select(columns).dtypes]
    return F.xxhash64(F.lit(seed), *nulls, *values)


def distinct_stays(scored: DataFrame) -> DataFrame:
    """``patient_nbr, at, prediction, proba_1``: each known patient's stays at their earliest time, in microseconds.

    Rows that are equal in all columns but ``timestamp`` are one stay.  They are told apart by two
    independent hashes, so the shuffle carries a few numbers instead of all columns.
    """
    columns = [c for c in scored.columns if c != "timestamp"]
    known = scored.where(F.col("patient_nbr") != PLACEHOLDER_PATIENT)
    rows = known.select("patient_nbr", "prediction", (F.col("proba_1") + 0.0).alias("proba_1"), F.unix_micros("timestamp").alias("at"),
                        *[_fingerprint(scored, columns, seed).alias(f"h{seed}") for seed in (1, 2)])
    return rows.groupBy("patient_nbr", "prediction", "proba_1", "h1", "h2").agg(F.min("at").alias("at")).drop("h1", "h2")


def with_next_stay(stays: DataFrame) -> DataFrame:
    """Each stay with ``next_at``, the time of the patient's next strictly later one.

    Stays are read from late to early, so the window's running minimum grows by one row at a time and
    a patient with very many stays is never held in memory.
    """
    later = Window.partitionBy("patient_nbr").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    return stays.withColumn("next_at", F.min("at").over(later))


def live_model_quality(scored: DataFrame, days: int = 30) -> DataFrame:
    """Per month, how well predictions foresaw a return within ``days``.

    Only stays that lie at least ``days`` before the table's latest time are judged, since later ones may
    still return.
    """
    latest = F.unix_micros(scored.select(F.max("timestamp")).scalar())
    judged = with_next_stay(distinct_stays(scored)).where(F.col("prediction").isin(0, 1) & (F.col("at") <= latest - days * DAY))
    counts = judged.groupBy(
        month_start(F.timestamp_micros("at")).alias("month"), "prediction", F.col("proba_1").cast("double").alias("score"),
        F.coalesce(F.col("next_at") - F.col("at") <= days * DAY, F.lit(False)).alias("returned")).agg(F.count("*").alias("n"))

    def number(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    returned, predicted = F.col("returned"), F.col("prediction") == 1
    cells = counts.groupBy("month").agg(F.sum("n").alias("stays"), number(returned).alias("readmitted"), number(predicted).alias("predicted"),
                                        number(returned & predicted).alias("hits"))
    by_score = counts.groupBy("month", "score").agg(number(returned).alias("pos"), number(~returned).alias("neg"))
    return cells.join(auc_from_counts(by_score, ["month"]), "month").select(
        "month", "stays", "readmitted", "predicted", "hits", ratio_or_zero(F.col("hits"), F.col("readmitted")).alias("recall"),
        ratio_or_zero(F.col("hits"), F.col("predicted")).alias("precision"), "auc")


def frequent_readmissions(scored: DataFrame, more_than: int = 3, days: int = 30) -> DataFrame:
    """Patients with more than ``more_than`` readmissions within ``days``, with their densest span.

    A span begins at a readmission.  Beside each readmission stands a mark for the end of its span; in
    order of time, the running count at the mark less the count before the span is what the span holds.
    """
    patient = Window.partitionBy("patient_nbr")
    times = distinct_stays(scored).groupBy("patient_nbr", "at").agg(F.count("*").alias("n"))
    in_order = patient.orderBy("at")
    # the first stay is the admission; others at the same time are readmissions already
    times = (times.withColumn("n", F.col("n") - (F.row_number().over(in_order) == 1).cast("long")).where("n > 0")
             .withColumn("before", F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")))
    marks = times.select("patient_nbr", F.explode(F.array(
        F.struct(F.col("at").alias("time"), F.lit(0).alias("is_end"), "n", "before", F.col("at").alias("start")),
        F.struct((F.col("at") + days * DAY).alias("time"), F.lit(1).alias("is_end"), F.lit(0).cast("long").alias("n"), "before", F.col("at").alias("start")),
    )).alias("m")).select("patient_nbr", "m.*")
    so_far = patient.orderBy("time", "is_end").rowsBetween(Window.unboundedPreceding, 0)
    spans = (marks.withColumn("readmissions", F.sum("n").over(so_far) - F.col("before"))
             .withColumn("last", F.max(F.when(F.col("is_end") == 0, F.col("time"))).over(so_far))
             .where((F.col("is_end") == 1) & (F.col("readmissions") > more_than)))
    densest = spans.groupBy("patient_nbr").agg(F.max(F.struct("readmissions", (-F.col("start")).alias("start"), "last")).alias("s"))
    return densest.select("patient_nbr", "s.readmissions", F.timestamp_micros(-F.col("s.start")).alias("span_start"),
                          F.timestamp_micros("s.last").alias("last_readmission"))


def patient_summary(history: DataFrame) -> DataFrame:
    """Per patient the number of stays by label, and the last stay with its features.

    Rows with the same ``encounter_id`` are copies.  Counting them takes three narrow columns; the last
    stay is a maximum that each task takes first, so a patient with very many stays costs little.
    """
    label = F.when(F.col("readmitted").isin(0, 1), F.col("readmitted")).otherwise(-1)
    stays = history.select("patient_nbr", "encounter_id", label.alias("label")).distinct()
    counts = stays.groupBy("patient_nbr").agg(
        F.count("*").alias("stays"), *[F.count_if(F.col("label") == value).alias(name) for name, value in
                                       (("readmitted_stays", 1), ("not_readmitted_stays", 0), ("unlabelled_stays", -1))])
    last = history.groupBy("patient_nbr").agg(F.max_by(F.struct("encounter_id", "discharge_ts", *FEATURES), F.struct("discharge_ts", "encounter_id")).alias("last"))
    return counts.join(last, "patient_nbr").select(
        *counts.columns, F.col("last.encounter_id").alias("last_encounter_id"), F.col("last.discharge_ts").alias("last_discharge_ts"),
        *[F.col(f"last.{c}").alias(c) for c in FEATURES])
