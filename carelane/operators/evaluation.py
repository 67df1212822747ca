"""Hold-out evaluation of binary classifiers, grouped by model and run.

Inputs are prediction tables with a group key (for example run_id and
model_name), a true label, a predicted class and a class-1 score.  The
positive class is 1.  All metrics are aggregations, so they scale with the
number of predictions and need no collect.

The exact ROC AUC is the Mann-Whitney statistic with ties counting one half.
It needs, for each positive, the negatives scored below it.  Scores are first
reduced to distinct values per group; ``sums_below`` then counts the negatives
below each without ordering all the scores of a large group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.functions.numeric import ratio_or_null, ratio_or_zero
from carelane.operators.ranks import BUCKETS, sums_below


def _is_binary(c: Column) -> Column:
    return c.isin(0, 1)


def confusion_counts(preds: DataFrame, keys: Sequence[str], label: str = "readmitted",
                     prediction: str = "prediction") -> DataFrame:
    """tn, fp, fn, tp per group; rows whose label or prediction is not 0/1 are not counted."""
    y, p = F.col(label), F.col(prediction)
    ok = _is_binary(y) & _is_binary(p)
    return preds.groupBy(*keys).agg(
        F.count_if(ok & (y == 0) & (p == 0)).alias("tn"),
        F.count_if(ok & (y == 0) & (p == 1)).alias("fp"),
        F.count_if(ok & (y == 1) & (p == 0)).alias("fn"),
        F.count_if(ok & (y == 1) & (p == 1)).alias("tp"),
    )


def accuracy_expr() -> Column:
    n = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    return ratio_or_null(F.col("tp") + F.col("tn"), n)


def recall_expr() -> Column:
    return ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))


def precision_expr() -> Column:
    return ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))


def false_positive_rate_expr() -> Column:
    return ratio_or_zero(F.col("fp"), F.col("fp") + F.col("tn"))


def score_counts(preds: DataFrame, keys: Sequence[str], label: str = "readmitted",
                 score: str = "proba_1") -> DataFrame:
    """Positives and negatives per group and distinct score (labels other than 0/1 are left out)."""
    labelled = preds.filter(_is_binary(F.col(label)))
    return labelled.groupBy(*keys, F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def auc_from_counts(by_score: DataFrame, keys: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """Exact ROC AUC per group from (keys, score, pos, neg) rows, one row per distinct score."""
    keys = list(keys)
    joined = sums_below(by_score, keys, "score", ["neg"], buckets)
    below = F.col("below_neg").cast("decimal(38,0)")
    # Twice the Mann-Whitney U: each positive gains 2 per lower negative and 1 per tied negative.
    twice_u = F.col("pos").cast("decimal(38,0)") * (below * 2 + F.col("neg"))
    sums = joined.groupBy(*keys).agg(
        F.sum(twice_u).alias("twice_u"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    )
    return sums.select(
        *keys,
        F.when((F.col("p") > 0) & (F.col("n") > 0),
               F.col("twice_u").cast("double") / (F.col("p").cast("double") * F.col("n").cast("double") * 2))
        .alias("auc"),
    )


def roc_auc(preds: DataFrame, keys: Sequence[str], label: str = "readmitted", score: str = "proba_1",
            buckets: int = BUCKETS) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half; NULL when a class is missing.

    ``buckets`` sets over how many tasks a large group's scores may spread, not the result.
    """
    return auc_from_counts(score_counts(preds, keys, label, score), keys, buckets)


def alert_thresholds(preds: DataFrame, keys: Sequence[str], caught: tuple[int, int] = (4, 5), label: str = "readmitted",
                     score: str = "proba_1") -> DataFrame:
    """Per group the highest score at which the rows that reach it hold the ``caught`` share of the positives.

    The share is a fraction, so that the comparison stays in whole numbers.  Groups without a positive
    row are left out.
    """
    keys, (part, whole) = list(keys), caught
    by_score = sums_below(score_counts(preds, keys, label, score), keys, "score", ["pos", "neg"])
    totals = by_score.groupBy(*keys).agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    reached = by_score.join(totals, keys).withColumn("tp", F.col("p") - F.col("below_pos")).withColumn("fp", F.col("n") - F.col("below_neg"))
    reached = reached.where((F.col("p") > 0) & (whole * F.col("tp") >= part * F.col("p")))
    best = reached.groupBy(*keys).agg(F.max(F.struct("score", "tp", "fp", "p", "n")).alias("t")).select(*keys, "t.*")
    return best.select(
        *keys, F.col("score").alias("threshold"), (F.col("tp") + F.col("fp")).alias("alerts"),
        ratio_or_zero(F.col("tp"), F.col("p")).alias("recall"), ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio_or_zero(F.col("fp"), F.col("n")).alias("false_positive_rate"))


def approx_roc_auc(preds: DataFrame, keys: Sequence[str], label: str = "readmitted", score: str = "proba_1",
                   bins: int = 1 << 16) -> DataFrame:
    """ROC AUC from scores binned into ``bins`` equal slices of [0, 1].

    Scores in one bin count as tied, so the error is at most half the share
    of positive-negative pairs that share a bin.  Each group is reduced to at
    most ``bins`` + 1 rows before the running count, so the cost no longer
    depends on the number of distinct scores.
    """
    keys = list(keys)
    labelled = preds.filter(_is_binary(F.col(label)))
    s = F.col(score).cast("double")
    bin_id = F.least(F.greatest(F.floor(s * bins), F.lit(0)), F.lit(bins)).cast("int")
    per_bin = labelled.groupBy(*keys, bin_id.alias("bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    w = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    twice_u = F.col("pos").cast("decimal(38,0)") * (F.col("below").cast("decimal(38,0)") * 2 + F.col("neg"))
    sums = per_bin.groupBy(*keys).agg(F.sum(twice_u).alias("twice_u"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return sums.select(
        *keys,
        F.when((F.col("p") > 0) & (F.col("n") > 0),
               F.col("twice_u").cast("double") / (F.col("p").cast("double") * F.col("n").cast("double") * 2))
        .alias("auc"),
    )


def evaluate(preds: DataFrame, keys: Sequence[str], label: str = "readmitted", prediction: str = "prediction",
             score: str = "proba_1") -> DataFrame:
    """rows, accuracy, auc, recall, precision and false-positive rate per group.

    The predictions are aggregated once, by group, label, predicted class and
    score; the confusion cells and the AUC are both derived from that one
    (much smaller) table, whose shuffle the plan shares between the two.
    """
    keys = list(keys)
    y, p = F.col(label), F.col(prediction)
    base = preds.groupBy(*keys, y.alias("_y"), p.alias("_p"), F.col(score).cast("double").alias("score")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    ok = _is_binary(F.col("_y")) & _is_binary(F.col("_p"))
    cell = lambda yy, pp: F.sum(F.when(ok & (F.col("_y") == yy) & (F.col("_p") == pp), F.col("_n")).otherwise(0))
    cells = base.groupBy(*keys).agg(
        cell(0, 0).alias("tn"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(1, 1).alias("tp")
    )
    by_score = base.filter(_is_binary(F.col("_y"))).groupBy(*keys, "score").agg(
        F.sum(F.when(F.col("_y") == 1, F.col("_n")).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("_y") == 0, F.col("_n")).otherwise(0)).alias("neg"),
    )
    auc = auc_from_counts(by_score, keys)
    return cells.join(auc, keys, "left").select(
        *keys,
        (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).cast("long").alias("rows"),
        accuracy_expr().alias("accuracy"),
        F.col("auc"),
        recall_expr().alias("recall"),
        precision_expr().alias("precision"),
        false_positive_rate_expr().alias("false_positive_rate"),
    )


def calibration(preds: DataFrame, keys: Sequence[str], label: str = "readmitted", score: str = "proba_1",
                bins: int = 10) -> DataFrame:
    """Reliability table: per group and probability bin, rows, mean score and observed positive share.

    Bin ``b`` holds scores in [b / bins, (b + 1) / bins); a score of 1 goes to the
    top bin.  Only rows labelled 0 or 1 are counted.
    """
    s = F.col(score).cast("double")
    b = F.least(F.greatest(F.floor(s * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return (
        preds.filter(_is_binary(F.col(label)))
        .groupBy(*keys, b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(s).alias("mean_score"),
             F.avg(F.col(label).cast("double")).alias("observed_rate"))
    )
