"""Replay of monthly retraining: every month is predicted by a model that knew only what was known by then."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelane.functions.dates import month_start
from carelane.operators import training as tr
from carelane.operators.evaluation import roc_auc
from carelane.operators.features import FeatureModel
from carelane.schema import FEATURES

MODEL = "logistic_regression"
KNOWN_AFTER_DAYS = 30  # a stay's label says whether the patient returned within this time
NEW_CATEGORY = -1.0  # the code of a text value that no training stay has
SIDE_BY_SIDE = 4  # months fitted at the same time; each keeps its training rows cached

BACKTEST_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in ("accuracy", "auc", "recall", "precision", "false_positive_rate", "auc_before")],
])


def first_model_month(discharged: Column) -> Column:
    """The first month that begins ``KNOWN_AFTER_DAYS`` or more after a discharge, so that its model may learn from the stay."""
    known = F.unix_micros(discharged) + KNOWN_AFTER_DAYS * 86_400_000_000
    return F.add_months(month_start(F.timestamp_micros(known - 1)), 1)


def labelled_stays(history: DataFrame) -> DataFrame:
    """One row per stay with a discharge time and a label: features, ``month`` of discharge and ``known_month``."""
    rows = history.where(F.col("readmitted").isin(0, 1) & F.col("discharge_ts").isNotNull())
    return rows.dropDuplicates(["encounter_id"]).select(
        "readmitted", *FEATURES, first_model_month(F.col("discharge_ts")).alias("known_month"),
        month_start(F.col("discharge_ts")).alias("month"))


def months_to_judge(stays: DataFrame) -> list[dt.date]:
    """Months with stays to score and earlier stays of both labels to learn from, in order."""
    counts = stays.groupBy("month").agg(*[F.min(F.when(F.col("readmitted") == y, F.col("known_month"))).alias(f"known_{y}") for y in (0, 1)])
    first = counts.agg(F.greatest(F.min("known_0"), F.min("known_1")).alias("first"), F.count_if(F.col("known_0").isNotNull()).alias("n0"),
                       F.count_if(F.col("known_1").isNotNull()).alias("n1")).first()
    if not (first.n0 and first.n1):
        return []
    return [r.month for r in counts.where(F.col("month") >= F.lit(first.first)).select("month").orderBy("month").collect()]


@dataclass
class MonthModel:
    """The model of one month with the encoder and scaler that it was trained with."""

    month: dt.date
    features: FeatureModel
    fit: tr.FitResult

    def vectors(self, stays: DataFrame) -> DataFrame:
        return _vectors(self.features, stays)


def _vectors(features: FeatureModel, stays: DataFrame) -> DataFrame:
    coded = features.transform(stays)
    return coded.withColumn("features", F.transform("features", lambda x: F.coalesce(x, F.lit(NEW_CATEGORY))))


def fit_month(stays: DataFrame, month: dt.date) -> MonthModel:
    """Fit the model of a month and judge it on the month's stays."""
    known = stays.where((F.col("month") < F.lit(month)) & (F.col("known_month") <= F.lit(month)))
    features = FeatureModel.fit(known)
    judged = stays.where(F.col("month") == F.lit(month))
    split = known.withColumn("split", F.lit("train")).unionByName(judged.withColumn("split", F.lit("test")))
    rows = _vectors(features, split).select("readmitted", "features", "split")
    return MonthModel(month, features, tr.fit_and_evaluate(MODEL, rows))


def backtest_by_month(stays: DataFrame) -> DataFrame:
    """One row per month that can be judged, with the metrics of its model and the AUC of the model before it.

    ``stays`` come from ``labelled_stays``.  They are read several times for each month, so pass a written
    table, best partitioned by ``month``.  The number of fits is that of calendar months.
    """
    def auc_before(pair: tuple[MonthModel | None, MonthModel]) -> float | None:
        before, now = pair
        if before is None:
            return None
        rows = before.vectors(stays.where(F.col("month") == F.lit(now.month))).select("readmitted", "features")
        scored = tr.scores(before.fit.model, tr.with_vector(rows)).withColumn("model_name", F.lit(MODEL))
        return roc_auc(scored, ["model_name"]).first().auc

    spark, months = stays.sparkSession, months_to_judge(stays)
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        models = list(pool.map(inheritable_thread_target(spark)(lambda month: fit_month(stays, month)), months))
        earlier = list(pool.map(inheritable_thread_target(spark)(auc_before), zip([None, *models], models)))
    rows = [(m.month, m.fit.train_rows, m.fit.test_rows, *[m.fit.metrics[c] for c in BACKTEST_SCHEMA.names[3:8]], auc)
            for m, auc in zip(models, earlier)]
    return spark.createDataFrame(rows, BACKTEST_SCHEMA)
