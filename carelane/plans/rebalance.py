"""Class rebalancing of the labelled training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelane.operators import features as fe
from carelane.operators.smote import smote
from carelane.sources.tables import read_table, spread


def smote_oversample(spark: SparkSession, tables: str) -> DataFrame:
    """The labelled feature rows of the history plus SMOTE rows of the minority class."""
    history = read_table(spark, tables, "readmission_history")
    return smote(fe.assemble_features(spread(history, *history.columns)))
