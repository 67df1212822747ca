"""Feature jobs over the cumulative history (``readmission_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelane.operators import features as fe
from carelane.schema import SCALED_FEATURES, TEXT_FEATURES
from carelane.sources.tables import read_table, spread

HISTORY = "readmission_history"


def _history(spark: SparkSession, tables: str) -> DataFrame:
    history = read_table(spark, tables, HISTORY)
    return spread(history, *history.columns)


def fit_standard_scaler(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and population deviation of the eight count features."""
    return fe.fit_standard_scaler(_history(spark, tables))


def fit_ordinal_encoder(spark: SparkSession, tables: str) -> DataFrame:
    """Sorted-rank codes of every value of the 31 text features."""
    return fe.fit_ordinal_encoder(_history(spark, tables))


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """The 41-value feature vector of each labelled history row."""
    return fe.assemble_features(_history(spark, tables))


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Each labelled feature row assigned to the seeded 70/30 split."""
    return fe.train_test_split(_history(spark, tables))


def split_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and feature count of the train and test splits."""
    return fe.split_sizes(fe.train_test_split(_history(spark, tables)))


# DuckDB statements of the same results, over views named like the tables.
FIT_STANDARD_SCALER_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(coalesce({c}, 0))::DOUBLE AS mean, "
    f"stddev_pop(coalesce({c}, 0))::DOUBLE AS std FROM readmission_history"
    for c in SCALED_FEATURES
)
FIT_ORDINAL_ENCODER_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, category, (dense_rank() OVER (ORDER BY category COLLATE \"C\") - 1)::INTEGER AS code "
    f"FROM (SELECT DISTINCT coalesce({c}, 'unknown') AS category FROM readmission_history)"
    for c in TEXT_FEATURES
)
