"""Jobs over the encounter message log (``encounter_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelane.operators import audits, cleaning
from carelane.sources import messages as msg
from carelane.session import state_dir
from carelane.sources.tables import read_table, spread, table_path

MESSAGES = "encounter_messages"


def _messages(spark: SparkSession, tables: str) -> DataFrame:
    return spread(read_table(spark, tables, MESSAGES), "message_id")


def decode_messages(spark: SparkSession, tables: str) -> DataFrame:
    """message_id and the 49 typed encounter fields of every message."""
    return msg.decode_messages(_messages(spark, tables))


def clean_encounters(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded messages in the 42-column scoring shape."""
    return cleaning.clean_encounters(msg.decode_messages(_messages(spark, tables)))


def quarantine_bad_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages that cannot be scored, with a reason; kept in their own table."""
    bad = msg.classify_messages(_messages(spark, tables))
    target = state_dir(spark, "quarantine", table_path(tables, MESSAGES))
    bad.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def duplicate_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Redelivered message values: first and last position and number of copies."""
    return audits.duplicate_messages(_messages(spark, tables), msg.value_is_json_object)


def unscorable_encounters(spark: SparkSession, tables: str) -> DataFrame:
    """Text values of cleaned messages that the serving encoder has no code for."""
    cleaned = cleaning.clean_encounters(msg.decode_messages(_messages(spark, tables)))
    return audits.unknown_categories(cleaned, read_table(spark, tables, "encoder_categories"))
