"""Jobs about patients over time: alerts, case review, and predictions checked against what happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelane.operators import stays
from carelane.schema import FEATURES
from carelane.sources.tables import read_table


def frequent_readmissions(spark: SparkSession, tables: str) -> DataFrame:
    """Medical alert: patients readmitted more than three times within 30 days."""
    return stays.frequent_readmissions(read_table(spark, tables, "scored_encounters"))


def live_model_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per month, whether patients predicted to be readmitted did return within 30 days."""
    return stays.live_model_quality(read_table(spark, tables, "scored_encounters"))


def patient_history_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Case review: each patient's stays, their labels, and the features of the last stay."""
    return stays.patient_summary(read_table(spark, tables, "dated_history"))


PATIENT_HISTORY_SUMMARY_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM dated_history),
l AS (SELECT *, row_number() OVER (PARTITION BY patient_nbr ORDER BY discharge_ts DESC NULLS LAST, encounter_id DESC) AS place FROM s),
c AS (SELECT patient_nbr, count(*) AS stays, count(*) FILTER (WHERE readmitted = 1) AS readmitted_stays,
             count(*) FILTER (WHERE readmitted = 0) AS not_readmitted_stays,
             count(*) FILTER (WHERE readmitted IS NULL OR readmitted NOT IN (0, 1)) AS unlabelled_stays FROM s GROUP BY patient_nbr)
SELECT c.*, l.encounter_id AS last_encounter_id, l.discharge_ts AS last_discharge_ts, {", ".join(f"l.{f}" for f in FEATURES)}
FROM c JOIN l ON c.patient_nbr = l.patient_nbr AND l.place = 1
"""
