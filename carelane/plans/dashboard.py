"""Clinical dashboard jobs over the ``scored_encounters`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelane.operators import dashboard as ops
from carelane.sources.tables import read_table

SCORED = "scored_encounters"


def _scored(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, SCORED)


def count_by_race(spark: SparkSession, tables: str) -> DataFrame:
    """Scored rows per race."""
    return ops.count_by_race(_scored(spark, tables))


def count_by_gender(spark: SparkSession, tables: str) -> DataFrame:
    """Scored rows per gender."""
    return ops.count_by_gender(_scored(spark, tables))


def count_by_age(spark: SparkSession, tables: str) -> DataFrame:
    """Scored rows per age band, in text order."""
    return ops.count_by_age(_scored(spark, tables))


def count_by_insulin(spark: SparkSession, tables: str) -> DataFrame:
    """Scored rows per insulin status."""
    return ops.count_by_insulin(_scored(spark, tables))


def avg_stay_by_race(spark: SparkSession, tables: str) -> DataFrame:
    """Mean length of stay per race."""
    return ops.avg_stay_by_race(_scored(spark, tables))


def medication_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Rows using each of five common diabetes drugs."""
    return ops.medication_usage(_scored(spark, tables))


def top_diagnoses(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most frequent primary diagnosis groups."""
    return ops.top_diagnoses(_scored(spark, tables))


def total_encounters(spark: SparkSession, tables: str) -> DataFrame:
    """All scored rows (not distinct patients)."""
    return ops.total_encounters(_scored(spark, tables))


def readmission_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Percentage of rows predicted readmitted."""
    return ops.readmission_rate(_scored(spark, tables))


def mean_probability(spark: SparkSession, tables: str) -> DataFrame:
    """Mean readmission probability as a percentage."""
    return ops.mean_probability(_scored(spark, tables))


def outcomes_by_race(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted readmitted / not readmitted per race."""
    return ops.outcomes_by_race(_scored(spark, tables))


def outcomes_by_age(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted readmitted / not readmitted per age band."""
    return ops.outcomes_by_age(_scored(spark, tables))


def recent_positives(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 newest rows predicted readmitted."""
    return ops.recent_positives(_scored(spark, tables))


def recent_positives_30h(spark: SparkSession, tables: str) -> DataFrame:
    """Every row predicted readmitted in the last 30 hours of scoring activity."""
    return ops.recent_positives_window(_scored(spark, tables), hours=30)


def readmissions_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted readmissions and rows per micro-batch time."""
    return ops.readmissions_over_time(_scored(spark, tables))


def daily_readmissions_30d(spark: SparkSession, tables: str) -> DataFrame:
    """Daily predicted readmissions, unscored rows and totals over the last 30 days."""
    return ops.daily_readmissions(_scored(spark, tables), days=30)


def distinct_patients(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct patients among scored rows."""
    return ops.distinct_patients(_scored(spark, tables))


def approx_distinct_patients(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch estimate of distinct patients in bounded memory."""
    return ops.approx_distinct_patients(_scored(spark, tables))


# DuckDB statements of the same results, over views named like the tables.
COUNT_BY_RACE_SQL = "SELECT race, count(*)::BIGINT AS count FROM scored_encounters GROUP BY race"
COUNT_BY_GENDER_SQL = "SELECT gender, count(*)::BIGINT AS count FROM scored_encounters GROUP BY gender"
COUNT_BY_AGE_SQL = (
    "SELECT age, count(*)::BIGINT AS count FROM scored_encounters GROUP BY age ORDER BY age ASC NULLS FIRST"
)
COUNT_BY_INSULIN_SQL = "SELECT insulin, count(*)::BIGINT AS count FROM scored_encounters GROUP BY insulin"
AVG_STAY_BY_RACE_SQL = (
    "SELECT race, avg(time_in_hospital)::DOUBLE AS avg_time FROM scored_encounters GROUP BY race"
)
MEDICATION_USAGE_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS med, sum(CASE WHEN {m} IS NOT NULL AND {m} <> 'No' THEN 1 ELSE 0 END)::BIGINT AS count "
    f"FROM scored_encounters"
    for m in ops.PANEL_MEDICATIONS
)
TOP_DIAGNOSES_SQL = (
    "SELECT diag_1, count(*)::BIGINT AS count FROM scored_encounters GROUP BY diag_1 "
    "ORDER BY count DESC, diag_1 ASC NULLS LAST LIMIT 10"
)
TOTAL_ENCOUNTERS_SQL = "SELECT count(*)::BIGINT AS total FROM scored_encounters"
READMISSION_RATE_SQL = (
    "SELECT CASE WHEN n = 0 THEN NULL ELSE "
    "(sign(s) * ((abs(s) * 20000 + n) // (2 * n)))::DOUBLE / 100 END AS readmission_rate "
    "FROM (SELECT coalesce(sum(prediction), 0)::HUGEINT AS s, count(*)::HUGEINT AS n FROM scored_encounters)"
)
MEAN_PROBABILITY_SQL = (
    "SELECT round(CAST(avg(proba_1::DOUBLE) * 100 AS DECIMAL(38,12)), 2)::DOUBLE AS avg_proba "
    "FROM scored_encounters"
)
OUTCOMES_BY_RACE_SQL = (
    "SELECT race, count(*) FILTER (WHERE prediction = 1)::BIGINT AS readmitted, "
    "count(*) FILTER (WHERE prediction = 0)::BIGINT AS not_readmitted FROM scored_encounters GROUP BY race"
)
OUTCOMES_BY_AGE_SQL = (
    "SELECT age, count(*) FILTER (WHERE prediction = 1)::BIGINT AS readmitted, "
    "count(*) FILTER (WHERE prediction = 0)::BIGINT AS not_readmitted FROM scored_encounters GROUP BY age "
    "ORDER BY age ASC NULLS FIRST"
)
_POSITIVE_COLUMNS = (
    "patient_nbr, race, gender, age, prediction, "
    "round(CAST(proba_1::DOUBLE AS DECIMAL(38,12)), 3)::DOUBLE AS proba_readmission, timestamp"
)
RECENT_POSITIVES_SQL = (
    f"SELECT {_POSITIVE_COLUMNS} FROM scored_encounters WHERE prediction = 1 "
    "ORDER BY timestamp DESC NULLS LAST, proba_1 DESC NULLS LAST, patient_nbr ASC NULLS FIRST, "
    "race ASC NULLS FIRST, gender ASC NULLS FIRST, age ASC NULLS FIRST LIMIT 20"
)
RECENT_POSITIVES_30H_SQL = (
    f"SELECT {_POSITIVE_COLUMNS} FROM scored_encounters WHERE prediction = 1 "
    "AND timestamp >= (SELECT max(timestamp) FROM scored_encounters) - INTERVAL 30 HOURS"
)
READMISSIONS_OVER_TIME_SQL = (
    "SELECT timestamp AS time, sum(prediction)::BIGINT AS readmissions, count(*)::BIGINT AS total "
    "FROM scored_encounters GROUP BY timestamp ORDER BY time"
)
DAILY_READMISSIONS_30D_SQL = """
WITH last AS (
  SELECT CAST(max(timezone('UTC', timestamp)) AS DATE) AS d FROM scored_encounters
), days AS (
  SELECT CAST(last.d - CAST(i AS INTEGER) AS DATE) AS day FROM last, range(0, 30) t(i) WHERE last.d IS NOT NULL
), daily AS (
  SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day,
         count(*) FILTER (WHERE prediction = 1) AS readmissions,
         count(*) FILTER (WHERE prediction = -1) AS unscored,
         count(*) AS total
  FROM scored_encounters GROUP BY 1
)
SELECT days.day, coalesce(daily.readmissions, 0)::BIGINT AS readmissions,
       coalesce(daily.unscored, 0)::BIGINT AS unscored, coalesce(daily.total, 0)::BIGINT AS total
FROM days LEFT JOIN daily USING (day) ORDER BY days.day
"""
DISTINCT_PATIENTS_SQL = "SELECT count(DISTINCT patient_nbr)::BIGINT AS patients FROM scored_encounters"


def duplicate_scored_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Per micro-batch time, rows written more than once."""
    from carelane.operators.audits import duplicate_scored_rows as audit
    return audit(_scored(spark, tables))


DUPLICATE_SCORED_ROWS_SQL = (
    "SELECT timestamp, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows, "
    "(sum(c) - count(*))::BIGINT AS surplus "
    "FROM (SELECT *, count(*) AS c FROM scored_encounters GROUP BY ALL) GROUP BY timestamp HAVING sum(c) > count(*)"
)


def readmission_rate_by_discharge(spark: SparkSession, tables: str) -> DataFrame:
    """Share of scored rows predicted readmitted per discharge disposition."""
    return ops.readmission_rate_by_discharge(_scored(spark, tables))


def score_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Daily mean probability and unscored share, to watch the serving model drift."""
    return ops.score_drift(_scored(spark, tables))


READMISSION_RATE_BY_DISCHARGE_SQL = (
    "SELECT discharge_disposition_id, count(*)::BIGINT AS rows, "
    "count(*) FILTER (WHERE prediction = 1)::BIGINT AS readmitted, "
    "((count(*) FILTER (WHERE prediction = 1) * 20000 + count(*)) // (2 * count(*)))::DOUBLE / 100 "
    "AS readmission_rate FROM scored_encounters GROUP BY discharge_disposition_id"
)
SCORE_DRIFT_SQL = (
    "SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*)::BIGINT AS rows, "
    "avg(CASE WHEN prediction <> -1 THEN proba_1::DOUBLE END) AS mean_proba, "
    "avg(CASE WHEN prediction <> -1 THEN 0.0 ELSE 1.0 END)::DOUBLE AS unscored_share "
    "FROM scored_encounters GROUP BY 1 ORDER BY 1"
)
