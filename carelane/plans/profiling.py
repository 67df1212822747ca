"""Profiling and audit jobs over the raw encounter file and the training history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelane.functions.diagnosis import DIAGNOSIS_RANGES
from carelane.operators import audits, cleaning, drift, profiling
from carelane.schema import FEATURES, HISTORY_RAW_FIELDS, INTEGER_COLUMNS
from carelane.sources.tables import read_table

RAW = "encounter_history"
HISTORY = "readmission_history"


def missing_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """Share of missing values (NULL, or ``?`` for text) in every column of the raw file."""
    return cleaning.missing_ratios(read_table(spark, tables, RAW))


def sparse_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Columns the history cleaning drops as too sparse, with their missing ratio."""
    return cleaning.sparse_columns(read_table(spark, tables, RAW))


def describe_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max of the integer columns."""
    return profiling.describe(read_table(spark, tables, RAW), INTEGER_COLUMNS, exact=True)


def approx_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """As ``describe_numeric`` with quartiles from a bounded-memory sketch."""
    return profiling.describe(read_table(spark, tables, RAW), INTEGER_COLUMNS, exact=False)


def feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """How far each feature of the scored encounters has moved away from the training history."""
    return drift.feature_drift(read_table(spark, tables, HISTORY), read_table(spark, tables, "scored_encounters"), FEATURES)


def sample_head(spark: SparkSession, tables: str) -> DataFrame:
    """The first five raw encounters by encounter id."""
    return profiling.head_rows(read_table(spark, tables, RAW), 5)


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Training-history rows per label."""
    return profiling.class_balance(read_table(spark, tables, HISTORY))


def null_label_audit(spark: SparkSession, tables: str) -> DataFrame:
    """History rows without a label."""
    return profiling.null_labels(read_table(spark, tables, HISTORY))


def feedback_label_audit(spark: SparkSession, tables: str) -> DataFrame:
    """History rows per label that is not a clean 0 or 1."""
    return profiling.unclean_labels(read_table(spark, tables, HISTORY))


def group_diagnoses(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw diagnosis code with its group and number of occurrences."""
    return audits.group_diagnoses(read_table(spark, tables, RAW))


def strict_diagnosis_check(spark: SparkSession, tables: str) -> DataFrame:
    """Raw diagnosis codes that the strict grouping rejects."""
    return audits.strict_diagnosis_check(read_table(spark, tables, RAW))


def _missing_sql(where: str) -> str:
    parts = []
    for name, dtype in HISTORY_RAW_FIELDS:
        cond = f"{name} IS NULL" + (f" OR {name} = '?'" if isinstance(dtype, T.StringType) else "")
        parts.append(f"SELECT '{name}' AS column_name, avg(CASE WHEN {cond} THEN 1.0 ELSE 0.0 END)::DOUBLE "
                     f"AS missing_ratio FROM encounter_history {where}")
    return " UNION ALL ".join(parts)


def _group_case(col: str) -> str:
    head = f"split_part({col}, '.', 1)"
    ranges = " ".join(
        f"WHEN TRY_CAST({head} AS INTEGER) BETWEEN {lo} AND {hi} THEN '{name}'" for lo, hi, name in DIAGNOSIS_RANGES
    )
    return (
        f"CASE WHEN {col} IS NULL OR {col} IN ('?', 'unknown', '') THEN 'unknown' "
        f"WHEN upper(left({col}, 1)) = 'V' THEN 'supplemental' "
        f"WHEN upper(left({col}, 1)) = 'E' THEN 'injury' "
        f"WHEN NOT regexp_full_match({head}, '[1-9][0-9]{{0,2}}') THEN 'unknown' "
        f"{ranges} ELSE 'unknown' END"
    )


# DuckDB statements of the same results, over views named like the tables.
MISSING_RATIO_SQL = _missing_sql("")
SPARSE_COLUMNS_SQL = (
    f"SELECT * FROM ({_missing_sql("WHERE readmitted IS DISTINCT FROM '>30'")}) WHERE missing_ratio > 0.3"
)
DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean, "
    f"stddev_samp({c})::DOUBLE AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25)::DOUBLE AS q25, quantile_cont({c}, 0.5)::DOUBLE AS q50, "
    f"quantile_cont({c}, 0.75)::DOUBLE AS q75, max({c})::DOUBLE AS max FROM encounter_history"
    for c in INTEGER_COLUMNS
)
SAMPLE_HEAD_SQL = (
    "SELECT * FROM encounter_history ORDER BY "
    + ", ".join(f"{name} ASC NULLS FIRST" for name, _ in HISTORY_RAW_FIELDS)
    + " LIMIT 5"
)
CLASS_BALANCE_SQL = (
    "SELECT readmitted, count(*)::BIGINT AS rows FROM readmission_history WHERE readmitted IS NOT NULL "
    "GROUP BY readmitted ORDER BY rows DESC, readmitted ASC"
)
NULL_LABEL_AUDIT_SQL = "SELECT * FROM readmission_history WHERE readmitted IS NULL"
FEEDBACK_LABEL_AUDIT_SQL = (
    "SELECT readmitted, count(*)::BIGINT AS rows FROM readmission_history "
    "WHERE readmitted IS NULL OR readmitted NOT IN (0, 1) GROUP BY readmitted"
)
_DIAG_CELLS = (
    "SELECT 'diag_1' AS column_name, diag_1 AS code FROM encounter_history UNION ALL "
    "SELECT 'diag_2', diag_2 FROM encounter_history UNION ALL SELECT 'diag_3', diag_3 FROM encounter_history"
)
GROUP_DIAGNOSES_SQL = (
    f"SELECT code, {_group_case('code')} AS diag_group, count(*)::BIGINT AS occurrences "
    f"FROM ({_DIAG_CELLS}) GROUP BY code"
)
STRICT_DIAGNOSIS_CHECK_SQL = (
    f"SELECT column_name, code, count(*)::BIGINT AS rows FROM ({_DIAG_CELLS}) "
    "WHERE code IS NOT NULL AND code NOT IN ('?', 'unknown') AND upper(left(code, 1)) NOT IN ('V', 'E') "
    "AND NOT coalesce(regexp_full_match(split_part(code, '.', 1), '[1-9][0-9]{0,2}'), false) "
    "GROUP BY column_name, code"
)


def _value_cells(table: str) -> str:
    return " UNION ALL ".join(f"SELECT '{f}' AS feature, {f}::VARCHAR AS value FROM {table}" for f in FEATURES)


FEATURE_DRIFT_SQL = f"""
WITH o AS (SELECT feature, value, count(*) AS n FROM ({_value_cells("readmission_history")}) GROUP BY ALL),
s AS (SELECT feature, value, count(*) AS n FROM ({_value_cells("scored_encounters")}) GROUP BY ALL),
j AS (SELECT coalesce(o.feature, s.feature) AS feature, coalesce(o.n, 0) AS o, coalesce(s.n, 0) AS s
      FROM o FULL JOIN s ON o.feature = s.feature AND o.value IS NOT DISTINCT FROM s.value)
SELECT feature, sum(abs(o::DOUBLE / (SELECT count(*) FROM readmission_history) - s::DOUBLE / (SELECT count(*) FROM scored_encounters))) / 2 AS distance,
       count(*) FILTER (WHERE o = 0)::BIGINT AS new_values, coalesce(sum(s) FILTER (WHERE o = 0), 0)::BIGINT AS new_value_rows
FROM j GROUP BY feature
"""
