"""Data-quality audits: repeated writes, redelivered messages, codes and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.functions.diagnosis import diagnosis_group, is_rejected_code
from carelane.schema import DIAGNOSIS_COLUMNS, TEXT_FEATURES


def duplicate_scored_rows(scored: DataFrame) -> DataFrame:
    """Per timestamp with repeated rows: rows, distinct rows and the surplus.

    First the table is reduced to distinct rows with their multiplicity (the
    map side already merges copies), then those are counted per timestamp;
    a timestamp holding most of the table is still only partial counts per
    task, never one large group.
    """
    cols = [F.col(f"`{c}`") for c in scored.columns]
    # as text, so that 0.0 and -0.0 differ
    cols += [F.col(f"`{c}`").cast("string").alias(f"{c}_text") for c, t in scored.dtypes if t in ("float", "double")]
    per_row = scored.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_ts = per_row.groupBy("timestamp").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_ts.select(
        "timestamp", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("surplus")
    ).filter(F.col("surplus") > 0)


def duplicate_messages(messages: DataFrame, is_object) -> DataFrame:
    """Message values held by two or more messages, with the first and last position.

    Values are grouped by their SHA-256 digest and length rather than by the
    bytes themselves, so the shuffle moves 40 bytes per message instead of a
    value of several kilobytes.  Identical bytes are either all a JSON object
    or none, so the (costly) JSON check runs on one kept copy per repeated
    value, after grouping, instead of on every message.  ``is_object`` maps a
    value column to that check.
    """
    grouped = messages.groupBy(F.sha2(F.col("value"), 256).alias("digest"), F.length("value").alias("len")).agg(
        F.min("message_id").alias("first_message_id"),
        F.max("message_id").alias("last_message_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min_by("value", "message_id").alias("value"),
    )
    repeated = grouped.filter(F.col("copies") >= 2)
    return repeated.filter(is_object(F.col("value"))).select("first_message_id", "last_message_id", "copies")


def _diagnosis_cells(encounters: DataFrame) -> DataFrame:
    pairs = ", ".join(f"'{c}', {c}" for c in DIAGNOSIS_COLUMNS)
    return encounters.selectExpr(f"stack({len(DIAGNOSIS_COLUMNS)}, {pairs}) as (column_name, code)")


def group_diagnoses(encounters: DataFrame) -> DataFrame:
    """Every raw diagnosis code, its group and how many cells hold it.

    Counting happens first; the group rule then runs once per distinct code.
    """
    counts = _diagnosis_cells(encounters).groupBy("code").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select("code", diagnosis_group("code").alias("diag_group"), "occurrences")


def strict_diagnosis_check(encounters: DataFrame) -> DataFrame:
    """Codes the strict grouping rejects, per diagnosis column, with their row counts."""
    cells = _diagnosis_cells(encounters)
    return (
        cells.filter(is_rejected_code("code"))
        .groupBy("column_name", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def text_cells(cleaned: DataFrame) -> DataFrame:
    """(feature, category) for each of the 31 text features of each row."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in TEXT_FEATURES)
    return cleaned.selectExpr(f"stack({len(TEXT_FEATURES)}, {pairs}) as (feature, category)")


def unknown_categories(cleaned: DataFrame, encoder: DataFrame) -> DataFrame:
    """(feature, category, rows) for values the encoder has no code for.

    Cells are counted per distinct (feature, category) first, so the anti
    join sees one row per pair; the encoder side is the fixed category list.
    """
    counts = text_cells(cleaned).groupBy("feature", "category").agg(F.count(F.lit(1)).alias("rows"))
    known = encoder.select("feature", "category").distinct()
    return counts.join(
        known,
        (counts["feature"] == known["feature"]) & counts["category"].eqNullSafe(known["category"]),
        "left_anti",
    )
