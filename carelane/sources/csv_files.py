"""Headed CSV files of encounter records.

Writing keeps every text value exactly: leading and trailing spaces are not
trimmed, NULL is an empty field and an empty string is a quoted empty field.
Reading uses a declared schema and turns the usual missing-value words into
NULL for text columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values read as missing: the empty field and the common NA spellings of CSV tools.
NA_WORDS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV part files, quoting fields that need it."""
    df.write.mode("overwrite").options(**_OPTIONS, nullValue="", emptyValue='""').csv(path)


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether some field holds a line break: only then does a line have an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with a declared schema; NA words and empty text become NULL.

    Files are split over many tasks unless a field holds a line break, which a first scan finds out.
    """
    multi_line = str(has_line_breaks(spark, path)).lower()
    raw = spark.read.options(**_OPTIONS, multiLine=multi_line, nullValue="", emptyValue="", mode="PERMISSIVE").schema(schema).csv(path)
    out = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(~(c.isin(NA_WORDS) | (c == "")), c)
        out.append(c.alias(f.name))
    return raw.select(*out)
