"""The table folder: one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelane.session import path_exists


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` datasets."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` when it has fewer partitions than the cluster has cores.

    A small table stored as one file scans as a single task; CPU-heavy work
    on it (JSON parsing, model fitting) would then use one core.  Large
    inputs already scan as many tasks and are returned untouched, so this
    never adds a shuffle where the data is big.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *[F.col(k) for k in keys]) if keys else df.repartition(target)


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return path_exists(spark, table_path(folder, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_key(spark: SparkSession, folder: str, name: str) -> str:
    """What names the state of a stream over table ``name``.

    A table stored as one file can be replaced under the same name.  Its length and time of change
    are part of the key, so the new file is read from its start instead of being taken for done.
    """
    path = table_path(folder, name)
    if is_directory(spark, path):
        return path
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(file)
    return f"{path}:{status.getLen()}:{status.getModificationTime()}"


BYTES_PER_TRIGGER = 256 << 30  # of source files in one micro-batch; a larger backlog takes several


def stream_table(spark: SparkSession, folder: str, name: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Table ``name`` as a streaming source of appended Parquet files.

    A table stored as a folder of part files is watched as that folder; a
    table stored as one file is watched through a file-name filter on its
    parent folder.  The schema is taken from the current data.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))
