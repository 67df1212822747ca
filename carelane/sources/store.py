"""A table kept in versions: one Parquet folder per version, never changed once written.

Spark marks a folder as complete when its job has ended, so a version that a stopped job left
half-written is not seen, and its number is not used again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelane.session import list_dir, path_exists


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def _begun(self) -> list[int]:
        return sorted(int(n[1:]) for n in list_dir(self.spark, self.root) if n[:1] == "v" and n[1:].isdigit())

    def versions(self) -> list[int]:
        return [v for v in self._begun() if path_exists(self.spark, f"{self._path(v)}/_SUCCESS")]

    def latest_version(self) -> int | None:
        return max(self.versions(), default=None)

    def read(self, version: int | None = None) -> DataFrame | None:
        """A version's rows, by default the latest one's; None if there is none."""
        version = self.latest_version() if version is None else version
        return None if version is None else self.spark.read.parquet(self._path(version))

    def write_new(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        version = max(self._begun(), default=0) + 1
        df.write.mode("errorifexists").parquet(self._path(version))
        return version


class GrowingTable(VersionedTable):
    """A versioned table that only grows: each version's folder holds the rows that it added.

    A version is read together with all before it, so that growing never rewrites what is stored.
    """

    def read(self, version: int | None = None) -> DataFrame | None:
        parts = [self._path(v) for v in self.versions() if version is None or v <= version]
        return self.spark.read.parquet(*parts) if parts else None
