"""Removing lines that other documents hold too, with an index that can take documents in and out.

The index keeps exact references, which document holds which line, as a log of changes.  Beside it
lie cuckoo filters, one for each shard of lines: a line has one print in its shard's filter while one
document holds it, and two from the second document on.  Lines with fewer than two prints are
certainly no repeats, so only the others are looked up in the references.  Since a filter can forget,
removing a document makes its lines unique again where they were before it came.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelane.llm import cuckoo
from carelane.llm.frames import checkpointed, map_texts
from carelane.sources.store import VersionedTable

SHARD_LINES = 1 << 16  # distinct lines of a shard when its filters are laid out
LEAST_LENGTH = 10  # code points, from which a line counts
FILTERS = "shard long, shards long, prints long, room long, slots binary"


def line_key(line: bytes, least: int) -> bytes | None:
    """What equal lines share, without white space around them and in lower case (A-Z); None for short ones."""
    line = line.strip().lower()
    if len(line) < 4 * least and len(line.decode("utf-8", "replace")) < least:
        return None
    return hashlib.md5(line, usedforsecurity=False).digest()


def references(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = LEAST_LENGTH) -> DataFrame:
    """``key, doc_id`` for each distinct line of each document that has an id."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, rows = [], []
        for row, value in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
            found = {line_key(line, least) for line in (value or b"").split(b"\n")} - {None}
            keys += found
            rows += [row] * len(found)
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), batch.column(0).take(pa.array(rows, pa.int64()))], ["key", "doc_id"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return map_texts(rows.where("doc_id is not null"), "text", run, "key binary, doc_id long")


def _halves(keys: pa.ChunkedArray) -> np.ndarray:
    """The first 64 bits of each key."""
    return np.frombuffer(b"".join(keys.to_pylist()), dtype=np.int64)[::2].copy()


class LineIndex:
    """Which documents hold which lines, kept in ``folder``, which all executors must reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = VersionedTable(spark, f"{folder}/references")
        self.filters = VersionedTable(spark, f"{folder}/filters")

    def insert(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> None:
        """Take in documents.  A document that comes in twice is one holder, and stays one until it is deleted."""
        self._change(references(docs, doc_id, text).withColumn("present", F.lit(True)))

    def delete(self, ids: DataFrame, doc_id: str = "doc_id") -> None:
        """Take out the documents with these ids; others are ignored."""
        gone = ids.select(F.col(doc_id).cast("long").alias("doc_id")).distinct()
        self._change(self._holders().join(gone, "doc_id", "left_semi").select("key", "doc_id", F.lit(False).alias("present")))

    def _versions(self) -> DataFrame:
        parts = [self.log.read(v).withColumn("version", F.lit(v)) for v in self.log.versions()]
        out = parts[0] if parts else self.spark.createDataFrame([], "key binary, doc_id long, present boolean, version int")
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def _holders(self) -> DataFrame:
        """Every line with each document that holds it now: the last change decides."""
        last = self._versions().groupBy("key", "doc_id").agg(F.max_by("present", "version").alias("present"))
        return last.where("present").select("key", "doc_id")

    def _change(self, changes: DataFrame) -> None:
        version = self.log.write_new(changes)
        batch = self.log.read(version)
        touched = self._versions()
        if len(self.log.versions()) > 1:
            touched = touched.join(batch.select("key").distinct(), "key", "left_semi")
        before = F.coalesce(F.max_by("present", F.when(F.col("version") < version, F.col("version"))), F.lit(False))
        pairs = touched.groupBy("key", "doc_id").agg(before.alias("before"), F.max_by("present", "version").alias("now"))
        counts = pairs.groupBy("key").agg(F.count_if("before").alias("before"), F.count_if("now").alias("now"))
        changed = checkpointed(counts.select("key", (F.least("now", F.lit(2)) - F.least("before", F.lit(2))).alias("prints")).where("prints <> 0"))
        old = self.filters.read()
        used = old.agg(F.sum("prints"), F.sum("room")).first() if old else None
        added = changed.agg(F.sum("prints"), F.count("*")).first()
        if used is None or (used[0] or 0) + (added[0] or 0) > (used[1] or 0):  # lay the filters out anew, from all references
            held = self._holders().groupBy("key").agg(F.least(F.count("*"), F.lit(2)).alias("prints")) if old else changed
            changed = checkpointed(held)
            shards = max(1, -(-changed.count() // SHARD_LINES))
            old = self.spark.createDataFrame([], FILTERS)
        else:
            shards = old.agg(F.max("shards")).first()[0] or 1
        self.filters.write_new(self._by_shard(changed, shards, old, _updated, FILTERS))

    @staticmethod
    def _by_shard(keys: DataFrame, shards: int, filters: DataFrame, function, schema: str) -> DataFrame:
        """Bring each shard's lines, which are bounded in number, and its filter together."""
        shard = F.pmod(F.xxhash64("key"), F.lit(shards).cast("long"))
        dealt = keys.withColumn("shard", shard).withColumn("shards", F.lit(shards).cast("long"))
        return dealt.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(function, schema)

    def repeats(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """``key, doc_id``: the lines of ``docs`` that another indexed document with a smaller id holds."""
        held = checkpointed(references(docs, doc_id, text))
        filters = self.filters.read()
        if filters is None:
            return held.limit(0)
        shards = filters.agg(F.max("shards")).first()[0] or 1
        maybe = self._by_shard(held.select("key").distinct(), shards, filters, _perhaps_repeated, "key binary")
        first = checkpointed(self._holders().join(checkpointed(maybe), "key", "left_semi")
                             .groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("holders")).where("holders > 1"))
        return held.join(first, "key").where("doc_id <> first").select("key", "doc_id").distinct()


def _updated(lines: pa.Table, filters: pa.Table) -> pa.Table:
    """A shard's filter after some lines gained or lost prints."""
    if not lines.num_rows:
        return filters
    keys, prints = _halves(lines.column("key")), lines.column("prints").to_numpy()
    if filters.num_rows:
        table = np.frombuffer(filters.column("slots")[0].as_py(), np.uint16).reshape(-1, cuckoo.PLACES).copy()
    else:
        table = cuckoo.empty(max(SHARD_LINES, int(prints.sum())) * 3 // 2)
    for times in (1, 2):
        cuckoo.remove(table, keys[prints <= -times])
    for times in (1, 2):
        cuckoo.add(table, keys[prints >= times])
    return pa.table({"shard": lines.column("shard")[:1], "shards": lines.column("shards")[:1], "prints": [np.count_nonzero(table)],
                     "room": [int(table.size * cuckoo.FULLEST)], "slots": pa.array([table.tobytes()], pa.binary())})


def _perhaps_repeated(lines: pa.Table, filters: pa.Table) -> pa.Table:
    """The lines that seem to have two prints or more."""
    if not lines.num_rows or not filters.num_rows:
        return pa.table({"key": pa.array([], pa.binary())})
    table = np.frombuffer(filters.column("slots")[0].as_py(), np.uint16).reshape(-1, cuckoo.PLACES)
    return lines.select(["key"]).filter(pa.array(cuckoo.held(table, _halves(lines.column("key"))) > 1))


def without_repeats(docs: DataFrame, index: LineIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_lines, n_dropped, text``: each document without the lines that an earlier one holds.

    Lines are equal if they are the same but for white space around them and A-Z in either case.  Lines
    of fewer than ten code points always stay.  Of all indexed documents that hold a line, the one with
    the smallest id keeps it.  A null or empty text is one empty line.  Rows without an id keep all lines;
    rows with the same id count as one document.  Other columns are ignored.
    """
    dropped = (index.repeats(docs, doc_id, text).groupBy("doc_id").agg(F.collect_list("key").alias("dropped")))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        total, gone, texts = [], [], []
        for value, keys in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("dropped").to_pylist()):
            lines = (value or b"").split(b"\n")
            keys = set(keys or ())
            kept = [line for line in lines if line_key(line, LEAST_LENGTH) not in keys] if keys else lines
            total.append(len(lines))
            gone.append(len(lines) - len(kept))
            texts.append(b"\n".join(kept))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
                                           pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])

    return map_texts(rows.join(dropped, "doc_id", "left"), "text", run, "doc_id long, n_lines long, n_dropped long, text string")
