"""Shared steps: Arrow mapping in bounded slices, checkpoints, the hold-out rule, labelled samples."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.session import work_root

SLICE_BYTES = 1_000_000  # numpy's temporary arrays take about fifty times as much


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text each (one row at least)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def return_memory() -> None:
    """Give freed memory back to the system, since an executor keeps its Python workers for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def map_texts(df: DataFrame, text: str, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``function`` to every slice of ``df``; memory stays bounded however the rows are dealt out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield function(part)
            return_memory()

    return df.mapInArrow(run, schema)


def text_function(function: Callable[[pa.Array], pa.Array], kind: str) -> Callable[[Column], Column]:
    """A column function that gets the texts in the same small slices as ``map_texts``.

    It counts as nondeterministic, so that a filter on its result does not compute it twice.
    """

    @F.arrow_udf(kind)
    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        out = [function(part.column(0)) for part in slices(batch, "text")]
        return_memory()
        return pa.concat_arrays(out) if out else function(texts)

    return run.asNondeterministic()


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there."""
    work_root(df.sparkSession)
    return df.checkpoint()


def held_out(doc_id: str) -> Column:
    """Whether a document is kept out of all learning: one in five by checksum, and rows without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def balanced_sample(labels: DataFrame, label: str, per_class: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``per_class`` learnable rows of each class (all, where there are fewer), chosen by a hash of the id.

    The number of classes is that of the label's values, which the caller knows to be few.
    """
    rows = labels.where(F.col(label).isNotNull() & ~held_out(doc_id))
    sizes = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return rows
    draw = F.pmod(F.xxhash64(F.lit("sample"), doc_id), F.lit(1_000_000))
    share = F.lit(0)
    for value, n in sizes.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(round(1_000_000 * min(1, per_class / n)))).otherwise(share)
    return rows.where(draw < share)
