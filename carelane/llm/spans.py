"""Spans found in texts: how they are returned, summed up in a digest, and masked."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.llm.frames import map_texts, text_function

SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


class Span(NamedTuple):
    """A find in a text: code points ``start`` to ``end`` (exclusive); ``base`` if a fixed pattern alone decides it."""

    kind: str
    start: int
    end: int
    base: bool


def overlaps(start: int, end: int, spans: list[Span]) -> bool:
    return any(s.start < end and start < s.end for s in spans)


def find_in_texts(docs: DataFrame, finder: Callable[[str], list[Span]], doc_id: str, text: str) -> DataFrame:
    """Columns ``doc_id`` and ``spans`` for every row; ``finder`` gets each whole text (a null one as empty)."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[s._asdict() for s in finder(t)] if t else [] for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, ARROW_SPANS)], ["doc_id", "spans"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return map_texts(rows, "text", run, f"doc_id long, spans {SPANS}")


def masked(text: Column, finder: Callable[[str], list[Span]]) -> Column:
    """The text with every found span replaced by its kind in angle brackets; null stays null."""

    def mask(value: str | None) -> str | None:
        if not value:
            return value
        out, at = [], 0
        for span in sorted(finder(value), key=lambda s: (s.start, -s.end)):
            if span.end > at:
                out += [value[at:max(at, span.start)], f"<{span.kind}>" if span.start >= at else ""]
                at = span.end
        return "".join(out) + value[at:]

    return text_function(lambda texts: pa.array(map(mask, texts.to_pylist()), pa.string()), "string")(text)


def counted(spans: str, kinds: list[str]) -> list[Column]:
    """Number of base spans of each kind, as ``n_<kind>``."""
    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")

    return [number(kind).alias(f"n_{kind}") for kind in kinds]


def written(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of each span by start, then by the order of ``kinds``, joined with commas."""
    order = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"),
                                                  s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
