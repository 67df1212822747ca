"""Language identification with n-gram filters that answer for all languages at once.

Every language has a Bloom filter of its characteristic letter trigrams.  The filters are
bit-sliced: slot ``i`` of one array holds bit ``i`` of every language's filter, so reading a
trigram's slots and AND-ing them gives the set of languages that contain it.  A document counts,
per language, how many of its trigrams are in the filter, takes off what the filter's fill would
answer by chance, and picks the language with the most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.llm.frames import map_texts, text_function

SLOTS_LOG2 = 20
PROBES = 3
UNDETERMINED = "und"
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def trigrams(texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All lower-cased trigrams around a letter, other characters read as a space, and where each text's begin.

    The second array has one entry more than there are texts.
    """
    lowered = [(t or "").lower() for t in texts]
    points = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    is_letter = letters[points]
    points = np.where(is_letter, points, 32).astype(np.uint64)
    middles = np.flatnonzero(is_letter)
    codes = (points[middles - 1] << np.uint64(42)) | (points[middles] << np.uint64(21)) | points[middles + 1]
    ends = np.cumsum([0] + [len(t) + 1 for t in lowered])
    return codes, np.searchsorted(middles, ends + 1)


def slots(codes: np.ndarray) -> list[np.ndarray]:
    return [(codes * m) >> np.uint64(64 - SLOTS_LOG2) for m in MULTIPLIERS[:PROBES]]


@dataclass
class LanguageFilters:
    languages: list[str]
    sliced: np.ndarray  # one bit per language in each slot
    by_chance: np.ndarray  # per language: share of foreign trigrams that its filter accepts

    @classmethod
    def build(cls, languages: list[str], codes: np.ndarray, masks: np.ndarray) -> LanguageFilters:
        """From trigrams and, for each, the bitmask of languages that it is characteristic of."""
        sliced = np.zeros(1 << SLOTS_LOG2, dtype=masks.dtype)
        for slot in slots(codes):
            np.bitwise_or.at(sliced, slot, masks)
        one = masks.dtype.type(1)
        fill = [np.count_nonzero(sliced & (one << masks.dtype.type(i))) / len(sliced) for i in range(len(languages))]
        return cls(languages, sliced, np.array(fill) ** PROBES)

    def shares(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each text and language, the corrected share of the text's trigrams in that language's filter."""
        first, *more = slots(codes)
        found = self.sliced[first]
        for slot in more:
            found &= self.sliced[slot]
        total, out = np.diff(starts), np.zeros((len(starts) - 1, len(self.languages)))
        full = total > 0
        if not full.any():
            return out
        for i, chance in enumerate(self.by_chance):
            hit = (found >> found.dtype.type(i)) & found.dtype.type(1)
            counted = np.add.reduceat(hit, starts[:-1][full], dtype=np.int64)
            out[full, i] = np.clip((counted / total[full] - chance) / (1 - chance), 0, 1)
        return out


def learn_filters(sample: DataFrame, language: str = "lang", text: str = "text", least_share: float = 0.3,
                  grams: int = 20_000) -> LanguageFilters:
    """Fit the filters to a bounded sample of documents with known languages (64 at most).

    A trigram is characteristic of the languages in which it is at least ``least_share`` as
    frequent as where it is most frequent.  The ``grams`` most frequent trigrams of each language
    are considered; they are counted on the executors.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        letters = letter_table()
        out = []
        names = np.array(batch.column(0).to_pylist(), dtype=object)
        for name in sorted(set(names)):
            codes, _ = trigrams([t for t, n in zip(batch.column(1).to_pylist(), names) if n == name], letters)
            values, counts = np.unique(codes, return_counts=True)
            out += zip([name] * len(values), values.astype(np.int64).tolist(), counts.tolist())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))],
                                          ["lang", "code", "n"])

    rows = sample.select(F.col(language).alias("lang"), F.col(text).alias("text")).where("lang is not null")
    counted = map_texts(rows, "text", run, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = (counted.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
           .withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= grams)
           .select("lang", "code", "share").toPandas())
    languages = sorted(top["lang"].unique())
    if len(languages) > 64:
        raise ValueError("the filters hold at most 64 languages")
    kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.dtype(t).itemsize * 8 >= len(languages))
    top["best"] = top.groupby("code")["share"].transform("max")
    top = top[top["share"] >= least_share * top["best"]]
    bits = np.left_shift(np.uint64(1), top["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=np.uint64))
    codes, place = np.unique(top["code"].to_numpy(dtype=np.int64), return_inverse=True)
    masks = np.zeros(len(codes), dtype=np.uint64)
    np.bitwise_or.at(masks, place, bits)
    return LanguageFilters.build(languages, codes.astype(np.uint64), masks.astype(kind))


def identify(docs: DataFrame, filters: LanguageFilters, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``lang_pred`` and ``score`` (share of the trigrams known in that language) per document.

    The language of a null text, a text without letters, or any text when no language was learned
    is ``und`` with score 0.  Ties go to the language first in alphabetical order.  Null ids and
    repeated rows come back as they are.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if "letters" not in memo:
            memo["letters"] = letter_table()
        codes, starts = trigrams(batch.column(1).to_pylist(), memo["letters"])
        shares = filters.shares(codes, starts)
        known = (np.diff(starts) > 0) & (len(filters.languages) > 0)
        best = shares.argmax(axis=1) if filters.languages else np.zeros(len(known), dtype=int)
        score = np.where(known, shares.max(axis=1, initial=0), 0.0)
        names = [filters.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score)],
                                          ["doc_id", "lang_pred", "score"])

    memo: dict[str, np.ndarray] = {}
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return map_texts(rows, "text", run, "doc_id long, lang_pred string, score double")


def language_of(text: Column, filters: LanguageFilters) -> Column:
    """The language of one text column, as ``identify`` finds it.

    Null where that is undetermined, and also where none of the text's trigrams is known in any language
    beyond what the filters report by chance: such a text is junk or in a language that was not learned.
    """
    memo: dict[str, np.ndarray] = {}

    def run(texts: pa.Array) -> pa.Array:
        if "letters" not in memo:
            memo["letters"] = letter_table()
        codes, starts = trigrams(texts.to_pylist(), memo["letters"])
        shares = filters.shares(codes, starts)
        return pa.array([filters.languages[b] if best > 0 else None for b, best in zip(shares.argmax(axis=1), shares.max(axis=1))], pa.string())

    return text_function(run, "string")(text)
