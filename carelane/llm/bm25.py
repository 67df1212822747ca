"""Exact best-match search (BM25) for whole documents: every query document asks for all of its terms.

Queries go to the tasks in blocks.  A task turns its documents into postings by term, in blocks of
similar documents.  The greatest weight of each term in a block bounds the score of its documents, so
a query skips all blocks that cannot reach its best results so far.  Average length and rarity are
corpus-wide, so the best of all tasks' best are the best of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.llm.frames import checkpointed, map_texts, return_memory, slices
from carelane.llm.words import distinct_words

SATURATION, LENGTH_WEIGHT = 1.2, 0.75
QUERY_BLOCK = 8192  # queries of a block
BLOCK_TERMS = 2_000_000  # terms of all queries of a block together
COMMON_TERMS = 1024  # columns of the matrices
RUN = 256  # documents whose postings are laid out at once
BLOCK = 32  # documents under one set of term maxima
FIRST_WAVE = 8192  # documents
WAVE_GROWTH = 4
ROUNDING = 1e-12  # sums in another order may differ by this share
SIGNS = ".,;:!?\"'()[]{}<>*&%$#|-_"


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case terms without signs around them, each word's term, and where each text's words begin."""
    names, numbers, bounds = distinct_words(pc.utf8_lower(texts))
    trimmed = pc.utf8_trim(pa.array(names, pa.string()), characters=SIGNS).dictionary_encode()
    numbers = trimmed.indices.to_numpy(zero_copy_only=False)[numbers] if len(names) else numbers
    return trimmed.dictionary, numbers, bounds


def _term_counts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms, then term, text and count of each distinct pair ordered by term and text, and the texts' lengths."""
    names, numbers, bounds = terms(texts)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs, count = np.unique((numbers.astype(np.int64) << 32) | text, return_counts=True)
    return names, pairs >> 32, pairs & 0xFFFFFFFF, count, np.diff(bounds)


def term_holders(docs: DataFrame) -> DataFrame:
    """``term, held, words``: how many documents hold each term; the null term has the number of documents and words."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, term, _, _, length = _term_counts(batch.column(1))
        held = np.append(np.bincount(term, minlength=len(names)), len(length))
        words = np.append(np.zeros(len(names), np.int64), length.sum())
        return pa.RecordBatch.from_arrays([pa.array([*names.to_pylist(), None], pa.string()), pa.array(held), pa.array(words)], ["term", "held", "words"])

    counts = map_texts(docs, "text", run, "term string, held long, words long")
    return counts.groupBy("term").agg(F.sum("held").alias("held"), F.sum("words").alias("words"))


def query_terms(docs: DataFrame, rarity: DataFrame, count: int | None = None) -> DataFrame:
    """The terms of each document, or only the ``count`` most telling (frequency times rarity): ``query_id, term, rarity``."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, term, text, times, _ = _term_counts(batch.column(1))
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), names.take(pa.array(term)), pa.array(times)], ["query_id", "term", "times"])

    used = map_texts(docs, "text", run, "query_id long, term string, times long").where("term <> ''").join(rarity, "term")
    if count is not None:
        order = Window.partitionBy("query_id").orderBy(F.desc(F.col("times") * F.col("rarity")), "term")
        used = used.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)
    return used.select("query_id", "term", "rarity")


class QueryBlock:
    """Queries as numbers: their ids in order, the terms from common to rare, and the queries that ask for each term."""

    def __init__(self, asked: pa.Table):
        coded = asked.column("term").combine_chunks().dictionary_encode()
        term = coded.indices.to_numpy()
        rarity = np.zeros(len(coded.dictionary))
        rarity[term] = asked.column("rarity").to_numpy()
        order = np.argsort(rarity, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.terms, self.rarity = coded.dictionary.take(pa.array(order)), rarity[order]
        self.ids, query = np.unique(asked.column("query_id").to_numpy(), return_inverse=True)
        by_term = np.argsort(place[term], kind="stable")
        self.queries = query[by_term]
        self.bounds = np.searchsorted(place[term][by_term], np.arange(len(order) + 1))

    def matrix(self) -> np.ndarray:
        """Rarity of the common terms that each query asks for."""
        common = min(COMMON_TERMS, len(self.terms))
        out = np.zeros((len(self.ids), common))
        term = np.repeat(np.arange(common), np.diff(self.bounds[:common + 1]))
        out[self.queries[:len(term)], term] = self.rarity[term]
        return out

    def rare_scores(self, first_rare: int, doc: np.ndarray, term: np.ndarray, weight: np.ndarray, count: int) -> np.ndarray:
        """What the rarer terms of ``count`` documents add to each query's score, from the queries that ask for them."""
        rare = term >= first_rare
        doc, term, weight = doc[rare], term[rare], weight[rare]
        first, asking = self.bounds[term], self.bounds[term + 1] - self.bounds[term]
        at = np.repeat(first - np.cumsum(asking) + asking, asking) + np.arange(asking.sum())
        cell = self.queries[at] * count + np.repeat(doc, asking)
        return np.bincount(cell, np.repeat(weight * self.rarity[term], asking), minlength=len(self.ids) * count).reshape(-1, count)


def blocks_of(doc: np.ndarray, term: np.ndarray, count: int) -> np.ndarray:
    """An order of documents in which neighbours share their most common term, so that blocks hold similar ones."""
    kind = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(kind, doc, term)
    return np.argsort(kind, kind="stable")


def best_of_each(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` best documents of each query are; scores that differ by rounding alone tie, and the smaller id wins."""
    order = np.lexsort((-score, query))
    q, s = query[order], score[order]
    level = np.cumsum((np.diff(q, prepend=-1) != 0) | (np.diff(s, prepend=0) < -ROUNDING * s))
    order = order[np.lexsort((doc[order], level))]
    starts = np.flatnonzero(np.diff(q, prepend=-1))
    place = np.arange(len(q)) - np.repeat(starts, np.diff(np.append(starts, len(q))))
    return order[place < k]


def search(docs: DataFrame, asked: pa.Table, average: float, k: int, reached: dict[int, float]) -> DataFrame:
    """Documents of each task that may be among the ``k`` best for a query of a block: ``query_id, doc_id, score``.

    ``reached`` are the scores that queries' ``k``-th best documents have elsewhere.  Each task turns its
    documents into postings by term.  The greatest weight of every common term in a block of documents
    bounds what the block can score; only queries whose bound passes their ``k``-th best score look at it.
    """
    shared = docs.sparkSession.sparkContext.broadcast((asked, reached))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = QueryBlock(shared.value[0])
        matrix, known = block.matrix(), {t: i for i, t in enumerate(block.terms.to_pylist())}
        floor = np.array([shared.value[1].get(i, 0.0) for i in block.ids.tolist()])  # documents must score more to be among the best
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for part in (part for batch in batches for part in slices(batch, "text")):
            names, term, text, count, length = _term_counts(part.column(1))
            weight = count * (SATURATION + 1) / (count + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length[text] / average))
            term = np.array([known.get(n, -1) for n in names.to_pylist()], np.int64)[term]
            text, term, weight = text[term >= 0], term[term >= 0], weight[term >= 0]
            ids = part.column(0).to_numpy()
            order = blocks_of(text, term, len(ids))
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            ids, text = ids[order], place[text]
            order = np.argsort(text, kind="stable")
            text, term, weight = text[order], term[order], weight[order]
            found = [best]
            for start in range(0, len(ids), RUN):
                here, those = ids[start:start + RUN], slice(*np.searchsorted(text, [start, start + RUN]))
                doc, common = text[those] - start, term[those] < matrix.shape[1]
                scores = block.rare_scores(matrix.shape[1], doc, term[those], weight[those], len(here))
                postings = np.zeros((matrix.shape[1], len(here)))
                postings[term[those][common], doc[common]] = weight[those][common]
                starts = np.arange(0, len(here), BLOCK)
                bound = matrix @ np.maximum.reduceat(postings, starts, axis=1) + np.maximum.reduceat(scores, starts, axis=1)
                for i, at in enumerate(starts):
                    asking = np.flatnonzero(bound[:, i] * (1 + ROUNDING) > floor)
                    score = scores[asking, at:at + BLOCK] + matrix[asking] @ postings[:, at:at + BLOCK]
                    score[block.ids[asking, None] == here[None, at:at + BLOCK]] = 0
                    crowded = np.flatnonzero(np.count_nonzero(score > floor[asking, None], axis=1) > k)
                    if len(crowded):
                        floor[asking[crowded]] = np.partition(score[crowded], -k, axis=1)[:, -k] * (1 - 2 * ROUNDING)
                    query, doc = np.nonzero(score > floor[asking, None])
                    found.append((asking[query], here[at + doc], score[query, doc]))
            query, doc, score = map(np.concatenate, zip(*found))
            kept = best_of_each(query, doc, score, k)
            best = query[kept], doc[kept], score[kept]
            full = np.bincount(best[0], minlength=len(floor)) == k
            least = np.full(len(floor), np.inf)
            np.minimum.at(least, best[0], best[2])
            floor[full] = np.maximum(floor[full], least[full] * (1 - 2 * ROUNDING))
        yield pa.RecordBatch.from_arrays([pa.array(block.ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query_id", "doc_id", "score"])
        return_memory()

    found = checkpointed(docs.mapInArrow(run, "query_id long, doc_id long, score double"))
    shared.destroy()
    return found


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each query; scores that differ by rounding alone tie, and the smaller id wins."""
    falling = Window.partitionBy("query_id").orderBy(F.desc("score"))
    lower = F.coalesce(F.lag("score").over(falling) - F.col("score") > ROUNDING * F.col("score"), F.lit(True))
    level = F.sum(F.col("lower").cast("int")).over(falling.rowsBetween(Window.unboundedPreceding, 0))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("level", "doc_id"))
    out = found.groupBy("query_id", "doc_id").agg(F.max("score").alias("score")).withColumn("lower", lower).withColumn("level", level).withColumn("rank", place)
    return out.where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def search_in_waves(docs: DataFrame, asked: pa.Table, average: float, k: int, count: int) -> DataFrame:
    """The best documents for a block of queries, from waves of documents that grow by a factor.

    Every wave knows the scores that the waves before it reached, so each returns only a few documents
    for a query, however many tasks there are.
    """
    found, start, size = docs.sparkSession.createDataFrame([], "query_id long, doc_id long, score double"), 0.0, FIRST_WAVE / max(count, 1)
    place = F.pmod(F.xxhash64(F.lit("wave"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    while start < 1:
        worst = ranked(found, k).where(F.col("rank") == k).select("query_id", "score").toArrow()
        reached = {q: s * (1 - 2 * ROUNDING) for q, s in zip(*(c.to_pylist() for c in worst.columns))}
        last = start + 2 * size >= 1
        wave = docs.where((place >= start) & (place < (2 if last else start + size)))
        if not last:
            wave = wave.repartition(max(1, round(size * count / FIRST_WAVE)))
        found = checkpointed(ranked(found.union(search(wave, asked, average, k, reached)), k).drop("rank"))
        start, size = (1.0 if last else start + size), size * WAVE_GROWTH
    return found


def similar_documents(docs: DataFrame, is_query: Column, k: int = 10, query_size: int | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` best other documents for each query document: ``query_id, rank, doc_id, score``.

    A query document asks for every distinct term of its whole text, or for the ``query_size`` most
    telling ones where that is given; the search is exact.  Ties go to the smaller id.  Null and empty
    texts find nothing and are not found; rows without an id take no part.  An id that is repeated is found
    once, with its best row's score, and as a query asks for the terms of all its rows.
    """
    spark = docs.sparkSession
    columns = F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")
    rows = docs.select(*columns).where("doc_id is not null")
    holders = checkpointed(term_holders(rows))
    totals = holders.where("term is null").first()
    if not totals or not totals["words"]:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    rarity = (holders.where("term is not null and held > 1")  # a word of one document finds no other
              .select("term", F.log(1 + (totals["held"] - F.col("held") + 0.5) / (F.col("held") + 0.5)).alias("rarity")))
    wanted = checkpointed(query_terms(docs.where(is_query).select(*columns).where("doc_id is not null"), rarity, query_size))
    size = wanted.agg(F.count("*").alias("terms"), F.count_distinct("query_id").alias("queries")).first()
    blocks = max(1, -(-size["queries"] // QUERY_BLOCK), -(-size["terms"] // BLOCK_TERMS))
    found = spark.createDataFrame([], "query_id long, doc_id long, score double")
    for block in range(blocks):
        asked = wanted.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow()
        if asked.num_rows:
            found = found.union(search_in_waves(rows, asked, totals["words"] / totals["held"], k, totals["held"]))
    return ranked(found, k)
