"""Hard negatives by exact inner product, with vectors in length buckets and sorted coordinate lists.

Vectors of similar length share a bucket, which holds their directions' coordinates in sorted lists.
A score that a query must reach allows only directions within some angle of its own.  That bounds
each coordinate to a range, which two searches find in a sorted list.  The ranges of the query's
largest coordinates together leave few candidates, and those are scored exactly.  Buckets are
searched from long to short in waves; each wave knows the scores that the waves before it reached.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.llm.frames import checkpointed

BUCKET = 4096  # vectors
LENGTH_STEP = 1.1  # longest to shortest vector of a bucket
FOCUS = 5  # coordinates whose ranges are intersected
QUERY_BLOCK = 8192
AT_ONCE = 512  # queries
WAVE_GROWTH = 4
SLACK = 1e-9  # widens ranges by more than rounding can move a coordinate
QUERIES = "query_id long, label long, own_id long, vector array<long>, least double, most double"
FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int, kind: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(rows, -1)


def length_buckets(vectors: DataFrame) -> DataFrame:
    """One row per bucket, numbered from long to short vectors: ``bucket, ids, labels, vectors, order, longest``.

    ``order`` lists, for one coordinate after another, the vectors by rising value.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    kind = F.struct(F.size("vector").alias("dimensions"), F.ceil(F.log(LENGTH_STEP, F.greatest("length", F.lit(1.0)))).alias("step"))
    rows = checkpointed(vectors.withColumn("length", length).withColumn("kind", kind))
    first, number = F.lit(0), 0  # few kinds exist: lengths grow by a factor from each to the next
    share = F.lit(1)
    for r in sorted(rows.groupBy("kind").count().collect(), key=lambda r: (r.kind.dimensions, -r.kind.step)):
        here = (F.col("kind.dimensions") == r.kind.dimensions) & (F.col("kind.step") == r.kind.step)
        parts = -(-r["count"] // BUCKET)
        first, share = F.when(here, number).otherwise(first), F.when(here, parts).otherwise(share)
        number += parts
    bucket = (first + F.pmod(F.xxhash64("vec_id"), share)).cast("long")

    def build(table: pa.Table) -> pa.Table:
        values = _matrix(table.column("vector"), table.num_rows, np.int64)
        order = np.argsort(_directions(values), axis=0, kind="stable").T.astype(np.int32)
        return pa.table({"bucket": table.column("bucket")[:1], "ids": pa.array([table.column("vec_id").to_numpy()], pa.list_(pa.int64())),
                         "labels": pa.array([table.column("label").to_numpy()], pa.list_(pa.int64())),
                         "vectors": pa.array([values.ravel()], pa.list_(pa.int64())), "order": pa.array([order.ravel()], pa.list_(pa.int32())),
                         "longest": [float(table.column("length").to_numpy().max())]})

    return rows.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(
        build, "bucket long, ids array<long>, labels array<long>, vectors array<long>, order array<int>, longest double")


def _directions(values: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(values.astype(np.float64), axis=1, keepdims=True)
    return values / np.where(length == 0, 1, length)


def feasible(direction: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each coordinate, the least and greatest value in directions that have at least this cosine to the given one."""
    own, away = np.arccos(np.clip(direction, -1, 1)), np.arccos(np.clip(cosine, -1, 1))
    return np.cos(np.minimum(np.pi, own + away)) - SLACK, np.cos(np.maximum(0, own - away)) + SLACK


def candidates(directions: np.ndarray, order: np.ndarray, query: np.ndarray, cosine: float) -> np.ndarray:
    """Vectors whose coordinates lie in the feasible ranges of the query's largest coordinates."""
    if cosine > 1 + SLACK:
        return np.zeros(0, np.int64)
    low, high = feasible(query, cosine)
    focus = np.argsort(-np.abs(query))[:FOCUS]
    spans = [np.searchsorted(directions[:, f], (low[f], high[f]), sorter=order[f]) for f in focus]
    narrow = int(np.argmin([b - a for a, b in spans]))
    found = order[focus[narrow]][slice(*spans[narrow])]
    for i, f in enumerate(focus):
        if i != narrow and spans[i][1] - spans[i][0] < len(directions):
            found = found[(directions[found, f] >= low[f]) & (directions[found, f] <= high[f])]
    return found


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where no sum can pass 2^53, else in whole numbers."""
    bound = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[-1]
    return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64) if bound < 2**53 else left @ right.T


def _search_wave(buckets: DataFrame, queries: pa.Table, k: int, same_label: bool) -> DataFrame:
    """Up to ``k`` best vectors of each task for each query, with scores from ``least`` to ``most``."""
    shared = buckets.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        number, own, label = (asked.column(c).to_numpy() for c in ("query_id", "own_id", "label"))
        least, most = (asked.column(c).to_numpy().copy() for c in ("least", "most"))
        vectors = _matrix(asked.column("vector"), len(number), np.int64)
        lengths, directions = np.linalg.norm(vectors.astype(np.float64), axis=1), _directions(vectors)
        best = np.zeros((0, 3), np.int64)  # query, id, score
        for row in (row for batch in batches for row in (batch.slice(i, 1) for i in range(batch.num_rows))):
            ids, labels = (row.column(c).flatten().to_numpy() for c in ("ids", "labels"))
            values = _matrix(row.column("vectors"), len(ids), np.int64)
            if values.shape[1] != vectors.shape[1]:
                continue
            order, unit = _matrix(row.column("order"), values.shape[1], np.int32), _directions(values)
            longest, found = row.column("longest")[0].as_py(), [best]
            for start in range(0, len(number), AT_ONCE):
                part = range(start, min(len(number), start + AT_ONCE))
                cosines = [least[q] / (lengths[q] * longest) if lengths[q] * longest and least[q] > 0 else -1.0 for q in part]
                near_of = [candidates(unit, order, directions[q], cosine) for q, cosine in zip(part, cosines)]
                # many candidates are scored in one product for several queries, few on their own
                wide = np.array([len(near) > len(ids) // 16 for near in near_of])
                place, product = np.cumsum(wide) - 1, _product(vectors[start:start + AT_ONCE][wide], values)
                for i, (q, near) in enumerate(zip(part, near_of)):
                    score = product[place[i], near] if wide[i] else _product(vectors[q:q + 1], values[near])[0]
                    fits = (score >= least[q]) & (score <= most[q]) & ((labels[near] == label[q]) == same_label) & (ids[near] != own[q])
                    near, score = near[fits], score[fits]
                    top = np.lexsort((ids[near], -score))[:k]
                    found.append(np.stack([np.full(len(top), q), ids[near[top]], score[top]], axis=1))
            best = np.concatenate(found)
            best = best[np.lexsort((best[:, 1], -best[:, 2], best[:, 0]))]
            best = best[np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0]) < k]
            full = np.flatnonzero(np.bincount(best[:, 0], minlength=len(number)) == k)
            last = np.searchsorted(best[:, 0], full, side="right") - 1
            least[full] = np.maximum(least[full], best[last, 2])
        yield pa.RecordBatch.from_arrays([pa.array(number[best[:, 0]]), pa.array(best[:, 1]), pa.array(best[:, 2])], ["query_id", "vec_id", "score"])

    return buckets.mapInArrow(run, FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_in_range(buckets: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``query_id, vec_id, score, rank``: the ``k`` best vectors with a score in each query's range.

    Queries go out in blocks of bounded size.  A wave has four times as many buckets as the one before,
    and returns only vectors that may still be among the best, so that few rows come back in all.
    """
    spark, out = buckets.sparkSession, None
    number, asked = (buckets.agg(F.max("bucket")).first()[0] or 0) + 1, queries.count()
    blocks = max(1, -(-asked // QUERY_BLOCK))
    for block in range(blocks):
        here = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block)
        found, start, size = spark.createDataFrame([], FOUND), 0, 1
        while start < number:
            worst = _ranked(found, k).where(F.col("rank") == k).select("query_id", F.col("score").alias("reached"))
            table = here.join(worst, "query_id", "left").withColumn("least", F.greatest("least", "reached")).drop("reached").toArrow()
            if not table.num_rows:
                break
            wave = buckets.where(F.col("bucket").between(start, start + size - 1))
            found = checkpointed(_ranked(found.union(_search_wave(wave, table, k, same_label)), k).drop("rank"))
            start, size = start + size, size * WAVE_GROWTH
        out = found if out is None else out.union(found)
    return _ranked(out, k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                        vec_id: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """For each anchor and each of its best ``positives``, the ``negatives`` best vectors of other labels that are nearly as near.

    ``vectors`` hold whole numbers, and inner products must fit 64 bits.  A negative's score lies between
    ``low`` and ``high`` percent of the positive's.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; ties go to the smaller id.  Rows with a null id, label, vector or
    component take no part.  Vectors of different dimensions are not compared.  Ids should not repeat; equal
    vectors under different ids count each.  Other columns are ignored.
    """
    whole = F.coalesce(F.forall(vector, lambda x: x.isNotNull()), F.lit(False))
    rows = vectors.where(whole & F.col(vec_id).isNotNull() & F.col(label).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<long>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = checkpointed(rows.where(F.size("vector") > 0))
    buckets = checkpointed(length_buckets(rows.drop("is_anchor")))
    anchors = rows.where("is_anchor").select("vec_id", "label", "vector")
    of_any_score = anchors.select(F.col("vec_id").alias("query_id"), "label", F.col("vec_id").alias("own_id"), "vector",
                                  F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most"))
    near = best_in_range(buckets, of_any_score, positives, same_label=True)
    pairs = near.select(F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = checkpointed(pairs.withColumn("query_id", F.monotonically_increasing_id()))  # one query for each pair
    in_range = (pairs.where("positive_score >= 0").join(anchors.withColumnRenamed("vec_id", "anchor_id"), "anchor_id")
                .select("query_id", "label", F.col("anchor_id").alias("own_id"), "vector",
                        (F.ceil(F.col("positive_score") * F.lit(low) / 100)).cast("double").alias("least"),
                        (F.floor(F.col("positive_score") * F.lit(high) / 100)).cast("double").alias("most")))
    found = best_in_range(buckets, checkpointed(in_range), negatives, same_label=False)
    return found.join(pairs, "query_id").select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                                                F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
