"""Approximate nearest neighbours by cosine, with a hierarchical navigable small-world graph per shard.

Vectors are dealt out to shards of bounded size.  A shard's graph has layers: all vectors in the
lowest, ever fewer above.  In each layer a vector is linked to near but mutually distant others, so
that a search can walk from anywhere towards a query.  Each vector is one row of the index with its
links as one flat array.  Queries walk every shard's graph, and the best finds are merged.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.llm.frames import checkpointed

SHARD = 8192
LINKS = 16  # chosen per vector and layer; as many may point back
CANDIDATES = 64
BEAM = 160
AT_ONCE = 512
QUERY_BLOCK = 16_384


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in single precision; first scaled by the largest part, so that nothing overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def link_layer(unit: np.ndarray) -> np.ndarray:
    """Links among the vectors of one layer, ``2 * LINKS`` wide (-1: none).

    A candidate is taken if it is nearer to the vector than to any link taken before.  The layer is
    part of one shard, so the candidates come from comparing blocks of its vectors with all of them.
    """
    n = len(unit)
    wanted = min(CANDIDATES, n - 1)
    out = np.full((n, 2 * LINKS), -1, dtype=np.int32)
    if not wanted:
        return out
    forward_sim = np.zeros((n, LINKS), np.float32)
    for at in range(0, n, AT_ONCE):
        block = unit[at:at + AT_ONCE]
        near = block @ unit.T
        rows = np.arange(len(block))
        near[rows, at + rows] = -np.inf
        found = np.argpartition(-near, wanted - 1, axis=1)[:, :wanted]
        found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1), 1)
        taken, count = np.zeros((len(block), LINKS, unit.shape[1]), np.float32), np.zeros(len(block), dtype=np.int64)
        for column in found.T:
            new, similarity = unit[column], near[rows, column]
            between = np.einsum("qkd,qd->qk", taken, new)
            between[np.arange(LINKS) >= count[:, None]] = -np.inf
            fits = np.flatnonzero((between.max(axis=1) < similarity) & (count < LINKS))
            taken[fits, count[fits]] = new[fits]
            out[at + fits, count[fits]] = column[fits]
            forward_sim[at + fits, count[fits]] = similarity[fits]
            count[fits] += 1
    source, slot = np.nonzero(out[:, :LINKS] >= 0)
    target, similarity = out[source, slot], forward_sim[source, slot]
    order = np.lexsort((-similarity, target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = place < LINKS
    out[target[back], LINKS + place[back]] = source[back]
    return out


def build_graph(unit: np.ndarray, seed: int = 0) -> tuple[np.ndarray, list[np.ndarray]]:
    """The top layer of each vector, and each layer's links by vector number."""
    draw = np.random.default_rng(seed)
    top = np.minimum(8, (-np.log(1 - draw.random(len(unit))) / np.log(LINKS))).astype(np.int64)
    top[0] = top.max()
    layers = []
    for layer in range(top.max() + 1):
        members = np.flatnonzero(top >= layer)
        links = link_layer(unit[members])
        full = np.full((len(unit), 2 * LINKS), -1, dtype=np.int32)
        full[members] = np.where(links >= 0, members[links], -1)
        layers.append(full)
    return top, layers


def search_graph(unit: np.ndarray, top: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """The ``beam`` nearest vectors found for each query, nearest first (-1: none).  All queries walk side by side."""
    n, rows = len(unit), np.arange(len(queries))
    at = np.full(len(queries), int(np.argmax(top)))
    best = np.einsum("qd,qd->q", unit[at], queries)
    for links in reversed(layers[1:]):
        moved = rows
        while len(moved):
            near = links[at[moved]]
            similarity = np.where(near >= 0, np.einsum("qkd,qd->qk", unit[near], queries[moved]), -np.inf)
            step = similarity.argmax(axis=1)
            better = similarity[np.arange(len(moved)), step] > best[moved]
            at[moved[better]] = near[better, step[better]]
            best[moved[better]] = similarity[better, step[better]]
            moved = moved[better]
    found = np.full((len(queries), beam), -1, dtype=np.int64)
    score = np.full((len(queries), beam), -np.inf, dtype=np.float32)
    opened = np.zeros((len(queries), beam), dtype=bool)
    seen = np.zeros((len(queries), n + 1), dtype=bool)
    found[:, 0], score[:, 0] = at, best
    seen[rows, at] = True
    active, steps = rows, 4
    while len(active):
        waiting = np.where(opened[active] | (found[active] < 0), -np.inf, score[active])
        chosen = np.argsort(-waiting, axis=1)[:, :steps]
        usable_step = np.take_along_axis(waiting, chosen, 1) > -np.inf
        active, chosen, usable_step = (x[usable_step.any(axis=1)] for x in (active, chosen, usable_step))
        if not len(active):
            break
        mark = opened[active]
        np.put_along_axis(mark, chosen, True, 1)
        opened[active] = mark
        near = layers[0][np.take_along_axis(found[active], chosen, 1)]
        near = np.where(usable_step[:, :, None], near, -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[active[:, None], near] & (near >= 0)] = -1
        seen[active[:, None], near] = True
        similarity = np.where(near >= 0, np.einsum("qkd,qd->qk", unit[near], queries[active]), -np.inf)
        pool = np.concatenate([score[active], similarity], axis=1)
        keep = np.argsort(-pool, axis=1, kind="stable")[:, :beam]
        score[active] = np.take_along_axis(pool, keep, 1)
        found[active] = np.take_along_axis(np.concatenate([found[active], near], axis=1), keep, 1)
        opened[active] = np.take_along_axis(np.concatenate([opened[active], np.zeros(near.shape, dtype=bool)], axis=1), keep, 1)
    return found


def _matrix(column: pa.ChunkedArray, rows: int, kind: type) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(rows, -1)


def build_index(vectors: DataFrame, copies: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per distinct usable vector: ``shard, node, ids, vector, top, links``.

    ``ids`` are the ``copies`` smallest ids with exactly this vector; a search for fewer neighbours can
    never return another one.  ``links`` holds the layers' links one after another.
    """
    rows = vectors.where(usable(vector)).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = (rows.where("id is not null").withColumn("place", place).where(F.col("place") <= copies)
                .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")))
    distinct = checkpointed(distinct)
    shards = max(1, -(-distinct.count() // SHARD))

    def build(table: pa.Table) -> pa.Table:
        unit = _unit(_matrix(table.column("vector"), table.num_rows, np.float64))
        top, layers = build_graph(unit)
        links = [np.concatenate([layer[i] for layer in layers[:t + 1]]) for i, t in enumerate(top)]
        return pa.table({"shard": table.column("shard"), "node": pa.array(np.arange(table.num_rows, dtype=np.int32)), 
                         "ids": table.column("ids").cast(pa.list_(pa.int64())), "vector": table.column("vector").cast(pa.list_(pa.float64())),
                         "top": pa.array(top.astype(np.int32)), "links": pa.array(links, pa.list_(pa.int32()))})

    # vectors of different lengths cannot be compared and get shards of their own
    shard = F.size("vector") * F.lit(1 << 32) + F.pmod(F.xxhash64("vector"), F.lit(shards))
    return distinct.withColumn("shard", shard.cast("long")).groupBy("shard").applyInArrow(
        build, "shard long, node int, ids array<long>, vector array<double>, top int, links array<int>")


def _search_shards(index: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    def run(table: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        table = table.sort_by("node")
        vectors = _matrix(table.column("vector"), table.num_rows, np.float64)
        if vectors.shape[1] == queries.shape[1]:
            top = table.column("top").to_numpy()
            flat = table.column("links").combine_chunks().flatten().to_numpy()
            starts = np.cumsum((top + 1) * 2 * LINKS) - (top + 1) * 2 * LINKS
            layers = []
            for layer in range(top.max() + 1):
                links = np.full((len(top), 2 * LINKS), -1, dtype=np.int32)
                members = np.flatnonzero(top >= layer)
                links[members] = flat[(starts[members] + layer * 2 * LINKS)[:, None] + np.arange(2 * LINKS)]
                layers.append(links)
            ids = table.column("ids").to_pylist()
            unit = _unit(vectors)
            length = np.sqrt((vectors * vectors).sum(axis=1))
            for at in range(0, len(queries), AT_ONCE):
                some = queries[at:at + AT_ONCE]
                near = search_graph(unit, top, layers, _unit(some))[:, :4 * k]
                for own, query, nodes in zip(query_ids[at:at + AT_ONCE].tolist(), some, near):
                    nodes = nodes[nodes >= 0]
                    cosine = (vectors[nodes] * query).sum(axis=1) / (length[nodes] * np.sqrt((query * query).sum()))
                    best = sorted((-c, i) for c, node in zip(cosine.tolist(), nodes.tolist()) for i in ids[node] if i != own)[:k]
                    found += [(own, i, -c) for c, i in best]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return index.groupBy("shard").applyInArrow(run, "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest others of each query row: ``query_id, rank, vec_id, score`` (cosine in double precision).

    Ties go to the smaller id.  Rows whose vector is null, zero or holds a null or non-finite part take
    no part, nor do rows without an id; an id that repeats with the same vector counts once.  Queries
    are handled in blocks of bounded size, each searching all shards.
    """
    index = checkpointed(build_index(vectors, k + 1, vec_id, vector))
    queries = vectors.where(is_query & usable(vector)).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    found = []
    for block in range(blocks):
        rows = queries.where(F.col("block") == block).dropDuplicates(["id"]).toPandas()
        for _, same_length in rows.groupby(rows["vector"].map(len)):
            matrix = np.stack(same_length["vector"].to_list()).astype(np.float64)
            found.append(checkpointed(_search_shards(index, same_length["id"].to_numpy(), matrix, k)))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    merged = found[0]
    for more in found[1:]:
        merged = merged.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
