"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give 1.3 times its words takes every document once and has 0.3 copies of
each left to hand out.  Documents meet in pairs: one gains words of copy and the other loses as
many, in a random direction weighted so that no document is favoured, until one of the two is
whole.  The source's words thus never change.  Each small group leaves one unfinished document,
which goes on to the next level of the tree; the last one is rounded to the nearer whole copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.llm.frames import checkpointed

WEIGHTS = (3, 1, 2)  # of the sources in order of their names, repeating
FAN_IN = 32
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_key(doc_id: str, source: str, text: str) -> Column:
    """64-bit hash that tells rows apart even where their ids are null or repeated."""
    values = [F.col(doc_id).cast("long"), F.col(source).cast("string"), F.col(text)]
    return F.xxhash64(*values, *[v.isNull() for v in values])


def source_targets(sizes: DataFrame, growth: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target words per source: shares of ``growth`` times all words by weight, at most ``most`` times its own.

    What a full source cannot take is shared out among the others by weight.  The common rate
    (words per unit of weight) is found in closed form: with sources ordered by when they fill up,
    it is the largest rate that leaves each next source the words not yet taken.  The table has one
    row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sources.withColumn("place", place)
              .withColumn("weight", F.element_at(choices, (F.col("place") % len(weights) + 1).cast("int"))))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum(F.col("source_size") * most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rates = ranked.withColumn("rate", (F.sum("source_size").over(everything) * growth - filled) / open_weight)
    return (rates.withColumn("rate", F.max("rate").over(everything))
            .withColumn("target", F.least(F.col("source_size") * most, F.col("weight") * F.col("rate")))
            .select("source", "place", "source_size", "documents", "target"))


def _pair(carry: Column, new: Column) -> Column:
    """One meeting: the unfinished document afterwards, and the finished one with its extra copy (0 or 1)."""
    room, new_room = carry["size"] - carry["words"], new["size"] - new["words"]
    up, down = F.least(room, new["words"]), F.least(carry["words"], new_room)
    gains = new["draw"] * (up + down) < down
    carry_whole = F.when(gains, room <= new["words"]).otherwise(carry["words"] <= new_room)
    copy = F.when(gains == carry_whole, F.lit(1)).otherwise(F.lit(0))
    carry_words = F.when(gains, carry["words"] + new["words"]).otherwise(carry["words"] - new_room)
    new_words = F.when(gains, new["words"] - room).otherwise(new["words"] + carry["words"])
    done, rest = F.when(carry_whole, carry).otherwise(new), F.when(carry_whole, new).otherwise(carry)
    return F.struct(
        F.struct(rest["draw"].alias("draw"), rest["key"].alias("key"), rest["doc_id"].alias("doc_id"), rest["size"].alias("size"),
                 F.when(carry_whole, new_words).otherwise(carry_words).alias("words")).alias("carry"),
        F.struct(done["key"].alias("key"), done["doc_id"].alias("doc_id"), done["size"].alias("size"), copy.alias("copy")).alias("done"))


def _settle(items: Column) -> Column:
    """Let the documents of one small group meet one after another."""
    start = F.struct(items[0].alias("carry"), F.expr("cast(array() as array<struct<key:bigint,doc_id:bigint,size:bigint,copy:int>>)").alias("done"))

    def meet(state: Column, new: Column) -> Column:
        met = F.transform(F.array(_pair(state["carry"], new)),
                          lambda m: F.struct(m["carry"].alias("carry"), F.concat(state["done"], F.array(m["done"])).alias("done")))
        return met[0]

    return F.aggregate(F.slice(items, 2, F.size(items)), start, meet)


def plan_mix(docs: DataFrame, seed: int = 0, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             growth: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies, key``.

    Every row of ``docs`` gets one row.  Draws depend on the seed and on ``key`` only, a hash of the id,
    the source and the text, so reruns agree and rows without an id are told apart.  A null source is a source of its own, last in order; a document without
    words is not taken; repeated rows are separate documents.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(source).cast("string").alias("source"),
                       word_count(F.col(text)).alias("size"), row_key(doc_id, source, text).alias("key"))
    sizes = checkpointed(rows)
    targets = checkpointed(source_targets(sizes, growth, most, weights))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = (sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
              .withColumn("whole", F.floor(ratio).cast("int")).withColumn("words", (ratio - F.floor(ratio)) * F.col("size")))
    part = joined.where("size > 0 and words > 0")
    most_groups = -(-(targets.agg(F.max("documents")).first()[0] or 0) // FAN_IN)

    def draw(level: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "key"), F.lit(1 << 52)) / F.lit(float(1 << 52))

    groups = F.greatest(F.lit(1), F.ceil(F.col("documents") / FAN_IN))
    level, decided = 0, []
    state = part.select("place", F.pmod(F.xxhash64(F.lit(seed), F.lit("group"), "key"), groups).alias("bucket"),
                        "key", "doc_id", "size", "words")
    while True:
        item = F.struct(draw(level).alias("draw"), "key", "doc_id", "size", "words")
        state = checkpointed(state.groupBy("place", "bucket").agg(F.sort_array(F.collect_list(item)).alias("items"))
                             .select("place", "bucket", _settle(F.col("items")).alias("met")))
        decided.append(state.select("place", F.inline("met.done")))
        state = state.select("place", F.floor(F.col("bucket") / FAN_IN).alias("bucket"), "met.carry.key", "met.carry.doc_id",
                             "met.carry.size", "met.carry.words")
        if most_groups <= 1:
            break
        most_groups, level = -(-most_groups // FAN_IN), level + 1
    last = state.select("place", "key", "doc_id", "size", (F.col("words") * 2 >= F.col("size")).cast("int").alias("copy"))
    whole = joined.where("not (size > 0 and words > 0)").select("place", "key", "doc_id", "size", F.lit(0).alias("copy"))
    extra = reduce(DataFrame.union, [*decided, last, whole])
    per_source = targets.withColumn("whole", F.floor(ratio).cast("int"))
    return (extra.join(per_source, "place")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.col("whole") + F.col("copy")).otherwise(0).alias("copies"), "key"))


def mix(docs: DataFrame, seed: int = 0, doc_id: str = "doc_id", text: str = "text", source: str = "source", **limits) -> DataFrame:
    """The mix itself: each document as often as ``plan_mix`` takes it, with all its columns.

    Rows that repeat the same id, source and text are all taken as often as the one that is taken most.
    """
    plan = plan_mix(docs, seed, doc_id, text, source, **limits).where("copies > 0")
    copies = plan.groupBy(F.col("key").alias("_taken_key")).agg(F.max("copies").alias("_copies"))
    return (docs.join(copies, row_key(doc_id, source, text) == F.col("_taken_key"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns))
