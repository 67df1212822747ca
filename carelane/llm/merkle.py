"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are numbered inside their tree in order.  The number's hexadecimal digits become columns, which
are grouped away one after another: up to sixteen nodes become one, and the group keeps them as
nested structs, each with its way up.  Three digits make a block of at most 4,096 rows.  The blocks'
digests are the rows of the next, much smaller round, whose result joins its block as one more member
of the group.  Exploding the nested structs then gives every row its whole proof.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.llm.frames import checkpointed

LEVELS = 4  # binary levels of a digit
DIGITS = ("low", "middle", "high")
BLOCK = 1 << LEVELS * len(DIGITS)
STEPS = "array<struct<left:string,right:string>>"


def sha256(*parts: Column | str) -> Column:
    """Lower-case hex digest of some texts one after another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def record_digest(fields: Sequence[Column]) -> Column:
    """Digest of a record: each field as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return sha256(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> tuple[DataFrame, int]:
    """``rows`` with their ``position`` in their tree (from 0) and its ``height``, and the largest tree's size.

    Rows are sorted across tasks, so a tree may be larger than any of them; only the number of rows
    before each task's part is summed up.
    """
    dealt = checkpointed(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order))
    placed = dealt.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    runs = placed.groupBy(tree, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy(tree).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = checkpointed(runs.select(tree, "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                                    F.sum("n").over(Window.partitionBy(tree)).alias("size")))
    largest = runs.agg(F.max("size")).first()[0] or 0
    height = F.length(F.bin(F.col("size") - 1)) * (F.col("size") > 1).cast("int")
    return (placed.join(runs, [tree, "part"]).withColumn("position", F.col("at") + F.col("shift"))
            .withColumn("height", height).drop("at", "part", "shift", "size")), largest


def _levels(digests: Column, steps: Column) -> Column:
    """A small tree's levels from the lowest: pairs become one node, and so does a last node without a partner."""
    def above(nodes: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))
        return F.transform(pairs, lambda i: sha256(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))))

    return F.aggregate(F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), steps), F.array(digests),
                       lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1)))))


def _way_up(levels: Column, child: Column) -> Column:
    """What stands left and right of a child's node on every level below the top one."""
    def step(nodes: Column, level: Column) -> Column:
        at = F.call_function("shiftright", child, level)
        left = F.when(at % 2 == 1, F.get(nodes, at - 1)).otherwise("")
        right = F.when(at % 2 == 0, F.coalesce(F.get(nodes, at + 1), F.lit(""))).otherwise("")
        return F.struct(left.alias("left"), right.alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def _blocks(nodes: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """``tree, block, height, above, digest, inner``: nodes grouped into blocks digit by digit.

    ``above`` holds each block's own way up, which joins it as a further member.
    """
    digits = [F.call_function("shiftright", F.col("position"), F.lit(LEVELS * i)).bitwiseAND(15).cast("int").alias(d) for i, d in enumerate(DIGITS)]
    block = F.shiftright("position", LEVELS * len(DIGITS)).alias("block")
    members = nodes.select("tree", block, "height", "digest", F.col("row").alias("inner"), *digits)
    if above is not None:
        members = members.unionByName(above, allowMissingColumns=True)
    else:
        members = members.withColumn("above", F.lit(None).cast(f"struct<path:{STEPS},roots:array<string>>"))
    members = members.repartition("tree", "block")  # the one shuffle: all groups below lie inside a block
    for i, digit in enumerate(DIGITS):
        rest = ["tree", "block", *DIGITS[i + 1:]]
        child = F.when(F.col(digit).isNotNull(), F.struct(digit, "digest", "inner"))
        steps = F.least(F.greatest(F.col("height") - LEVELS * i, F.lit(0)), F.lit(LEVELS))
        grouped = members.groupBy(*rest).agg(F.sort_array(F.collect_list(child)).alias("children"), F.max("height").alias("height"),
                                             F.first("above", ignorenulls=True).alias("above"))
        members = (grouped.withColumn("levels", _levels(F.col("children.digest"), F.coalesce(steps, F.lit(0))))
                   .select(*rest, "height", "above", F.get(F.element_at("levels", -1), F.lit(0)).alias("digest"),
                           F.transform("children", lambda c, at: F.struct(c["inner"].alias("inner"), _way_up(F.col("levels"), at).alias("steps"))).alias("inner")))
    return members


def proofs(nodes: DataFrame, largest: int, outer: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``row, path, roots`` for nodes ``tree, position, height, digest, row``; trees have up to ``largest`` of them.

    ``path`` leads from the node to the top.  ``outer`` takes the trees' roots as ``tree, digest`` and
    returns ``tree, path, roots`` of a further tree above them.
    """
    above = None
    if largest > BLOCK or outer:
        tops = checkpointed(_blocks(nodes.withColumn("row", F.lit(0))).select("tree", "block", "digest", F.greatest(F.col("height") - LEVELS * len(DIGITS), F.lit(0)).alias("height")))
        if largest > BLOCK:
            upper = tops.select("tree", F.col("block").alias("position"), "height", "digest", F.struct("tree", "block").alias("row"))
            above = proofs(upper, -(-largest // BLOCK), outer).select("row.tree", "row.block", F.struct("path", "roots").alias("above"))
        else:
            above = outer(tops.select("tree", "digest")).select("tree", F.lit(0).cast("long").alias("block"), F.struct("path", "roots").alias("above"))
    found = _blocks(nodes, above).select("inner", F.coalesce("above.path", F.array().cast(STEPS)).alias("path"),
                                         F.coalesce("above.roots", F.array("digest")).alias("roots"))
    for _ in DIGITS:
        found = (found.select("path", "roots", F.explode("inner").alias("child"))
                 .select(F.col("child.inner").alias("inner"), F.concat("child.steps", "path").alias("path"), "roots"))
    return found.withColumnRenamed("inner", "row")


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf and its way up."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: sha256(step["left"], node, step["right"]))


def dataset_manifest(docs: DataFrame, fields: Sequence[str], tree: str, doc_id: str, seen: dict[str, Column] | None = None) -> DataFrame:
    """A proof for every row: ``doc_id, leaf, subroot, root, path, folded_root, verified``.

    Rows with the same value of ``tree`` form a binary tree in the order of ``doc_id``, and the trees'
    roots form another in the order of that value, null first.  ``leaf`` is the digest of ``fields``.
    ``seen`` gives fields as they were found later: a row is ``verified`` if its way up leads from them
    to the root.  Rows with equal or null ids stay apart, ordered by their leaf, nulls first.  No rows
    give no proofs.  Other columns are ignored.
    """
    later = [(seen or {}).get(f, F.col(f)) for f in fields]
    rows = docs.select(F.coalesce(F.concat(F.lit("+"), F.col(tree).cast("string")), F.lit("")).alias("tree"), F.col(doc_id).alias("doc_id"),
                       record_digest([F.col(f) for f in fields]).alias("digest"), record_digest(later).alias("seen"))
    rows, largest = numbered(checkpointed(rows), "tree", ["doc_id", "digest"])
    nodes = rows.select("tree", "position", "height", "digest", F.struct("doc_id", "digest", "seen").alias("row"))

    def over_trees(roots: DataFrame) -> DataFrame:
        listed, trees = numbered(roots.select(F.lit("").alias("all"), "tree", "digest"), "all", ["tree"])
        top = listed.select(F.col("all").alias("tree"), "position", "height", "digest", F.struct("tree", "digest").alias("row"))
        return proofs(top, trees).select("row.tree", "path", F.concat(F.array("row.digest"), "roots").alias("roots"))

    found = proofs(nodes, largest, over_trees).select(
        "row.doc_id", F.col("row.digest").alias("leaf"), F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "path",
        folded(F.col("row.seen"), "path").alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def proof_digest(path: Column | str) -> Column:
    """One digest for a whole way up: that of all siblings in order."""
    return sha256(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))
