"""Line removal, the Merkle manifest and hard negatives against plain loops over small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelane.llm import cuckoo, merkle
from carelane.llm.hard_negatives import candidates, mine_hard_negatives
from carelane.llm.lines import LineIndex, without_repeats

DOCS = "doc_id long, text string, dropped string"


def test_filter_counts_adds_and_removes():
    keys = np.random.default_rng(1).integers(-2**63, 2**63, 50_000)
    table = cuckoo.empty(90_000)
    cuckoo.add(table, keys)
    cuckoo.add(table, keys[:20_000])
    assert (cuckoo.held(table, keys[:20_000]) >= 2).all() and (cuckoo.held(table, keys) >= 1).all()
    assert (cuckoo.held(table, keys[20_000:]) >= 2).mean() < 0.001
    cuckoo.remove(table, keys[:20_000])
    cuckoo.remove(table, keys[10_000:])
    assert np.count_nonzero(table) == 10_000 and (cuckoo.held(table, keys[:10_000]) >= 1).all()
    with pytest.raises(ValueError):
        cuckoo.remove(cuckoo.empty(10), keys[:1])


def plain_removal(rows):
    """What each row keeps, by loops over all lines."""
    def key(line):
        line = line.strip(" \t\n\x0b\x0c\r")
        return "".join(c.lower() if c.isascii() else c for c in line)
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None:
                first[key(line)] = min(i, first.get(key(line), i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 10 or first[key(x)] == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def removed(spark, index, rows):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], DOCS)
    return sorted(map(tuple, without_repeats(docs, index).collect()), key=repr)


def made_up_documents():
    draw = random.Random(3)
    pool = [f"made-up line number {i}" for i in range(60)] + ["short", "", "ÄÖÜ äöü äöü", "äöü äöü äöü"]
    rows = [(i, "\n".join(draw.choice([str.upper, str, lambda s: f"\t{s} \r"])(draw.choice(pool)) for _ in range(draw.randint(0, 6)))) for i in range(80)]
    return rows + [(80, None), (81, ""), (3, rows[3][1]), (None, "made-up line number 1\nmade-up line number 1"), (82, "one long line " * 20_000 + "\n" + "x\n" * 5000)]


def test_lines_that_earlier_documents_hold_go(spark, tmp_path):
    rows = made_up_documents()
    index = LineIndex(spark, str(tmp_path))
    index.insert(spark.createDataFrame([(*r, "clash") for r in rows], DOCS))
    assert removed(spark, index, rows) == plain_removal(rows)


def test_deleted_documents_give_their_lines_back(spark, tmp_path):
    rows = [r for r in made_up_documents() if r[0] is not None]
    index = LineIndex(spark, str(tmp_path))
    for part in (rows[:30], rows[30:]):
        index.insert(spark.createDataFrame([(*r, "") for r in part], DOCS))
    index.delete(spark.createDataFrame([(i,) for i in range(0, 40)] + [(999,)], "doc_id long"))
    left = [r for r in rows if r[0] >= 40]
    assert removed(spark, index, left) == plain_removal(left)
    index.insert(spark.createDataFrame([(*r, "") for r in rows if r[0] < 40], DOCS))
    assert removed(spark, index, rows) == plain_removal(rows)


def test_no_documents_have_no_lines(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    assert removed(spark, index, []) == []
    index.insert(spark.createDataFrame([], DOCS))
    assert removed(spark, index, []) == []
    assert removed(spark, index, [(1, "never taken in\nnever taken in")]) == [(1, 2, 0, "never taken in\nnever taken in")]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root and each leaf's siblings, level by level."""
    level, paths = list(leaves), [[] for _ in leaves]
    depth = 0
    while len(level) > 1:
        for i, path in enumerate(paths):
            at = (i >> depth) ^ 1
            path.append((at % 2 == 0, level[at] if at < len(level) else ""))
        level = [h(*level[i:i + 2]) for i in range(0, len(level), 2)]
        depth += 1
    return level[0], paths


@pytest.mark.parametrize("sizes", [{"b": 5000, None: 17, "a": 1, "": 2}, {"x": 1}, {"x": 4097}])
def test_manifest_equals_plain_trees(spark, sizes):
    rows = [(i * 7 % 100_003, kind, f"made-up text {i}" if i % 5 else None) for kind, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, kind string, text string, root string").repartition(7)
    later = {"text": F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))}
    got = merkle.dataset_manifest(docs, ["doc_id", "kind", "text"], "kind", "doc_id", later).withColumn("proof", merkle.proof_digest("path")).drop("path")

    def leaf(row):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    kinds = sorted(sizes, key=lambda k: (k is not None, k or ""))
    trees = {k: sorted((r for r in rows if r[1] == k), key=lambda r: (r[0], leaf(r))) for k in kinds}
    built = {k: plain_tree([leaf(r) for r in trees[k]]) for k in kinds}
    root, tops = plain_tree([built[k][0] for k in kinds])
    want = []
    for k, top in zip(kinds, tops):
        for row, path in zip(trees[k], built[k][1]):
            node = leaf((row[0], row[1], row[2] + "!" if row[2] and row[0] % 3 == 0 else row[2]))
            for on_left, sibling in path + top:
                node = h(sibling, node) if on_left else h(node, sibling)
            want.append((row[0], leaf(row), built[k][0], root, node, node == root, h(*[s for _, s in path + top])))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_manifest_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None), (None, None, None), (1, "a", "x" * 1_000_000)], "doc_id long, kind string, text string")
    got = merkle.dataset_manifest(docs, ["doc_id", "text"], "kind", "doc_id").collect()
    assert len(got) == 3 and all(r.verified for r in got)
    assert merkle.dataset_manifest(docs.limit(0), ["doc_id", "text"], "kind", "doc_id").count() == 0


def plain_negatives(rows, anchors):
    out = []
    def dot(a, b):
        return sum(x * y for x, y in zip(a, b))
    for a, label, vector in (r for r in rows if r[0] in anchors):
        ranked = sorted((-dot(vector, v), i, other) for i, other, v in rows if i != a and len(v) == len(vector))
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [(i, s) for s, i, other in ranked if other != label and 80 * -score <= 100 * -s <= 100 * -score][:5]
            out += [(a, positive, n, i, -score, -s) for n, (i, s) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_equal_plain_search(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 8)) * 60
    rows = [(i, int(draw.integers(0, 3)), [int(x) for x in (centres[i % 12] + draw.normal(size=8) * 20) * draw.choice([0.2, 1, 5])]) for i in range(600)]
    rows += [(600 + i, i % 3, rows[0][2]) for i in range(40)]  # copies, also of an anchor
    rows += [(700, 1, [0] * 8), (701, 1, [-x for x in rows[0][2]]), (702, 0, [1, 2, 3]), (703, 0, [3, 2, 1]), (704, 1, [2, 2, 2])]
    odd = [(None, 1, rows[0][2]), (800, None, rows[0][2]), (801, 1, None), (802, 1, [None] * 8), (803, 1, [])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, label int, vector array<int>, score int")
    got = mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, set(range(0, 801, 50)))
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_feasible_ranges_prune_but_lose_nothing():
    draw = np.random.default_rng(2)
    unit = draw.normal(size=(5000, 8))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    order = np.argsort(unit, axis=0).T
    for query in unit[:20]:
        found = candidates(unit, order, query, 0.9)
        assert set(np.flatnonzero(unit @ query >= 0.9)) <= set(found.tolist()) and len(found) < 1000
