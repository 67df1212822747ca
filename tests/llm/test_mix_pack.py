"""Mixing keeps words per source; packing returns every token once."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelane.llm import mixing, packing
from tests.test_plans import _plan


def test_targets_fill_up_in_order(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), ("c", 100), (None, 300)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 900 words by weights 3, 1, 2, 3: a may take 200 at most, and so may c
    assert targets == pytest.approx({"a": 200, "b": 125, "c": 200, None: 375})


def test_mix(spark):
    draw = np.random.default_rng(0)
    rows = [(i, " ".join(["w"] * int(n)), None if i % 7 == 0 else f"s{i % 3}", 0) for i, n in enumerate(draw.integers(0, 60, 3000))]
    docs = spark.createDataFrame([*rows, (None, None, "s1", 0), (5, "w w", "s1", 0), (5, "w w", "s1", 0)], "doc_id long, text string, source string, copies int")
    plan = mixing.plan_mix(docs)
    assert "Python" not in _plan(plan) and "Arrow" not in _plan(plan)
    found = plan.collect()
    assert len(found) == 3003
    taken, target = defaultdict(int), {}
    for r in found:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    again = mixing.plan_mix(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_rows_without_an_id_are_mixed_one_by_one(spark):
    rows = [(None if i % 2 else i // 4, f"text {i} " * (1 + i % 9), "a" if i < 300 else "b") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = {r.source: (r.taken, r.target) for r in mixing.plan_mix(docs).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()}
    mixed = {r.source: r.n for r in mixing.mix(docs).groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert mixed == {s: taken for s, (taken, _) in planned.items()}
    assert all(abs(taken - target) <= 18 for taken, target in planned.values())


def test_best_fit_fills_the_tightest_window():
    window, offset, used = packing.best_fit(np.array([5, 3, 6, 2, 4]), 10)
    assert used == 2 and window.tolist() == [1, 1, 0, 1, 0] and offset.tolist() == [0, 5, 0, 8, 6]


def test_every_token_is_packed_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's a Word, don't!!! <|endoftext|> x", None, "", "Ångstrom é ΣΑΣ 日本語 abc123 'S ***%%%", "many words " * 5000, "many words " * 5000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    pieces = packing.pack(docs, packing.read_tokenizer(spark, path)).collect()
    tokenizer, sequences = Tokenizer.from_file(path), defaultdict(list)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.tokens, "<u4") for p in own])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p.doc_tokens == len(ids) and p.length == len(p.tokens) / 4 for p in own)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        assert sum(n for _, n in parts) <= 4096
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:])) and min(parts)[0] == 0


def test_capital_dotted_i_before_signs(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["SERİ. İ, aİ!", "İstanbul'da SERİ", "İİ?!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {}
    for r in packing.pack(docs, packing.read_tokenizer(spark, path)).orderBy("doc_id", "start").collect():
        got[r.doc_id] = got.get(r.doc_id, []) + np.frombuffer(r.tokens, "<u4").tolist()
    plain = Tokenizer.from_file(path)
    assert got == {i: [*plain.encode(t, add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
