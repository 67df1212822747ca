"""Classifiers by held-out accuracy, searches against brute force."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carelane.llm import bm25, neighbours, quality, queries, toxicity
from carelane.llm.networks import AttentiveGru, sigmoid


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    network = AttentiveGru(3, 4)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    x, target, weight = draw.standard_normal((5, 3, 7)), (draw.random(7) < 0.5).astype(float), np.ones(7)

    def loss():
        p = sigmoid(network.logits(x))
        return -(target * np.log(p) + (1 - target) * np.log(1 - p)).mean()

    gradients = network.gradients(x, target, weight)
    for name, values in network.p.items():
        at = np.unravel_index(values.size // 2, values.shape)
        values[at] += 1e-3
        up = loss()
        values[at] -= 2e-3
        assert gradients[name][at] == pytest.approx((up - loss()) / 2e-3, rel=2e-2, abs=2e-5)
        values[at] += 1e-3


@pytest.mark.parametrize("job, label, least", [(queries.document_quality, "quality", 0.95), (queries.document_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, sf_small, job, label, least):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    rows = job(spark, sf_small).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert np.mean([r[0] == r[1] for r in rows]) >= least


def test_models_score_odd_texts():
    texts = ["you fool", "a good day", "what a fool", "such a fine day"] * 20
    for module in (toxicity, quality):
        model = module.learn(texts, np.array([1, 0, 1, 0] * 20), 0.5)
        score = model.score(pa.array([None, "", " \n", "fool", "…", "fool " * 50_000]))
        assert ((score >= 0) & (score <= 1)).all() and score[0] == score[1] == score[2]
        assert module.learn(["a"], np.array([1]), 1.0) is None


def test_nearest_vectors(spark):
    draw = np.random.default_rng(0)
    vectors = draw.standard_normal((3000, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]
    odd = [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [math.nan] * 16, 1), (9003, [None] * 16, 1), (9004, [1.0, 2.0], 1), (None, [1.0] * 16, 1)]
    table = spark.createDataFrame([*[(i, v.tolist(), 0) for i, v in enumerate(vectors)], *odd], "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    right = 0
    for query in range(0, 3000, 50):
        cosine = unit @ unit[query]
        cosine[query] = -2
        expected = np.lexsort((np.arange(3000), -cosine.round(12)))[:5]
        assert [s for _, s in found[query]] == pytest.approx([cosine[i] for i, _ in found[query]], abs=1e-12)
        right += len(set(expected.tolist()) & {i for i, _ in found[query]})
    assert right / 300 >= 0.9
    assert [i for i, _ in found[100]] == [101, 102, 103, 104, 105]
    assert set(found) == set(range(0, 3000, 50))
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_search_equals_scoring_every_document(spark):
    draw = np.random.default_rng(1)
    texts = {i: " ".join(f"w{int(v)}" for v in draw.zipf(1.4, int(draw.integers(1, 60))) if v < 400) for i in range(500)}
    texts |= {i: texts[50] for i in range(500, 530)}
    table = spark.createDataFrame([*texts.items(), (1001, None), (1002, "")], "doc_id long, text string").repartition(3)
    found = {}
    for r in bm25.similar_documents(table, F.col("doc_id") % 50 == 0, k=5, query_size=6).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.doc_id, r.score))
    counts = {i: Counter(t.split()) for i, t in texts.items()}
    average = sum(map(Counter.total, counts.values())) / (len(texts) + 2)
    held = Counter(w for c in counts.values() for w in c)
    rarity = {w: math.log(1 + (len(texts) + 2 - n + 0.5) / (n + 0.5)) for w, n in held.items() if n > 1}
    for query in range(0, 530, 50):
        own = counts[query]
        asked = sorted((w for w in own if w in rarity), key=lambda w: (-own[w] * rarity[w], w))[:6]
        scores = []
        for i, c in counts.items():
            norm = 1.2 * (0.25 + 0.75 * c.total() / average)
            scores.append((-sum(rarity[w] * c[w] * 2.2 / (c[w] + norm) for w in asked), i))
        expected = [(i, -s) for s, i in sorted((round(s, 9), i) for s, i in scores if i != query and s < 0)[:5]]
        assert [i for i, _ in found.get(query, [])] == [i for i, _ in expected]
        assert [s for _, s in found.get(query, [])] == pytest.approx([s for _, s in expected], abs=1e-8)


def test_search_asks_for_every_word(spark):
    telling = " ".join(f"rare{i} rare{i}" for i in range(20))
    ordinary = " ".join(f"plain{i}" for i in range(200))
    texts = [f"{telling} {ordinary}", ordinary, telling, *[f"plain{i} plain{i + 1} other{i % 7}" for i in range(199)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    best = bm25.similar_documents(docs, F.col("doc_id") == 0, k=2).orderBy("rank").collect()
    assert [r.doc_id for r in best] == [1, 2]


def test_search_of_whole_documents_in_several_waves(spark, monkeypatch):
    monkeypatch.setattr(bm25, "FIRST_WAVE", 20)
    draw = np.random.default_rng(4)
    texts = {i: " ".join(f"w{int(v)}" for v in draw.integers(0, 1500, int(draw.integers(1, 200))) ** 2 // 900) for i in range(400)}
    texts |= {i: texts[50] for i in range(400, 415)}  # ties
    table = spark.createDataFrame([(i, t, 0.5) for i, t in texts.items()] + [(3, texts[3], 0.5), (None, "w1 w2", 0.5)], "doc_id long, text string, score double")
    found = {}
    for r in bm25.similar_documents(table.repartition(5), F.col("doc_id") % 50 == 0, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.doc_id, r.score))
    rows = [*texts.items(), (3, texts[3])]
    counts = [(i, Counter(t.split())) for i, t in rows]
    average = sum(c.total() for _, c in counts) / len(rows)
    held = Counter(w for _, c in counts for w in c)
    assert len(held) > 1024
    rarity = {w: math.log(1 + (len(rows) - n + 0.5) / (n + 0.5)) for w, n in held.items() if n > 1}
    for query in range(0, 415, 50):
        asked = [w for w in Counter(texts[query].split()) if w in rarity]
        scores = {i: sum(rarity[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / average)) for w in asked) for i, c in counts}
        expected = sorted((-round(s, 9), i) for i, s in scores.items() if i != query and s > 0)[:7]
        assert [i for i, _ in found[query]] == [i for _, i in expected]
    assert bm25.similar_documents(table.limit(0), F.col("doc_id") % 50 == 0).count() == 0


def test_pipeline(spark, sf_tiny):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    assert len(corpus_pipeline.STAGES) == 5
    packed = corpus_pipeline.run(spark, sf_tiny)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()
