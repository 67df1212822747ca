"""Quality of documents: random-indexing word vectors, pooled per document, under a two-layer network.

Every word has a fixed random index vector with a few non-zero entries.  A word's meaning vector is
the sum of the index vectors of its neighbours in the texts that the model learns from, so words used
alike get vectors alike.  Rare words share the vectors of their shape (lower case, capitals, digits,
signs).  A document's mean vector goes through one hidden layer; a temperature, fitted on documents
that the network has not learned from, turns its logit into a probability.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.llm.frames import map_texts
from carelane.llm.networks import Adam, fit_scale, sigmoid
from carelane.llm.words import distinct_words

SIZE = 32
HIDDEN = 16
NEIGHBOURS = (1, 2)
VOCABULARY = 20_000
LEAST_COUNT = 20
SIGNS = ".,;:!?\"'()[]{}<>*&%$#|=+/\\~^@_-"
SHAPES = ["<lower>", "<title>", "<capitals>", "<digits>", "<mixed>", "<none>"]
WORDS_AT_ONCE = 100_000
PRIOR_WORDS = 10


def shape(word: str) -> str:
    if not word:
        return "<none>"
    return ("<lower>" if word.islower() else "<capitals>" if word.isupper() and len(word) > 1 else "<title>" if word.istitle()
            else "<digits>" if word.isdigit() else "<mixed>")


def units(word: str) -> tuple[str, str]:
    """A word without the signs around it, and those signs."""
    core = word.strip(SIGNS)
    return core, (word.replace(core, "", 1) if core else word)[:4]


def known(unit: str, vocabulary: dict[str, int]) -> int:
    """Number of a unit, or of its shape if the unit itself is rare."""
    number = vocabulary.get(unit)
    return vocabulary[shape(unit)] if number is None else number


def coded_units(names: list[str], vocabulary: dict[str, int]) -> np.ndarray:
    """Two numbers for each distinct word: its core's and its signs'."""
    return np.array([[known(unit, vocabulary) for unit in units(name)] for name in names], dtype=np.int64).reshape(-1, 2)


@dataclass
class QualityModel:
    vocabulary: dict[str, int]
    vectors: np.ndarray
    typical: np.ndarray
    layers: dict[str, np.ndarray]
    factor: float = 1.0
    offset: float = 0.0

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Each text's mean word vector, the mean vector of its signs, and how often a word repeats the one before.

        The means include ``PRIOR_WORDS`` typical words, so that a short text is not judged by chance.
        """
        names, numbers, bounds = distinct_words(texts)
        coded = coded_units(names, self.vocabulary)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        sums = np.zeros((len(bounds) - 1, 2 * SIZE + 1))
        for at in range(0, len(numbers), WORDS_AT_ONCE):
            some = text[at:at + WORDS_AT_ONCE]
            starts = np.flatnonzero(np.diff(some, prepend=-1))
            for half in (0, 1):
                vectors = self.vectors[coded[numbers[at:at + WORDS_AT_ONCE], half]]
                sums[some[starts], half * SIZE:(half + 1) * SIZE] += np.add.reduceat(vectors, starts, axis=0)
        repeats = (numbers[1:] == numbers[:-1]) & (text[1:] == text[:-1])
        sums[:, -1] = np.bincount(text[1:][repeats], minlength=len(sums))
        return (sums + PRIOR_WORDS * self.typical) / (np.diff(bounds)[:, None] + PRIOR_WORDS)

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(0, ((inputs - self.layers["mean"]) / self.layers["spread"]) @ self.layers["in"] + self.layers["in_bias"])

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return (self.hidden(inputs) @ self.layers["out"] + self.layers["out_bias"])[:, 0]

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.factor * self.logits(self.pooled(texts)) + self.offset)


def word_vectors(texts: pa.Array, seed: int = 0) -> tuple[dict[str, int], np.ndarray]:
    """Vocabulary and vectors by random indexing over the given texts."""
    names, numbers, bounds = distinct_words(texts)
    both = [units(n) for n in names]
    counts: Counter[str] = Counter()
    for pair, n in zip(both, np.bincount(numbers, minlength=len(names)).tolist()):
        for unit in pair:
            counts[unit] += n
    frequent = [u for u, n in counts.most_common(VOCABULARY) if n >= LEAST_COUNT and u]
    vocabulary = {u: i for i, u in enumerate([*SHAPES, *frequent])}
    draw = np.random.default_rng(seed)
    index = draw.choice(np.array([-1, 0, 1], np.float32), (len(vocabulary), SIZE), p=[0.1, 0.8, 0.1])
    vectors = index.copy()  # a unit is its own context too
    coded = coded_units(names, vocabulary)[numbers]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for distance in NEIGHBOURS:
        same = text[distance:] == text[:-distance]
        left, right = coded[:-distance][same], coded[distance:][same]
        for a, b in ((left, right), (right, left)):
            pairs, n = np.unique(a[:, 0] * len(vocabulary) + b[:, 0], return_counts=True)
            np.add.at(vectors, pairs // len(vocabulary), index[pairs % len(vocabulary)] * n[:, None].astype(np.float32))
    signs, n = np.unique(coded[:, 1] * len(vocabulary) + coded[:, 0], return_counts=True)
    np.add.at(vectors, signs // len(vocabulary), index[signs % len(vocabulary)] * n[:, None].astype(np.float32))
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vocabulary, (vectors / np.maximum(length, 1e-6)).astype(np.float32)


def learn(texts: list[str], good: np.ndarray, good_share: float, seed: int = 0, steps: int = 1500) -> QualityModel | None:
    """Fit the model to labelled documents; None if one of the two classes is missing.

    One document in four is kept for the temperature.  ``good_share`` is how common good documents
    are where the model will be used.
    """
    good = np.asarray(good, dtype=np.int64)
    if len(set(good.tolist())) < 2:
        return None
    column = pa.array(texts, pa.string())
    weight = np.where(good == 1, good_share / good.mean(), (1 - good_share) / (1 - good.mean()))
    model = QualityModel(*word_vectors(column, seed), np.zeros(2 * SIZE + 1), {})

    def pooled() -> np.ndarray:
        return np.concatenate([model.pooled(column.slice(i, 500)) for i in range(0, len(column), 500)])

    model.typical = np.average(pooled(), axis=0, weights=weight)
    inputs = pooled()
    draw = np.random.default_rng(seed)
    model.layers = {"mean": inputs.mean(axis=0), "spread": inputs.std(axis=0) + 1e-3,
                    "in": draw.standard_normal((inputs.shape[1], HIDDEN)) / np.sqrt(inputs.shape[1]), "in_bias": np.zeros(HIDDEN),
                    "out": draw.standard_normal((HIDDEN, 1)) / np.sqrt(HIDDEN), "out_bias": np.zeros(1)}
    kept = draw.random(len(good)) < 0.25
    rest = np.flatnonzero(~kept)
    trained = {k: v for k, v in model.layers.items() if k not in ("mean", "spread")}
    adam = Adam(trained, 0.005)
    for _ in range(steps):
        some = draw.choice(rest, 256)
        x, hidden = (inputs[some] - model.layers["mean"]) / model.layers["spread"], model.hidden(inputs[some])
        error = ((sigmoid(model.logits(inputs[some])) - good[some]) * weight[some] / weight[some].sum())[:, None]
        back = (error @ trained["out"].T) * (hidden > 0)
        adam.step({"out": hidden.T @ error + 1e-4 * trained["out"], "out_bias": error.sum(axis=0), "in": x.T @ back + 1e-4 * trained["in"],
                   "in_bias": back.sum(axis=0)})
    if len(set(good[kept].tolist())) == 2:
        model.factor, _ = fit_scale(model.logits(inputs[kept]), good[kept], weight[kept], shift=False)
    return model


def score_quality(docs: DataFrame, model: QualityModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``score`` (probability of being good) for every document.

    A null text is scored as an empty one; without a model every score is 1, so that nothing is
    thrown out unjudged.  Repeated rows and null ids come back as they are.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        score = model.score(batch.column(1)) if model else np.ones(batch.num_rows)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return map_texts(rows, "text", run, "doc_id long, score double")
