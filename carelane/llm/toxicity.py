"""Toxicity of documents: a recurrent network reads every window of words and the worst window decides.

A word enters the network by two kinds of evidence, learned from labelled documents: how much
likelier the word itself is in toxic ones, and how much likelier its character n-grams are, which
also recognises inflected and disguised forms never seen before.  The network is bidirectional and
gated, with attention over the positions of a window; windows overlap by half.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.llm.frames import map_texts
from carelane.llm.networks import Adam, AttentiveGru, fit_scale, sigmoid
from carelane.llm.words import distinct_words

WINDOW, STRIDE = 32, 16
HIDDEN = 8
SLOTS_LOG2 = 18
GRAM = 5
FOLDS = 4
PRIOR_COUNT = 3  # documents of each class assumed for every word, so that rare ones prove little
SIGNS = ".,;:!?\"'()[]{}<>*&%$#|-_"
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The distinct words of some texts with their hashed slots, and the texts as word numbers."""

    word: np.ndarray
    gram: np.ndarray
    gram_starts: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray


def read_words(texts: pa.Array) -> Words:
    names, numbers, bounds = distinct_words(pc.utf8_lower(texts))
    framed = ["\x02" + (w.strip(SIGNS) or "\x01") + "\x03" * (GRAM - 2) for w in names]
    points = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    lengths = np.array([len(w) for w in framed], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    rolling = np.zeros(max(0, len(points) - GRAM + 1), dtype=np.uint64)
    for i in range(GRAM):
        rolling = (rolling + points[i:len(points) - GRAM + 1 + i]) * MIX
        rolling ^= rolling >> np.uint64(29)
    per_word = lengths - GRAM + 1
    gram_starts = np.cumsum(per_word) - per_word
    gram = rolling[np.repeat(starts - gram_starts, per_word) + np.arange(per_word.sum())] if len(names) else rolling
    place = np.arange(len(points), dtype=np.uint64) - np.repeat(starts, lengths).astype(np.uint64)
    letters = (points + np.uint64(1)) * ((place + np.uint64(7)) * MIX)
    letters ^= letters >> np.uint64(31)
    word = np.add.reduceat(letters * MIX, starts) if len(names) else letters
    shift = np.uint64(64 - SLOTS_LOG2)
    return Words(((word * MIX) >> shift).astype(np.int64), (gram >> shift).astype(np.int64), gram_starts, numbers, bounds)


def evidence(word: np.ndarray, gram: np.ndarray, words: Words) -> np.ndarray:
    """Inputs of the network for each distinct word, and a last row of zeros for positions after a text's end."""
    out = np.zeros((len(words.word) + 1, 4), np.float32)
    if len(words.word):
        grams, count = gram[words.gram], np.diff(np.append(words.gram_starts, len(words.gram)))
        out[:-1, 0] = word[words.word]
        out[:-1, 1] = np.maximum.reduceat(grams, words.gram_starts)
        out[:-1, 2] = np.add.reduceat(grams, words.gram_starts) / count
        out[:-1, 3] = 0.5
    return out


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows (one at least per text; missing words get the last number), and each one's text."""
    length = np.diff(words.bounds)
    per_text = 1 + np.maximum(0, -(-(length - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(length)), per_text)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * STRIDE
    at = (words.bounds[text] + start)[:, None] + np.arange(WINDOW)
    inside = at < words.bounds[text + 1][:, None]
    padded = np.append(words.numbers, 0)
    return np.where(inside, padded[np.minimum(at, len(words.numbers))], len(words.word)), text


def window_logits(network: AttentiveGru, inputs: np.ndarray, found: np.ndarray, at_once: int = 2048) -> np.ndarray:
    return np.concatenate([network.logits(inputs[found[i:i + at_once]].transpose(1, 2, 0)) for i in range(0, len(found), at_once)])


def slots_by_text(words: Words, blocks: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word slots and distinct n-gram slots, as text number and slot in one number."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    distinct = np.unique((text << 32) | words.numbers)
    text, number = distinct >> 32, distinct & 0xFFFFFFFF
    per_word = np.diff(np.append(words.gram_starts, len(words.gram)))
    grams = []
    for block in np.array_split(np.arange(len(words.bounds) - 1), blocks):
        part = slice(*np.searchsorted(text, [block[0], block[-1] + 1])) if len(block) else slice(0, 0)
        count = per_word[number[part]]
        first = np.repeat(words.gram_starts[number[part]] - (np.cumsum(count) - count), count)
        grams.append(np.unique((np.repeat(text[part], count) << SLOTS_LOG2) | words.gram[first + np.arange(len(first))]))
    return np.unique((text << SLOTS_LOG2) | words.word[number]), np.concatenate(grams)


def log_ratios(pairs: np.ndarray, toxic: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """For each slot, the smoothed log ratio of its frequency in toxic and in other documents among the chosen."""
    text, slots = pairs >> SLOTS_LOG2, pairs & ((1 << SLOTS_LOG2) - 1)
    bad, good = ((toxic == v) & chosen for v in (1, 0))
    count = [np.bincount(slots[kind[text]], minlength=1 << SLOTS_LOG2) for kind in (bad, good)]
    scale = bad.sum() / max(1, good.sum())
    return np.log((count[0] + PRIOR_COUNT) / (count[1] * scale + PRIOR_COUNT)).astype(np.float32)


@dataclass
class ToxicityModel:
    word: np.ndarray
    gram: np.ndarray
    network: AttentiveGru
    factor: float
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        words = read_words(texts)
        found, text = windows(words)
        logits = window_logits(self.network, evidence(self.word, self.gram, words), found)
        worst = np.maximum.reduceat(logits, np.flatnonzero(np.diff(text, prepend=-1)))
        return sigmoid(self.factor * worst.astype(np.float64) + self.offset)


def learn(texts: list[str], toxic: np.ndarray, toxic_share: float, seed: int = 0, steps: int = 500) -> ToxicityModel | None:
    """Fit the model to labelled documents; None if one of the two classes is missing.

    The network learns from the window of each document with the strongest evidence and from one
    other.  That evidence comes from the other folds of the documents, so that a rare word of one
    document is not mistaken for proof; near copies share a fold.  ``toxic_share`` is how common
    toxic documents are where the model will be used.
    """
    toxic = np.asarray(toxic, dtype=np.int64)
    if len(set(toxic.tolist())) < 2:
        return None
    words = read_words(pa.array(texts, pa.string()))
    word_pairs, gram_pairs = slots_by_text(words)
    text = np.repeat(np.arange(len(toxic)), np.diff(words.bounds))
    least = np.full(len(toxic), 1 << SLOTS_LOG2)
    np.minimum.at(least, text, words.word[words.numbers])
    fold = (least.astype(np.uint64) * MIX >> np.uint64(40)).astype(np.int64) % FOLDS
    found, owner = windows(words)
    draw = np.random.default_rng(seed)
    unseen = []
    for i in range(FOLDS):
        others = fold != i
        unseen.append(evidence(log_ratios(word_pairs, toxic, others), log_ratios(gram_pairs, toxic, others), words))
    inputs = np.stack(unseen)
    strength = (inputs[:, :, 0] + inputs[:, :, 1])[fold[owner][:, None], found].max(axis=1)
    order = np.lexsort((strength, owner))
    strongest = order[np.flatnonzero(np.diff(owner[order], append=-1))]
    others = draw.permutation(len(found))[:len(strongest)]
    others = others[toxic[owner[others]] == 0]
    chosen = np.concatenate([strongest, others])
    target = toxic[owner[chosen]].astype(np.float32)
    network = AttentiveGru(inputs.shape[2], HIDDEN, seed)
    adam = Adam(network.p, 0.01)
    weight = np.where(target == 1, 0.5 / target.mean(), 0.5 / (1 - target.mean())).astype(np.float32)
    for _ in range(steps):
        some = draw.integers(0, len(chosen), 256)
        where = chosen[some]
        x = inputs[fold[owner[where]][:, None], found[where]].transpose(1, 2, 0)
        adam.step(network.gradients(x, target[some], weight[some]))
    logits = np.empty(len(found), np.float32)
    for i in range(FOLDS):
        mine = np.flatnonzero(fold[owner] == i)
        if len(mine):
            logits[mine] = window_logits(network, inputs[i], found[mine])
    worst = np.maximum.reduceat(logits, np.flatnonzero(np.diff(owner, prepend=-1)))
    real = np.where(toxic == 1, toxic_share / toxic.mean(), (1 - toxic_share) / (1 - toxic.mean()))
    factor, offset = fit_scale(worst, toxic, real, shift=True)
    every = np.ones(len(toxic), dtype=bool)
    return ToxicityModel(log_ratios(word_pairs, toxic, every), log_ratios(gram_pairs, toxic, every), network, factor, offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``score`` (probability of being toxic) for every document.

    A null text is scored as an empty one; without a model every score is 0.  Repeated rows and null
    ids come back as they are.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        score = model.score(batch.column(1)) if model else np.zeros(batch.num_rows)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return map_texts(rows, "text", run, "doc_id long, score double")
