"""Packing documents into training sequences of fixed length by best-fit decreasing.

Each task packs the documents it reads, a bounded slice at a time, so texts are tokenized where
they lie and no token is shuffled.  Documents longer than a window are first cut into full
windows; the remaining pieces, longest first, each go to the open window that they fill best.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelane.llm.frames import return_memory, slices

WINDOW = 4096
BLOCK_BYTES = 4_000_000  # of text packed together
ENCODE_BYTES = 1_000_000  # of text tokenized at once
MOST_KNOWN = 250_000
KEPT_KNOWN = 120_000
PIECES_AT_ONCE = 256  # returned to Spark in one batch
TEXTS_AT_ONCE = 128  # in a call of the tokenizer, whose results are large
WORDS_AT_ONCE = 64
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # ASCII punctuation but the apostrophe, which can begin a contraction
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


class OpenWindows:
    """Open windows by remaining room, under a segment tree that counts them."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: dict[int, list[int]] = {}

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self.windows.setdefault(room, []).append(window)
            self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room that holds ``length``, and its room."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.windows[room].pop(), room


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each piece (none longer than ``size``), and the number of windows."""
    window, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    open_windows = OpenWindows(size)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = open_windows.take_tightest(length)
        if found is None:
            found, used = (used, size), used + 1
        window[piece], offset[piece] = found[0], size - found[1]
        open_windows.put(found[0], found[1] - length)
    return window, offset, used


class KnownWords:
    """Words encoded so far, with their ids one after another."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.numbers: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def forget_latest(self, kept: int) -> None:
        """Keep the words met first, among which the frequent ones are."""
        self.numbers = dict(islice(self.numbers.items(), kept))
        self.sizes = self.sizes[:kept].copy()
        self.ids = self.ids[:self.sizes.sum()].copy()

    def number(self, word: str) -> int:
        return self.numbers.setdefault(word, len(self.numbers))

    def encode_new(self) -> None:
        ids, sizes = self.encode(list(islice(self.numbers, len(self.sizes), None)))
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])


class WordTokenizer:
    """Token ids of many texts at once, for tokenizers that never join characters across white space.

    Words recur, so each distinct word is encoded once; when too many are known, the latest are forgotten.
    Purely alphabetic words are encoded many to a call and told apart by the ids that end a word.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.plain, self.other = KnownWords(self._encode_words), KnownWords(self._encode)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of each text's."""
        ids = [np.array(e.ids, dtype=np.uint32) for at in range(0, len(texts), TEXTS_AT_ONCE)
               for e in self.tokenizer.encode_batch_fast(texts[at:at + TEXTS_AT_ONCE], add_special_tokens=False)]
        return np.concatenate([*ids, np.zeros(0, np.uint32)]), np.array([len(i) for i in ids], dtype=np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode``, for purely alphabetic words."""
        runs = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        flat, sizes = self._encode([" ".join(run) for run in runs])
        parts = []
        for run, ids in zip(runs, np.split(flat, np.cumsum(sizes)[:-1])):
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            exact = len(ends) == len(run) and ends[-1] == len(ids)
            parts.append((ids, np.diff(ends, prepend=0)) if exact else self._encode(run))
        return (np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])) if parts else self._encode([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's begin (with a last entry for the end)."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        coded = words.flatten().dictionary_encode()
        for known in (self.plain, self.other):
            if len(known.numbers) > MOST_KNOWN:
                known.forget_latest(KEPT_KNOWN)
        nothing = self.other.number("")
        core_number, rest_number = [], []
        for word in coded.dictionary.to_pylist():
            core = word.rstrip(SIGNS)  # the tokenizer's split rule keeps a run of signs apart from letters
            # lower-casing can put a combining mark behind a letter, as in the Turkish capital dotted i
            if not core.isalpha() or not (core.isascii() or core.lower().isalpha()):
                core = ""
            core_number.append(self.plain.number(core) if core else -1)
            rest_number.append(self.other.number(word[len(core):]))
        for known in (self.plain, self.other):
            known.encode_new()
        offset = len(self.plain.sizes)
        table, sizes = np.concatenate([self.plain.ids, self.other.ids]), np.concatenate([self.plain.sizes, self.other.sizes])
        begins = np.cumsum(sizes) - sizes
        first, second = np.array(core_number, dtype=np.int64), np.array(rest_number, dtype=np.int64) + offset
        first[first < 0] = nothing + offset
        used = coded.indices.to_numpy(zero_copy_only=False)
        sequence = np.empty(2 * len(used), dtype=np.int64)
        if len(used):
            sequence[0::2], sequence[1::2] = first[used], second[used]
        counts = sizes[sequence]
        total = np.concatenate([[0], np.cumsum(counts)])
        where = np.repeat((begins[sequence] - total[:-1]).astype(np.int32), counts)
        where += np.arange(total[-1], dtype=np.int32)
        flat = table[where]
        word_bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        return flat, total[2 * word_bounds]


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer's definition as text; the path may be local to Spark's driver or in a shared store."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, size: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize and pack every document; one row per piece with its tokens and its place in a sequence.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece), ``length``, ``doc_tokens``
    (all tokens of the document, with ``end_id`` after its text), ``sequence_id``, ``offset`` (in the
    sequence) and ``tokens`` (little-endian unsigned 32-bit ids).  A null text counts as empty and gives
    one piece with the end id alone.  Repeated rows are packed each, null ids stay null.  ``tokenizer``
    is a definition as ``read_tokenizer`` returns it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and every thread keeps memory of its own
        encoder = WordTokenizer(tokenizer)
        sequence = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                encoded = [encoder.encode(few.column(1)) for few in slices(part, "text", ENCODE_BYTES)]
                ids = np.concatenate([np.insert(flat, bounds[1:], np.uint32(end_id)) for flat, bounds in encoded]).astype("<u4", copy=False)
                totals = np.concatenate([np.diff(bounds) for _, bounds in encoded]) + 1
                bounds = np.concatenate([[0], np.cumsum(totals)])
                pieces = -(-totals // size)
                doc = np.repeat(np.arange(len(totals)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                length = np.minimum(size, totals[doc] - start)
                window, offset, used = best_fit(length, size)
                order = np.lexsort((offset, window))
                begin = (bounds[:-1][doc] + start)[order]
                ends = begin + length[order]
                columns = [part.column(0).take(pa.array(doc[order])), start[order], length[order], totals[doc][order],
                           window[order] + sequence, offset[order]]
                sequence += used
                for at in range(0, len(order), PIECES_AT_ONCE):
                    block = slice(at, at + PIECES_AT_ONCE)
                    tokens = pa.array([ids[a:b].tobytes() for a, b in zip(begin[block], ends[block])], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [columns[0].slice(at, PIECES_AT_ONCE), *[pa.array(c[block], pa.int64()) for c in columns[1:]], tokens],
                        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])
            return_memory()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, PIECES)
