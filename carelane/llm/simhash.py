"""Near-duplicate documents by SimHash fingerprints, found with Golay-code fuzzy hashing.

A fingerprint has 64 bits, cut into three segments.  If two fingerprints differ in at most two
bits, one segment is equal in both, and the next segment differs in at most two bits.  The
perfect binary Golay code turns the second fact into an equality: two 23-bit words that differ
in at most two bits always share a codeword within distance four, and a word has only one or six
such codewords.  So each fingerprint gets three to eighteen keys of (equal segment, codeword
near the next segment); fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.llm.components import connected_components
from carelane.llm.frames import checkpointed, map_texts

GENERATOR = 0b110001110101  # of the binary Golay code of length 23: x^11+x^10+x^6+x^5+x^4+x^2+1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width; the widths fit the code's 23 bits
HASHES_AT_ONCE = 1 << 16
CROWD = 64  # fingerprints under one key, above which pairs are found by shared midpoints


def _remainders() -> np.ndarray:
    """For each of the 23 bits, the remainder of its power of x modulo the generator."""
    out, value = [], 1
    for _ in range(23):
        out.append(value)
        value <<= 1
        if value >> 11:
            value ^= GENERATOR
    return np.array(out, dtype=np.int64)


def _error_patterns() -> np.ndarray:
    """For each syndrome, the error patterns of weight four or less: one, or one and five more (-1: none)."""
    remainder = _remainders()
    table: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = int(np.bitwise_xor.reduce(remainder[list(bits)])) if bits else 0
            table[syndrome].append(sum(1 << b for b in bits))
    return np.array([row + [-1] * (6 - len(row)) for row in table], dtype=np.int64)


def nearby_codewords(words: np.ndarray, patterns: np.ndarray, remainders: np.ndarray) -> np.ndarray:
    """Indices of the codewords within distance four of each 23-bit word, six columns wide (-1: none)."""
    syndrome = np.zeros(len(words), dtype=np.int64)
    for bit in range(23):
        syndrome ^= ((words >> bit) & 1) * remainders[bit]
    errors = patterns[syndrome]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def golay_keys(prints: np.ndarray, patterns: np.ndarray, remainders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All search keys of some fingerprints: the row each key belongs to, and the key."""
    parts = [(prints >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    rows, keys = [], []
    for i, equal in enumerate(parts):
        near = nearby_codewords(parts[(i + 1) % 3], patterns, remainders)
        row, column = np.nonzero(near >= 0)
        rows.append(row)
        keys.append((np.int64(i) << 34) | (equal[row] << 12) | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of one text: a bit is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()  # on bytes: lower-cases A-Z, splits at ASCII white space
    if not words:
        return 0
    count, ones = max(1, len(words) - shingle + 1), np.zeros(64, dtype=np.int64)
    for start in range(0, count, HASHES_AT_ONCE):
        block = range(start, min(count, start + HASHES_AT_ONCE))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42) for i in block], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The 64-bit SimHash of every document: columns ``doc_id`` and ``fingerprint`` (bigint, the bits as they are)."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprint(t or b"", shingle) for t in batch.column(1).cast(pa.binary()).to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return map_texts(rows, "text", run, "doc_id long, fingerprint long")


def _distance(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _within_one_bit(prints: DataFrame) -> DataFrame:
    """Each fingerprint with the 65 values within one bit of it."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit(v).cast("long") for v in
                                             np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64)).view(np.int64).tolist()])
    return (prints.withColumn("flip", F.explode(flips))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("near")))


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join up exactly the distinct fingerprints chained by ``max_distance`` bits or fewer.

    Keys shared by a few fingerprints are joined and every pair verified.  Under a crowded key,
    where a large group of near copies would give pairs without end, two fingerprints are within
    two bits exactly when some value is within one bit of both; each such value links all its
    fingerprints to the smallest of them.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("the code finds fingerprints that differ in at most two bits")
    patterns, remainders = _error_patterns(), _remainders()

    def run(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys = golay_keys(prints.view(np.uint64), patterns, remainders)
            yield pa.RecordBatch.from_arrays([pa.array(prints[rows]), pa.array(keys)], ["fingerprint", "key"])

    keyed = prints.select("fingerprint").mapInArrow(run, "fingerprint long, key long")
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    met = checkpointed(keyed.join(shared, "key"))
    few = met.where(F.col("members") <= CROWD)
    pairs = (few.select("key", F.col("fingerprint").alias("a"))
             .join(few.select("key", F.col("fingerprint").alias("b")), "key")
             .where((F.col("a") < F.col("b")) & (_distance("a", "b") <= max_distance))
             .select("a", "b"))
    crowd = met.where(F.col("members") > CROWD).select("fingerprint").distinct()
    near = _within_one_bit(crowd)
    if max_distance == 2:
        heads = near.groupBy("near").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
        linked = near.join(heads, "near").select("a", F.col("fingerprint").alias("b"))
    else:
        linked = (near.join(crowd.select(F.col("fingerprint").alias("near")), "near")
                  .select(F.col("fingerprint").alias("a"), F.col("near").alias("b"))
                  .where(_distance("a", "b") <= max_distance))
    return pairs.union(linked.where("a < b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are chained by links of at most ``max_distance`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the smallest id of the group,
    for every row.  A null text counts as empty; all texts without words share fingerprint zero.  A
    row without an id gets its group's smallest id (null if no member has one).  Repeated rows come
    back repeated; other columns of ``docs`` are ignored.
    """
    prints = checkpointed(fingerprints(docs, shingle, doc_id, text))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(distinct, max_distance), "a", "b")
    rooted = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    All columns are kept.  Rows without an id always stay, and so do repeated rows of a kept id,
    since an id names one document.
    """
    found = near_duplicates(docs, shingle, max_distance, doc_id, text)
    copies = found.where("doc_id <> component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(copies, doc_id, "left_anti").select(docs.columns)
