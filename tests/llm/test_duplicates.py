"""Fingerprints, their links and groups, against plain all-pairs versions."""

import numpy as np
import xxhash

from carelane.llm import simhash
from carelane.llm.components import connected_components

DOCS = "doc_id long, text string, fingerprint string, root string"


def _groups(values, linked):
    parent = {v: v for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if a < b and linked(a, b):
                parent[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


def test_words_within_two_bits_share_a_codeword():
    patterns, remainders = simhash._error_patterns(), simhash._remainders()
    draw = np.random.default_rng(0)
    words = draw.integers(0, 1 << 23, 3000)
    flips = (1 << draw.integers(0, 23, (3000, 2))).astype(np.int64)
    near = words ^ flips[:, 0] ^ flips[:, 1]
    for a, b in zip(simhash.nearby_codewords(words, patterns, remainders), simhash.nearby_codewords(near, patterns, remainders)):
        assert set(a[a >= 0]) & set(b[b >= 0])


def test_fingerprint_counts_bits_over_all_shingles():
    text = "One  two\tthree FOUR two three four é two three four"
    words = ["one", "two", "three", "four", "two", "three", "four", "é", "two", "three", "four"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 3) == expected
    assert simhash.fingerprint(b"Two  words", 3) == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(b" \n", 3) == 0


def test_links_join_the_same_groups_as_all_pairs(spark):
    draw = np.random.default_rng(3)
    centre = int(draw.integers(0, 1 << 62))
    crowd = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in draw.integers(0, 62, (200, 2))}
    chain = [int(draw.integers(0, 1 << 62))]
    for bit in range(0, 40, 2):
        chain.append(chain[-1] ^ (3 << bit))
    values = sorted(crowd | set(chain) | {int(v) for v in draw.integers(0, 1 << 62, 50)} | {0, 3, -1})
    for distance in (1, 2):
        expected = _groups(values, lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance)
        links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance)
        found = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
        assert {v: found.get(v, v) for v in values} == expected


def test_odd_documents(spark):
    rows = [(1, "a b c d", "x", "y"), (2, "A B  C d", None, None), (3, None, "x", "y"), (4, " ", "x", "y"), (5, "e f g h", "x", "y"),
            (5, "e f g h", "x", "y"), (None, "e f g h", "x", "y")]
    docs = spark.createDataFrame(rows, DOCS)
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 5), (1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (5, 5)]
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5, 5]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
