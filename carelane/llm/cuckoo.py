"""Cuckoo filters as flat arrays: small sets of fingerprints that can also forget what they were given.

A filter is a table of buckets with four places each.  A key has a 16-bit print and two buckets; its
print may lie in either.  A key can be held several times, and each removal takes one of its prints
out, so only what was added may be removed.
"""

from __future__ import annotations

import numpy as np

PLACES = 4
FULLEST = 0.8  # share of places in use, up to which adding is sure to work
MOVES = 1000


def empty(prints: int) -> np.ndarray:
    """A filter with room for ``prints``."""
    buckets = 1 << max(4, int(np.ceil(np.log2(max(1, prints) / (PLACES * FULLEST)))))
    return np.zeros((buckets, PLACES), dtype=np.uint16)


def _other(bucket: np.ndarray, prints: np.ndarray, buckets: int) -> np.ndarray:
    """The second bucket of a print; from there it leads back to the first."""
    return bucket ^ ((prints.astype(np.int64) * 0x5BD1E995 >> 7) & (buckets - 1))


def _home(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Print (never zero) and first bucket of 64-bit keys."""
    keys = keys.view(np.uint64)
    return np.maximum(keys >> np.uint64(48), 1).astype(np.uint16), (keys & np.uint64(buckets - 1)).astype(np.int64)


def held(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How many prints each key seems to have: never too few, rarely too many."""
    prints, first = _home(keys, len(table))
    second = _other(first, prints, len(table))
    count = (table[first] == prints[:, None]).sum(axis=1)
    return count + np.where(first == second, 0, (table[second] == prints[:, None]).sum(axis=1))


def add(table: np.ndarray, keys: np.ndarray) -> None:
    """Add one print for each key, moving others to their second buckets where both are full."""
    prints, bucket = _home(keys, len(table))
    draw = np.random.default_rng(len(keys))
    for _ in range(MOVES):
        for _ in range(2):
            order = np.argsort(bucket, kind="stable")
            prints, bucket = prints[order], bucket[order]
            turn = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = np.cumsum(table[bucket] == 0, axis=1)
            fits = free[:, -1] > turn
            place = np.argmax(free == turn[:, None] + 1, axis=1)
            table[bucket[fits], place[fits]] = prints[fits]
            prints = prints[~fits]
            bucket = _other(bucket[~fits], prints, len(table))
        if not len(prints):
            return
        at, one = np.unique(bucket, return_index=True)
        place = draw.integers(0, PLACES, len(at))
        moved = table[at, place]
        table[at, place] = prints[one]
        prints[one], bucket[one] = moved, _other(at, moved, len(table))
    raise ValueError("the filter is too full")


def remove(table: np.ndarray, keys: np.ndarray) -> None:
    """Take out one print for each key; every key must have been added before."""
    prints, first = _home(keys, len(table))
    second = _other(first, prints, len(table))
    left = np.arange(len(keys))
    while len(left):
        # keys that share a print and buckets take their turns
        same = (np.minimum(first, second)[left] << 16) | prints[left]
        _, one = np.unique(same, return_index=True)
        now = left[one]
        in_first = (table[first[now]] == prints[now, None]).any(axis=1)
        bucket = np.where(in_first, first[now], second[now])
        match = table[bucket] == prints[now, None]
        if not match.any(axis=1).all():
            raise ValueError("only keys that were added can be removed")
        table[bucket, match.argmax(axis=1)] = 0
        left = np.delete(left, one)
