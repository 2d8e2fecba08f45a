"""A minimal perfect hash over 128-bit keys: n keys get the numbers 0 to n - 1.

Every level is a bit array with two places a key. Keys that are alone in their place set its bit
and are done, the others go on to the next level. A key's number is the count of set bits before
its own, so the structure takes a few bits a key and doesn't hold the keys themselves.
"""

from __future__ import annotations

import numpy as np

PLACES_PER_KEY = 2


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _places(low: np.ndarray, high: np.ndarray, level: int, words: int) -> np.ndarray:
    return (mix(low ^ mix(high + np.uint64(level))) % np.uint64(64 * words)).astype(np.int64)


def build(low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
    """Levels of the hash, as arrays of 64-bit words. Keys (``low``, ``high``) must be distinct."""
    levels: list[np.ndarray] = []
    while len(low):
        words = -(-PLACES_PER_KEY * len(low) // 64)
        at = _places(low, high, len(levels), words)
        alone = np.bincount(at, minlength=64 * words) == 1
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        rest = ~alone[at]
        low, high = low[rest], high[rest]
    return levels


class PerfectHash:
    """Looks up the numbers of keys in the levels that ``build`` made."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = [np.bitwise_count(level).astype(np.int64) for level in levels]
        starts = np.cumsum([0] + [int(c.sum()) for c in counts])
        self.before = [start + np.cumsum(c) - c for start, c in zip(starts, counts)]

    def numbers(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Each key's number. Keys that the hash wasn't built from get -1 or any number, so
        compare a fingerprint stored under the number."""
        found = np.full(len(low), -1, dtype=np.int64)
        left = np.arange(len(low))
        for level, (words, before) in enumerate(zip(self.levels, self.before)):
            at = _places(low[left], high[left], level, len(words))
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[left[hit]] = before[at[hit] >> 6] + np.bitwise_count(lower)
            left = left[~hit]
        return found
