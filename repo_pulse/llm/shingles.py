"""Word shingles of whole texts as hashed sets, and their HyperMinHash registers.

A register keeps, for one of 128 buckets of the hash space, the smallest hash in compressed form:
the number of leading zeros and ten bits after the leading one. Two sets agree in a register
about as often as their Jaccard similarity says, plus a small share of chance collisions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

REGISTERS = 128
BUCKET_BITS = 7
MANTISSA_BITS = 10
# Two different smallest hashes get equal registers if their leading zeros (chance 1/3 over all
# scales) and mantissa bits agree.
CHANCE = 1 / 3 / 2 ** MANTISSA_BITS
# A-Z to a-z, and the white space characters 9 to 13 to a space.
PLAIN = bytes(32 if 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in range(256))
PROBES = 1024


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


# For each probe and register: the bucket that an empty register looks at.
_LOOK = (_mix(np.arange(1, PROBES * REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
         % np.uint64(REGISTERS)).astype(np.int64).reshape(PROBES, REGISTERS)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``words`` words in a row.

    Words are split at ASCII white space, A-Z in lower case. A text with fewer words is one
    shingle; a null text, or one without words, has none.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    data = "".join(texts.to_pylist()).encode().translate(PLAIN)
    ends = np.concatenate(([0], np.cumsum(pc.binary_length(texts).to_numpy()))).astype(np.int64)
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(data))
    lists = pc.split_pattern(plain, " ")
    parts = lists.flatten()
    held = pc.greater(pc.binary_length(parts), 0).to_numpy(zero_copy_only=False)
    bounds = np.concatenate(([0], np.cumsum(held)))[lists.offsets.to_numpy()]
    coded = parts.dictionary_encode()
    names = np.array(coded.dictionary.to_pylist(), dtype=object)
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    word = hashes[coded.indices.to_numpy()[held]]
    run = word.copy()
    for k in range(1, words):
        run[:-k] = run[:-k] * np.uint64(0x9E3779B97F4A7C15) + word[k:]
        run[:-k] ^= run[:-k] >> np.uint64(29)
    run = _mix(run)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            sets.append(np.unique(run[a:b - words + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for h in word[a:b]:
                whole = _mix(whole * np.uint64(31) + h)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit registers per set. An empty bucket borrows from the first filled one in
    a fixed random order, so that small sets also agree as often as they overlap."""
    found = np.zeros((len(sets), REGISTERS), dtype=np.uint16)
    filled = np.zeros((len(sets), REGISTERS), dtype=bool)
    shift = np.uint64(64 - BUCKET_BITS)
    for i, hashes in enumerate(sets):
        if not len(hashes):
            continue
        bucket = (hashes >> shift).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(bucket)) + 1))  # the smallest of each
        rest = (hashes[first] << np.uint64(BUCKET_BITS)) >> np.uint64(11)  # 53 bits: exact floats
        part, exponent = np.frexp(rest.astype(np.float64) + 0.5)
        zeros = 54 - exponent
        bits = ((part - 0.5) * 2 ** (MANTISSA_BITS + 1)).astype(np.int64)
        found[i, bucket[first]] = zeros * 2 ** MANTISSA_BITS + bits
        filled[i, bucket[first]] = True
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for probe in range(PROBES):
        if not len(row):
            break
        look = _LOOK[probe, column]
        hit = filled[row, look]
        found[row[hit], column[hit]] = found[row[hit], look[hit]]
        row, column = row[~hit], column[~hit]
    for r in np.unique(row):  # after so many misses: the first filled bucket
        found[r, column[row == r]] = found[r, filled[r].argmax()]
    return found


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sets by their registers, corrected for collisions."""
    return ((a == b).mean(axis=-1) - CHANCE) / (1 - CHANCE)
