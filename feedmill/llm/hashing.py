"""64-bit hashes of words and of runs of words, for use inside tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio: an odd multiplier whose bits have no pattern.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[str | bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` hashed words, in order."""
    count = max(len(words) - width + 1, 0)
    hashes = words[:count].copy()
    for offset in range(1, width):
        hashes *= _MULTIPLIER
        hashes += words[offset : offset + count]
    return hashes


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def find_in_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value first stands among the sorted keys, or -1."""
    if not len(keys):
        return np.full(len(values), -1)
    positions = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[positions] == values, positions, -1)
