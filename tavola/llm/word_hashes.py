"""64-bit hashes of words and of runs of words, for whole batches of texts at once.

A word's hash is the sum of a random value per byte times a power of an odd
number, modulo 2**64.  Sums between any two places follow from one running sum,
so no word is handled by itself.
"""

from __future__ import annotations

import numpy as np

PIECE_BYTES = 1 << 20
BASE, MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
GAPS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_VALUES = np.where(GAPS, 0, np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)).astype(np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every bit depending on all others."""
    values = (values ^ values >> np.uint64(32)) * MIX
    return (values ^ values >> np.uint64(29)) * MIX


def hash_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and the number of the first word of each text with the end appended.

    ``data`` are the texts' bytes, ``starts`` the texts' first bytes and the end.
    """
    inside = ~GAPS[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < starts[1:]]
    first[edges] = inside[edges]
    words = np.flatnonzero(first)
    offsets = np.searchsorted(words, starts)
    if not len(words):
        return np.zeros(0, np.uint64), offsets
    sums = np.add.reduceat(BYTE_VALUES[data] * powers(BASE, len(data)), words)
    return mixed(sums * powers(pow(BASE, -1, 1 << 64), len(data))[words]), offsets


def hash_runs(words: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """Hashes of all runs of ``length`` words, one for each place where a run can start."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(base, len(words)), dtype=np.uint64)])
    return mixed((sums[length:] - sums[:-length]) * powers(pow(base, -1, 1 << 64), len(words) - length + 1))
