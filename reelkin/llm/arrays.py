"""Executor-side indexing and hashing utilities for NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# Odd multipliers: the 64-bit golden ratio and the two SplitMix64 finaliser constants.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling about ``target_size``. Items are never split."""
    starts = np.flatnonzero(
        run_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(_SPLITMIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_SPLITMIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


class RollingHash:
    """Karp-Rabin rolling hash that hashes any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(values) + 1, _GOLDEN_RATIO_64, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])
        self._unshift = np.uint64(pow(_GOLDEN_RATIO_64, -len(values), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of the values in each span."""
        shift = self._powers[::-1][starts] * self._unshift
        return splitmix64((self._sums[ends] - self._sums[starts]) * shift)
