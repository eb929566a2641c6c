"""Ragged arrays and 64-bit hashes in numpy, for work inside tasks.

A ragged array is a flat one plus `offsets`: part `i` is `flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def sizes_to_offsets(sizes) -> np.ndarray:
    """The offsets of parts that have these sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element, the number of its part."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts, sizes: np.ndarray) -> np.ndarray:
    """`range(start, start + size)` for each start and size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which no column changes."""
    begins = np.ones(len(columns[0]) + 1, bool)
    begins[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(begins)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each part, which is 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled])
    return sums


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges that weigh less than `limit` without their last element."""
    edges = run_offsets(sizes_to_offsets(weights)[:-1] // limit).tolist()
    return map(slice, edges, edges[1:])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    return mixed ^ mixed >> 31


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every `length` consecutive `hashes`."""
    count = max(len(hashes) - length + 1, 0)
    grams = hashes[:count].copy()
    for shift in range(1, length):
        grams *= GOLDEN_RATIO_64
        grams += hashes[shift : shift + count]
    return mix64(grams)


class HashIndex:
    """Finds well-mixed hashes among fixed ones. A sieve on their top bits turns most away early."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable").astype(np.int32)
        self._sorted = hashes[self._order]
        self._shift = 64 - min(len(hashes).bit_length() + 6, 24)

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Many times the size of the hashes, so a task builds it rather than being sent it."""
        sieve = np.zeros(1 << 64 - self._shift, bool)
        sieve[self._sorted >> self._shift] = True
        return sieve

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """True for every hash that is held, and for a few others."""
        return self._sieve[(hashes >> self._shift).view(np.int64)]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of equal hashes, as places in `hashes` and among the fixed ones."""
        places = np.flatnonzero(self.may_hold(hashes))
        first = np.searchsorted(self._sorted, hashes[places])
        counts = np.searchsorted(self._sorted, hashes[places], "right") - first
        return np.repeat(places, counts), self._order[concat_ranges(first, counts)]
