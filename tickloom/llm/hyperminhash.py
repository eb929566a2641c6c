"""Word shingles and their HyperMinHash sketches (Yu and Weber, 2017).

The top bits of a shingle's hash select a bucket. For the minimum hash in each bucket, a 16-bit
register stores the number of leading zeros and the ten bits after the first set bit. A register
value of 0 marks an empty bucket.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    ngram_hashes,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from tickloom.llm.words import Words

MANTISSA_BITS = 10
# Number of hash bits that a double can represent exactly.
_EXACT_BITS = 53


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and their offsets.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    `shingle_size` words yields one shingle of all its words, and a text without words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    starts = sizes_to_offsets(words.counts + shingle_size - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    shingles = ngram_hashes(padded, shingle_size)[concat_ranges(starts[:-1], counts)]
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = run_offsets(segment_ids(counts), shingles)[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


@dataclass(frozen=True)
class HyperMinHash:
    """Builds sketches of `2 ** bucket_bits` registers, with `band_rows` registers per LSH band."""

    bucket_bits: int = 8
    band_rows: int = 5

    @property
    def buckets(self) -> int:
        return 1 << self.bucket_bits

    @property
    def bands(self) -> int:
        return self.buckets // self.band_rows

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no band."""
        return (1 - similarity**self.band_rows) ** self.bands

    def registers(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build one row of registers per set. Each set's hashes must be in ascending order."""
        set_ids = segment_ids(np.diff(offsets))
        buckets = hashes >> 64 - self.bucket_bits
        min_indices = run_offsets(set_ids, buckets)[:-1]
        remaining_bits = hashes[min_indices] << self.bucket_bits >> 64 - _EXACT_BITS | 1
        fraction, exponent = np.frexp(remaining_bits.astype(np.float64))
        mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
        leading_zeros = _EXACT_BITS - exponent
        registers = np.zeros((len(offsets) - 1, self.buckets), np.uint16)
        registers[set_ids[min_indices], buckets[min_indices]] = (
            leading_zeros + 1
        ) << MANTISSA_BITS | mantissa
        return registers

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Return a hash key for each band of each sketch."""
        densified = self._densified(registers)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = (
                keys * GOLDEN_RATIO_64
                + densified[:, row * self.bands : (row + 1) * self.bands]
            )
        return mix64(keys).view(np.int64)

    def similarity(
        self, left, right, left_sizes, right_sizes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return Jaccard estimates for pairs of sketches, and the number of buckets used for each.

        Different hashes can collide on the same register value. To correct for this, the expected
        number of collisions between two disjoint sets of these sizes is subtracted.
        """
        occupied = np.count_nonzero(left | right, axis=1)
        matches = occupied - np.count_nonzero(left != right, axis=1)
        collisions = self.expected_collisions(left_sizes, right_sizes)
        return np.maximum(matches - collisions, 0) / np.maximum(occupied, 1), occupied

    def expected_collisions(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the expected number of register collisions between disjoint sets.

        A bucket's minimum hash is exponentially distributed. For each number of leading zeros, the
        product of the two densities is integrated and weighted by the width of one mantissa step.
        """
        left_rates = left_sizes / self.buckets
        right_rates = right_sizes / self.buckets
        rates, rate_indices = np.unique(
            np.maximum(left_rates + right_rates, 1 / self.buckets), return_inverse=True
        )
        bounds = 0.5 ** np.arange(_EXACT_BITS)
        weighted_integrals = (
            np.diff(np.exp(-np.outer(rates, bounds))) @ bounds[1:] / rates
        )
        return (
            self.buckets
            * left_rates
            * right_rates
            * weighted_integrals[rate_indices]
            / (1 << MANTISSA_BITS)
        )

    def _densified(self, registers: np.ndarray) -> np.ndarray:
        """Fill each empty bucket from the first occupied one in its fixed random probe sequence.

        This gives small sets the same register match probability as large ones (Shrivastava, 2017).
        """
        probe_hashes = mix64(np.arange(self.buckets**2, dtype=np.uint64)).reshape(
            self.buckets, -1
        )
        densified = registers.copy()
        rows, buckets = np.nonzero(
            (registers == 0) & registers.any(axis=1, keepdims=True)
        )
        for source_buckets in np.argsort(probe_hashes, axis=0):
            if not len(rows):
                break
            densified[rows, buckets] = source_values = registers[
                rows, source_buckets[buckets]
            ]
            rows = rows[source_values == 0]
            buckets = buckets[source_values == 0]
        return densified
