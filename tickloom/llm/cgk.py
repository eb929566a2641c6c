"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a CGK walk emits the symbol at its pointer, and a random bit determined by the step
and that symbol decides whether the pointer advances. Two walks misaligned by an edit therefore tend
to resynchronize and stay aligned, so a small edit distance maps to a small Hamming distance.
Sampling a few positions of the embedding gives an LSH key that similar sequences often share.
"""

import numpy as np

from tickloom.llm.arrays import GOLDEN_RATIO_64, HashIndex, mix64

_KEYS_PER_WALK = 8
_SAMPLES_PER_KEY = 3
_MAX_WALKS = 4096
_PROBES = 512
_CELLS_PER_BATCH = 1 << 21


def hashes_to_symbols(hashes: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to odd 32-bit symbols, reserving 0 for padding."""
    return (hashes >> 32).astype(np.uint32) | 1


class CgkEmbeddings:
    """Computes `count` independent embeddings, and their LSH keys, for `width`-symbol sequences."""

    def __init__(self, width: int, count: int, rng: np.random.Generator):
        num_steps = 2 * width
        self._coins = (
            rng.integers(1 << 32, size=(num_steps, count, 1), dtype=np.uint32) | 1
        )
        strata = np.arange(_SAMPLES_PER_KEY)[:, None, None]
        fractions = (
            strata + rng.random((_SAMPLES_PER_KEY, _KEYS_PER_WALK, count))
        ) / len(strata)
        self._samples = (fractions * num_steps).astype(int)
        self.keys_per_sequence = count * _KEYS_PER_WALK
        self.sequences_at_once = max(_CELLS_PER_BATCH // (num_steps * count), 1)

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Return symbols indexed by (step, walk, sequence). Walks past the end emit padding."""
        padded = np.pad(sequences, ((0, 0), (0, 1)))
        flat = padded.ravel()
        pointers = np.tile(
            np.arange(len(padded)) * padded.shape[1], (self._coins.shape[1], 1)
        )
        embedded = np.empty((len(self._coins), *pointers.shape), np.uint32)
        for symbols, multipliers in zip(embedded, self._coins):
            flat.take(pointers, out=symbols, mode="wrap")
            pointers += symbols * multipliers >> 31
        return embedded

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return a column of keys per sequence; each hashes a stratified sample of an embedding."""
        embedded = self.embed(sequences)
        walk_ids = np.arange(self._coins.shape[1])
        keys = np.arange(self.keys_per_sequence, dtype=np.uint64).reshape(
            _KEYS_PER_WALK, -1, 1
        )
        for steps in self._samples:
            keys = keys * GOLDEN_RATIO_64 + embedded[steps, walk_ids]
        return mix64(keys).reshape(self.keys_per_sequence, -1)


class EditIndex:
    """An LSH index that finds candidate `items` whose prefix matches a window of `width` symbols.

    Items have similar lengths, and `width` is the minimum, so every item covers the sampled
    positions. The number of walks doubles until recall reaches `target_recall`, measured on copies
    of the items with all their allowed `edits` applied at random. `recall` holds that measurement.
    """

    def __init__(
        self, items: list[np.ndarray], edits: np.ndarray, target_recall: float
    ):
        self.width = min(map(len, items))
        self._count = len(items)
        rng = np.random.default_rng(self.width)
        num_walks = 2
        sequences = np.stack([item[: self.width] for item in items])
        probe_ids = rng.integers(len(items), size=_PROBES)
        probes = np.stack(
            [
                _apply_random_edits(items[i], edits[i], rng)[: self.width]
                for i in probe_ids
            ]
        )
        while True:
            self._walks = CgkEmbeddings(self.width, num_walks, rng)
            if (
                recall := self._agreement(sequences[probe_ids], probes)
            ) >= target_recall:
                break
            if (num_walks := 2 * num_walks) > _MAX_WALKS:
                raise ValueError(
                    f"a recall of {target_recall} is out of reach with so many edits"
                )
        self.recall = recall
        keys = [self._walks.keys(sequences[batch]) for batch in self._slabs(len(items))]
        self._keys = HashIndex(np.hstack(keys).ravel())

    def candidates(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return (item index, window start) pairs where the item and window share an LSH key."""
        matches = [np.empty((0, 2), np.int64)]
        for batch in self._slabs(len(starts)):
            offsets = starts[batch]
            windows = symbols.take(
                offsets[:, None] + np.arange(self.width), mode="clip"
            )
            query_pos, index_pos = self._keys.find(self._walks.keys(windows).ravel())
            pairs = np.unique(
                query_pos % len(offsets) * self._count + index_pos % self._count
            )
            matches.append(
                np.stack([pairs % self._count, offsets[pairs // self._count]], axis=1)
            )
        return np.concatenate(matches)

    def _agreement(self, sequences: np.ndarray, probes: np.ndarray) -> float:
        collisions = [
            (self._walks.keys(sequences[batch]) == self._walks.keys(probes[batch])).any(
                axis=0
            )
            for batch in self._slabs(len(sequences))
        ]
        return np.concatenate(collisions).mean()

    def _slabs(self, count: int) -> list[slice]:
        batch_size = self._walks.sequences_at_once
        return [
            slice(start, start + batch_size) for start in range(0, count, batch_size)
        ]


def _apply_random_edits(
    item: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions, then pad with random symbols."""
    random_symbols = (
        rng.integers(1 << 32, size=2 * num_edits, dtype=np.uint32) | 1
    ).tolist()
    symbols = item.tolist()
    positions = np.sort(rng.choice(len(item), num_edits, replace=False))
    for pos, edit_type in zip(
        positions[::-1].tolist(), rng.integers(3, size=num_edits).tolist()
    ):
        symbols[pos : pos + 1] = [random_symbols.pop(), symbols[pos]][:edit_type]
    return np.array(symbols + random_symbols, np.uint32)
