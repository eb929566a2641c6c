"""Vectorised tokenisation of text batches, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    segment_sums,
    concat_ranges,
)

# Lookup tables flagging word bytes: anything but ASCII whitespace, or alphanumeric and non-ASCII.
_NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC_TABLE = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)


def concat_texts(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each ending in `terminator`, and offsets. Nulls are empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", terminator
    )
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return (
        terminated.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def split_buffer(raw: bytes, offsets: np.ndarray) -> pa.Array:
    """Split `raw` at ascending `offsets` into a binary array, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)]
    return pa.Array.from_buffers(pa.binary(), max(len(offsets) - 1, 0), buffers)


class Words:
    """A batch of texts tokenised into words, split on ASCII whitespace by default.

    Word `i` is `raw[starts[i]:ends[i]]`. Text `t` begins at byte `text_offsets[t]` and contains
    `counts[t]` words, starting at word index `offsets[t]`.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = _NON_WHITESPACE_TABLE):
        self.raw, self.text_offsets = concat_texts(texts, b"\n")
        in_word = np.frombuffer(b"\0" + self.raw.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Lowercase and tokenise the texts, treating ASCII punctuation as whitespace."""
        return cls(pc.utf8_lower(texts), _ALPHANUMERIC_TABLE)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self, translation: bytes | None = None) -> pa.Array:
        """Return each word's bytes, optionally mapped through a `bytes.translate` table."""
        raw = self.raw.translate(translation) if translation else self.raw
        return split_buffer(raw, self._edges).take(np.arange(0, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - starts).view(np.uint64)
            return mix64(
                (blocks[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * GOLDEN_RATIO_64
            )

        hashes = hash_blocks(self.starts, self.ends)
        long_word_indices = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_word_indices]
        ends = self.ends[long_word_indices]
        tail_block_counts = (ends - starts - 1) >> 3
        tail_starts = np.repeat(starts, tail_block_counts) + 8 * concat_ranges(
            1, tail_block_counts
        )
        tail_hashes = hash_blocks(tail_starts, np.repeat(ends, tail_block_counts))
        hashes[long_word_indices] += segment_sums(
            tail_hashes, sizes_to_offsets(tail_block_counts)
        )
        return hashes
