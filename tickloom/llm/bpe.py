"""Byte-level BPE as a tree reduction over the monoid of token sequences.

A byte string is encoded by encoding its halves and joining the results. A token sequence is the BPE
encoding of its bytes if and only if every adjacent pair is stable, i.e. re-encodes to itself. A
join therefore re-encodes a window around the split point, doubling it on each side where the
outermost token and its outside neighbour are unstable. Once both sides are stable, so is every
pair, and the whole sequence is correct. The trees for a chunk of texts are processed together, with
strings deduplicated at each level.

Tokens never merge across pre-token boundaries, so a join there is plain concatenation. The same
holds for decoding, which concatenates the tokens' bytes pairwise, level by level, up to the root.
"""

import base64
import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.arrays import sizes_to_offsets, concat_ranges, split_by_weight
from tickloom.llm.batches import map_texts, build_struct_array
from tickloom.llm.pretokens import find_pretoken_offsets
from tickloom.llm.words import split_buffer, concat_texts
from tickloom.storage import Location

_TOKENS_PER_BATCH = 1 << 20
_MAX_CACHED_WINDOWS = 200_000
_MAX_CACHED_LENGTH = 32
# Split long strings at a multiple of this to align with token boundaries in repeated-byte runs.
_ALIGNMENT = 64
_NO_TOKEN = -1


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file (one base64 token and its rank per line) from any file system."""
    lines = map(str.split, Location(spark, path).read_text().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class BytePairEncoding:
    """Column functions for a vocabulary whose `ranks` are both token ids and merge priorities."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        by_rank = {rank: token for token, rank in ranks.items()}
        self._ranks, self._windows = ranks, {}
        self._tokens = pa.array(map(by_rank.get, range(max(by_rank) + 2)), pa.binary())
        self._widths = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids, treating null as empty and special tokens as ordinary text."""
        return map_texts(text, self.encode_texts, "array<int>")

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the text's token `ids` and their `decoded` bytes.

        Equivalent to selecting both `encode` and its `decode`, but avoids Spark encoding twice.
        """

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            return build_struct_array(ids=ids, decoded=self.decode_lists(ids))

        return map_texts(
            text, encode_and_decode, "struct<ids: array<int>, decoded: binary>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to bytes. A null list is treated as empty; a null or unknown id gives null."""

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            chunks = split_by_weight(
                id_lists.value_lengths().fill_null(0).to_numpy(), _TOKENS_PER_BATCH
            )
            return pa.concat_arrays(
                [self.decode_lists(id_lists[chunk]) for chunk in chunks]
            )

        return F.arrow_udf(decode_batch, "binary")(ids)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array inside a task. Pre-tokens found in the vocabulary are not split."""
        data, offsets = concat_texts(texts)
        pretoken_offsets = find_pretoken_offsets(data, offsets)
        pretokens = split_buffer(data, pretoken_offsets).dictionary_encode()
        vocab_ids = pc.index_in(pretokens.dictionary, value_set=self._tokens)
        singletons = pa.ListArray.from_arrays(np.arange(len(vocab_ids) + 1), vocab_ids)
        distinct = pc.if_else(
            vocab_ids.is_valid(), singletons, self._reduce(pretokens.dictionary)
        )
        encoded = distinct.take(pretokens.indices)
        text_offsets = encoded.offsets.take(np.searchsorted(pretoken_offsets, offsets))
        return pa.ListArray.from_arrays(text_offsets, encoded.values)

    def decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode an Arrow array of token id lists inside a task."""
        unk_id = len(self._tokens) - 1
        ids = np.clip(id_lists.flatten().fill_null(unk_id).to_numpy(), -1, unk_id) % (
            unk_id + 1
        )
        nodes = self._tokens.take(ids)
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        while counts.max(initial=0) > 1:
            parent_counts = (counts + 1) // 2
            child_counts = np.full(parent_counts.sum(), 2, np.int8)
            child_counts[np.cumsum(parent_counts)[counts % 2 == 1] - 1] = 1
            nodes = _concat_nodes(nodes, child_counts)
            counts = parent_counts
        return _concat_nodes(nodes, counts)

    def _reduce(self, strings: pa.Array) -> pa.ListArray:
        """Encode each string recursively from its halves, looking up single bytes directly."""
        data, offsets = concat_texts(strings)
        mids = np.diff(offsets) // 2
        if not mids.any():
            return pa.ListArray.from_arrays(
                offsets, self._byte_ranks[np.frombuffer(data, np.uint8)]
            )
        split_offsets = np.repeat(offsets, 2)[:-1]
        split_offsets[1::2] += np.where(
            mids > _ALIGNMENT, mids - mids % _ALIGNMENT, mids
        )
        halves = split_buffer(data, split_offsets).dictionary_encode()
        token_at = self._join(
            data, self._reduce(halves.dictionary).take(halves.indices)
        )
        starts = np.flatnonzero(token_at != _NO_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets), token_at[starts]
        )

    def _join(self, data: bytes, halves: pa.ListArray) -> np.ndarray:
        """Join the encoded `halves` pairwise and return the token id starting at each byte."""
        tokens = halves.values.to_numpy()
        bounds = halves.offsets.to_numpy()
        offsets = sizes_to_offsets(self._widths[tokens])
        token_at = np.full(len(data), _NO_TOKEN, np.int32)
        token_at[offsets[:-1]] = tokens
        start = bounds[:-1:2]
        mid = bounds[1::2]
        end = bounds[2::2]
        pending = np.stack([start, mid - 1, mid, mid + 1, end])[
            :, (start < mid) & (mid < end)
        ]
        while pending.size:
            start, low, mid, high, end = pending
            with_gaps = split_buffer(
                data, np.stack([offsets[low], offsets[high]], axis=1).ravel()
            )
            merged = self._encode_windows(with_gaps.take(2 * np.arange(len(mid))))
            ids = merged.values.to_numpy()
            id_offsets = merged.offsets.to_numpy()
            left_stable = self._stay_apart(
                low > start, tokens[low - 1], ids[id_offsets[:-1]]
            )
            next_tokens = tokens.take(high, mode="clip")
            right_stable = self._stay_apart(
                high < end, ids[id_offsets[1:] - 1], next_tokens
            )
            stable = left_stable & right_stable

            positions = concat_ranges(
                offsets[low[stable]], (offsets[high] - offsets[low])[stable]
            )
            new_ids = ids[np.repeat(stable, np.diff(id_offsets))]
            token_at[positions] = _NO_TOKEN
            token_at[positions[sizes_to_offsets(self._widths[new_ids])[:-1]]] = new_ids

            low[:] = np.where(left_stable, low, np.maximum(2 * low - mid, start))
            high[:] = np.where(right_stable, high, np.minimum(2 * high - mid, end))
            pending = pending[:, ~stable]
        return token_at

    def _stay_apart(
        self, adjacent: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the token pairs that are not `adjacent` or re-encode to themselves."""
        pairs = pa.array(
            left[adjacent].astype(np.int64) << 32 | right[adjacent]
        ).dictionary_encode()
        left_ids, right_ids = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
        pair_bytes = pc.binary_join_element_wise(
            self._tokens.take(left_ids), self._tokens.take(right_ids), b""
        )
        unchanged = (
            pc.list_element(self._encode_windows(pair_bytes), 0).to_numpy() == left_ids
        )
        stable = ~adjacent
        stable[adjacent] = unchanged[pairs.indices.to_numpy()]
        return stable

    def _encode_windows(self, strings: pa.Array) -> pa.ListArray:
        """Encode each string with standard BPE, using a bounded per-task cache for short ones."""
        windows = strings.dictionary_encode()
        if len(self._windows) > _MAX_CACHED_WINDOWS:
            self._windows.clear()
        encoded = []
        for window in windows.dictionary.to_numpy(zero_copy_only=False):
            encoded.append(self._windows.get(window) or self._merge(window))
            if len(window) <= _MAX_CACHED_LENGTH:
                self._windows[window] = encoded[-1]
        return pa.array(encoded, pa.list_(pa.int32())).take(windows.indices)

    def _merge(self, data: bytes) -> list[int]:
        """Run standard BPE: repeatedly merge the lowest-rank pair, taking the leftmost on ties."""
        end_of = list(range(1, len(data) + 1))
        start_of = list(range(-1, len(data)))
        merge_heap = []

        def push_candidate(start: int, mid: int) -> None:
            if start >= 0 and mid < len(data):
                if (rank := self._ranks.get(data[start : end_of[mid]])) is not None:
                    heapq.heappush(merge_heap, (rank, start, mid, end_of[mid]))

        for mid in range(1, len(data)):
            push_candidate(mid - 1, mid)
        while merge_heap:
            _, start, mid, end = heapq.heappop(merge_heap)
            if end_of[start] == mid and end_of[mid] == end:
                end_of[start], end_of[mid], start_of[end] = end, 0, start
                push_candidate(start_of[start], start)
                push_candidate(start, end)
        return [self._ranks[data[start:end]] for start, end in enumerate(end_of) if end]


def _concat_nodes(nodes: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate consecutive `nodes` into one string per group, with group sizes in `counts`."""
    return pc.binary_join(
        pa.ListArray.from_arrays(sizes_to_offsets(counts), nodes), b""
    )
