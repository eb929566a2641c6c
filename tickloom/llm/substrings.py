"""Exact substring deduplication by super-k-mer partitioning.

A window is `k` consecutive words, and its minimiser is the smallest hash of its word n-grams. Equal
windows have equal minimisers, and adjacent windows usually share one. Each run of such windows, a
super-k-mer, is shuffled as one packed string to its minimiser's bucket, where the windows are
sorted by their actual words. Hashes are thus only used for bucketing, never to test equality.

Minimisers are counted first. A super-k-mer that would be alone in its bucket can skip the shuffle,
and frequent minimisers are salted to limit skew: each salted bucket is deduplicated locally, then
the first occurrences are rebucketed by a hash of the whole window and deduplicated again.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    ngram_hashes,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from tickloom.llm.batches import map_chunks, map_groups
from tickloom.llm.frames import select_id_and_text
from tickloom.llm.words import Words
from tickloom.storage import materialize

# A segment is `windows` consecutive windows of document `id` from word `first`, keyed by `bucket`.
# Segments with null `packed` text are known duplicates and pass through unchanged.
_SEGMENT_SCHEMA = (
    "bucket long, id long, first int, windows int, salted boolean, packed binary"
)


def deduplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    minimiser_length: int = 5,
    salt_threshold: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate passages and return `id_col`, `n_words`, `n_removed` and `kept_text`.

    Text is split on ASCII whitespace, and `kept_text` is each row's remaining words joined by
    spaces. A word is removed if it lies in a `window` of words that also starts earlier in the
    input: under a smaller id, or earlier in the same document. `minimiser_length` is in words, and
    buckets with more than `salt_threshold` super-k-mers are salted; neither affects the result.

    Null texts are treated as empty, and nothing is removed from texts shorter than a window. Rows
    with a null id are excluded from matching and keep all their words. Rows that share an id count
    as one document, not as duplicates of each other, and have the same positions removed. Empty
    input gives empty output, and other columns are ignored.
    """
    if min(window, minimiser_length, salt_threshold) < 1:
        raise ValueError("window, phrase and bucket_rows must be at least 1")
    steps = _Windows(window, min(minimiser_length, window))
    texts = select_id_and_text(docs, id_col, text_col)
    run_buckets = _assign_run_buckets(
        texts.filter("id IS NOT NULL"), steps, salt_threshold
    )
    segments = map_chunks(
        texts.join(run_buckets, "id", "left"), steps.pack, _SEGMENT_SCHEMA
    )
    first_pass = map_groups(
        segments, ["bucket"], "packed", steps.settle, _SEGMENT_SCHEMA
    )
    second_pass = map_groups(
        first_pass, ["bucket"], "packed", steps.settle, _SEGMENT_SCHEMA
    )
    runs = F.collect_list(F.struct("first", "windows")).alias("runs")
    duplicates = second_pass.groupBy("id").agg(runs)
    schema = "id long, n_words long, n_removed long, kept_text string"
    deduplicated_df = map_chunks(
        texts.join(duplicates, "id", "left"), steps.cut, schema
    )
    return deduplicated_df.withColumnRenamed("id", id_col)


def _assign_run_buckets(
    texts: DataFrame, steps: "_Windows", salt_threshold: int
) -> DataFrame:
    """Return the candidate duplicate `runs` of each document `id`, each with its bucket.

    A bucket gets at most about max(`salt_threshold`, sqrt(n)) of a minimiser's n super-k-mers.
    """
    schema = "minimiser long, id long, first int, windows int, periodic boolean"
    runs = materialize(map_chunks(texts, steps.super_kmers, schema), "super-k-mers")
    shared_minimisers = (
        runs.groupBy("minimiser")
        .agg(F.sum(1 + F.col("periodic").cast("int")).alias("uses"))
        .filter("uses > 1")
        .selectExpr(
            "minimiser", f"ceil(least(uses / {salt_threshold}, sqrt(uses))) AS salts"
        )
    )
    bucket = F.xxhash64("minimiser", F.pmod(F.xxhash64("id", "first"), "salts")).alias(
        "bucket"
    )
    assignment = F.struct(
        "first", "windows", bucket, (F.col("salts") > 1).alias("salted")
    )
    candidates = runs.join(
        materialize(shared_minimisers, "shared-minimisers"), "minimiser"
    )
    return materialize(
        candidates.groupBy("id").agg(F.collect_list(assignment).alias("runs")), "routes"
    )


@dataclass(frozen=True)
class _Windows:
    """Executor-side steps for windows of `size` words and minimisers of `phrase` words."""

    size: int
    phrase: int

    def super_kmers(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Find the runs of consecutive windows that share a minimiser.

        A run is `periodic` if its minimiser occurs in it more than once; only then can it contain
        duplicate windows itself. Long runs are split to bound the word count of a packed string.
        """
        words = Words(batch["text"])
        ngrams_per_window = self.size - self.phrase + 1
        counts = np.maximum(words.counts - self.size + 1, 0)
        window_starts = concat_ranges(words.offsets[:-1], counts)
        text_idx = segment_ids(counts)
        hashes = ngram_hashes(words.hashes(), self.phrase)
        minimisers = _sliding_minimum(hashes, ngrams_per_window)[window_starts]
        split_idx = concat_ranges(0, np.diff(run_offsets(text_idx, minimisers))) // (
            4 * self.size
        )
        runs = run_offsets(text_idx, minimisers, split_idx)
        run_starts, n_windows = runs[:-1], np.diff(runs)
        n_ngrams = n_windows + ngrams_per_window - 1
        is_minimiser = hashes[
            concat_ranges(window_starts[run_starts], n_ngrams)
        ] == np.repeat(minimisers[run_starts], n_ngrams)
        return pa.record_batch(
            {
                "minimiser": minimisers[run_starts].view(np.int64),
                "id": batch["id"].take(text_idx[run_starts]),
                "first": (
                    window_starts[run_starts] - words.offsets[text_idx[run_starts]]
                ).astype(np.int32),
                "windows": n_windows.astype(np.int32),
                "periodic": np.diff(
                    np.searchsorted(
                        np.flatnonzero(is_minimiser), sizes_to_offsets(n_ngrams)
                    )
                )
                > 1,
            }
        )

    def pack(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Build a segment with the text of each run that was assigned a bucket."""
        batch = batch.filter(batch["runs"].is_valid())
        words = Words(batch["text"])
        runs = batch["runs"].flatten()
        text_idx, starts, ends = self._covered(words, batch["runs"])
        complete_idx = np.flatnonzero(
            ends - starts == runs.field("windows").to_numpy() + self.size - 1
        )
        spans = zip(
            words.starts[starts[complete_idx]].tolist(),
            words.ends[ends[complete_idx] - 1].tolist(),
        )
        positions, n_windows, buckets, salted = runs.take(complete_idx).flatten()
        packed = [words.raw[start:end] for start, end in spans]
        return _build_segment_batch(
            buckets,
            batch["id"].take(text_idx[complete_idx]),
            positions,
            n_windows,
            salted,
            packed,
        )

    def settle(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Find duplicate windows in complete buckets, and rebucket salted first occurrences."""
        known_duplicates = batch.filter(batch["packed"].is_null())
        batch = batch.drop_null().sort_by([("id", "ascending"), ("first", "ascending")])
        if not len(batch):
            return known_duplicates
        words = Words(batch["packed"])
        counts = batch["windows"].to_numpy()
        window_starts = concat_ranges(words.offsets[:-1], counts)
        segment_idx = segment_ids(counts)
        ids = batch["id"].to_numpy()[segment_idx]
        positions = concat_ranges(batch["first"].to_numpy(), counts)
        codes = words.strings().dictionary_encode().indices.to_numpy()
        windows = (
            sliding_window_view(codes, self.size)[window_starts]
            .view(f"V{4 * self.size}")
            .ravel()
        )
        _, first_idx, inverse = np.unique(
            windows, return_index=True, return_inverse=True
        )
        is_duplicate = (ids != ids[first_idx[inverse]]) | (
            positions != positions[first_idx[inverse]]
        )
        salted = batch["salted"].to_numpy(zero_copy_only=False)
        pending_idx = first_idx[salted[segment_idx[first_idx]]]
        rebucketed = self._single_windows(
            words, window_starts[pending_idx], ids[pending_idx], positions[pending_idx]
        )
        return pa.concat_batches(
            [
                known_duplicates,
                _build_duplicate_segments(ids[is_duplicate], positions[is_duplicate]),
                rebucketed,
            ]
        )

    def cut(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Remove the words covered by duplicate runs from each text."""
        words = Words(batch["text"])
        _, starts, ends = self._covered(words, batch["runs"])
        start_counts, end_counts = (
            np.bincount(idx, minlength=len(words) + 1) for idx in (starts, ends)
        )
        kept_idx = np.flatnonzero(np.cumsum(start_counts - end_counts)[:-1] == 0)
        offsets = np.searchsorted(kept_idx, words.offsets)
        kept_text = pc.binary_join(
            pa.ListArray.from_arrays(offsets, words.strings().take(kept_idx)), b" "
        )
        return pa.record_batch(
            {
                "id": batch["id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(offsets),
                "kept_text": kept_text.view(pa.string()),
            }
        )

    def _covered(self, words: Words, runs: pa.ListArray) -> tuple[np.ndarray, ...]:
        """Return each run's text index and its start and end in `words`, clipped to that text."""
        text_idx = segment_ids(runs.value_lengths().fill_null(0).to_numpy())
        starts = words.offsets[text_idx] + runs.flatten().field("first").to_numpy()
        ends = starts + runs.flatten().field("windows").to_numpy() + self.size - 1
        return text_idx, *np.minimum([starts, ends], words.offsets[text_idx + 1])

    def _single_windows(
        self, words: Words, window_starts, ids, positions
    ) -> pa.RecordBatch:
        """Build one segment per window, bucketed by the hash of the whole window."""
        hashes = (
            ngram_hashes(words.hashes(), self.size)[window_starts]
            if len(window_starts)
            else window_starts
        )
        spans = zip(
            words.starts[window_starts].tolist(),
            words.ends[window_starts + self.size - 1].tolist(),
        )
        packed = [words.raw[start:end] for start, end in spans]
        return _build_segment_batch(
            hashes.view(np.int64),
            ids,
            positions,
            np.ones_like(positions),
            packed=packed,
        )


def _build_duplicate_segments(ids: np.ndarray, positions: np.ndarray) -> pa.RecordBatch:
    """Build segments without text for duplicate windows, merging consecutive windows."""
    runs = run_offsets(ids, positions - np.arange(len(positions)))
    ids = ids[runs[:-1]]
    positions = positions[runs[:-1]]
    return _build_segment_batch(
        mix64(ids.view(np.uint64)).view(np.int64) + positions,
        ids,
        positions,
        np.diff(runs),
    )


def _build_segment_batch(
    buckets, ids, positions, n_windows, salted=None, packed=None
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": buckets,
            "id": ids,
            "first": pa.array(positions, pa.int32()),
            "windows": pa.array(n_windows, pa.int32()),
            "salted": np.zeros(len(ids), bool) if salted is None else salted,
            "packed": pa.array(
                [None] * len(ids) if packed is None else packed, pa.binary()
            ),
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every `width` consecutive values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
