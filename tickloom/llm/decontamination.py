"""Benchmark decontamination: find exact and fuzzy matches of test items in a corpus.

Words are lowercased and stripped of ASCII punctuation before comparison. An item has leaked into a
document if a span of the document is within a word-level edit distance threshold of the whole item.

An item-sized sliding window starts at every word of the corpus. Windows are embedded with CGK random
walks, sampled embedding positions generate candidate items (see `cgk`), and exact edit distance
verifies them. A count filter on the benchmark's word bigrams and trigrams skips the embedding for
windows that provably cannot match any item. The corpus is only scanned, never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import HashIndex, ngram_hashes, sizes_to_offsets, run_offsets
from tickloom.llm.batches import build_list_array, map_texts
from tickloom.llm.cgk import EditIndex, hashes_to_symbols
from tickloom.llm.frames import select_id_and_text
from tickloom.llm.words import Words
from tickloom.storage import materialize

# Items whose lengths are within this factor of each other share a window size.
_SIZE_STEP = 1.25
_NGRAM_LENGTHS = (3, 2)
_LEAK_FIELDS = ("item_words", "first_word", "n_words", "edits")
_LEAKS_SCHEMA = f"array<struct<item_id: long, {', '.join(f'{name}: long' for name in _LEAK_FIELDS)}>>"


@dataclass(frozen=True)
class Decontaminator:
    """Detects leaked items from `benchmark`, which must have `item_id` and `text` columns.

    An item of n words allows `floor(n * edit_percent / 100)` word insertions, deletions or
    substitutions. Exact copies are always found, and recall at the maximum edit distance is at least
    `target_recall`. The benchmark's size is computed first, and it is then indexed in blocks of
    about `block_bytes` of text. Each block requires one scan of the corpus.

    Null texts and texts without words never match, on either side. Duplicate items count once, and
    null ids are passed through. An empty benchmark produces no leaks.
    """

    benchmark: DataFrame
    edit_percent: int = 20
    target_recall: float = 0.99
    block_bytes: int = 2 << 20
    text_col: str = "text"

    def __post_init__(self):
        if not (0 <= self.edit_percent < 50 and 0 < self.target_recall < 1):
            raise ValueError(
                "edit_percent must be below 50, and target_recall between 0 and 1"
            )

    def leaks(self, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
        """Return `id_col`, `item_id`, `item_words` and the closest span per row and leaked item.

        The span starts at `first_word`, is `n_words` long and has edit distance `edits`. Ties are
        broken by earliest end, then by longest span. Other columns are ignored.
        """

        def explode_leaks(leaks_col: Column) -> DataFrame:
            exploded = docs.select(docs[id_col], F.inline_outer(leaks_col))
            return materialize(exploded.filter("edits IS NOT NULL"), "leaks")

        return reduce(DataFrame.union, map(explode_leaks, self._leak_columns()))

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop the rows of `docs` that contain a leaked item, preserving all columns."""
        for block, leaks_col in enumerate(self._leak_columns()):
            docs = materialize(docs, "decontaminated") if block else docs
            docs = docs.filter(F.size(leaks_col) == 0)
        return docs

    def _leak_columns(self) -> Iterator[Column]:
        """Yield one array column per benchmark block, holding the leaks found in each text."""
        items = select_id_and_text(self.benchmark, "item_id", "text").distinct()
        total_bytes = items.select(F.zeroifnull(F.sum(F.octet_length("text")))).first()[
            0
        ]
        num_blocks = total_bytes // self.block_bytes + 1
        for block in range(num_blocks):
            block_items = items.filter(
                F.pmod(F.xxhash64("id", "text"), num_blocks) == block
            ).toArrow()
            block_items = block_items.sort_by(
                [("id", "ascending"), ("text", "ascending")]
            )
            index = ItemIndex(block_items, self.edit_percent, self.target_recall)
            yield map_texts(self.text_col, index.leaks, _LEAKS_SCHEMA)


@dataclass(frozen=True)
class _SizeClass:
    """A group of items that share a window size, with their indices in `items`.

    A matching span has at most `reach` words. Since one edit changes at most q of an item's
    q-grams, the span also contains at least `needed[q]` of them.
    """

    items: np.ndarray
    index: EditIndex
    reach: int
    needed: dict[int, int]


class ItemIndex:
    """Search index used by each task, built from a table of benchmark items (`id`, `text`)."""

    def __init__(self, items: pa.Table, edit_percent: int, target_recall: float):
        words = Words.folded(items["text"].combine_chunks())
        self._ids = items["id"].combine_chunks()
        hashes = words.hashes()
        self._items = np.split(hashes, words.offsets[1:-1])
        self._lengths = words.counts
        self._edits = words.counts * edit_percent // 100
        self._grams = {q: HashIndex(ngram_hashes(hashes, q)) for q in _NGRAM_LENGTHS}
        non_empty = np.flatnonzero(words.counts)
        class_ids = np.log(words.counts[non_empty]) // np.log(_SIZE_STEP)
        self._classes = [
            self._size_class(non_empty[class_ids == class_id], target_recall)
            for class_id in np.unique(class_ids)
        ]

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks for each text, in item order."""
        words = Words.folded(texts)
        hashes, best_matches = words.hashes(), {}
        for item_idx, text_idx, start, end in self._stretches(
            words, self._candidates(hashes)
        ):
            match = find_closest_span(
                self._items[item_idx], hashes[start:end], self._edits[item_idx]
            )
            if (
                match
                and match[0] < best_matches.get((text_idx, item_idx), [np.inf])[-1]
            ):
                edits, match_start, match_end = match
                first_word = start + match_start - words.offsets[text_idx]
                best_matches[text_idx, item_idx] = (
                    self._lengths[item_idx],
                    first_word,
                    match_end - match_start,
                    edits,
                )
        rows = [(*pair, *leak) for pair, leak in sorted(best_matches.items())]
        text_indices, item_indices, *fields = (
            np.array(rows, np.int64).reshape(-1, 2 + len(_LEAK_FIELDS)).T
        )
        counts = np.bincount(text_indices, minlength=len(texts))
        return build_list_array(
            counts,
            item_id=self._ids.take(item_indices),
            **dict(zip(_LEAK_FIELDS, fields)),
        )

    def _size_class(self, item_indices: np.ndarray, target_recall: float) -> _SizeClass:
        lengths = self._lengths[item_indices]
        max_edits = self._edits[item_indices]
        index = EditIndex(
            [hashes_to_symbols(self._items[item_idx]) for item_idx in item_indices],
            max_edits,
            target_recall,
        )
        min_ngram_counts = {
            q: int((lengths - q + 1 - q * max_edits).min()) for q in _NGRAM_LENGTHS
        }
        return _SizeClass(
            item_indices, index, int((lengths + max_edits).max()), min_ngram_counts
        )

    def _candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return candidate matches as rows of (item index, start word position)."""
        max_span = max((size_class.reach for size_class in self._classes), default=0)
        hit_prefix_sums = {}
        for q, ngram_index in self._grams.items():
            hits = ngram_index.may_hold(ngram_hashes(hashes, q))
            hit_prefix_sums[q] = sizes_to_offsets(
                np.pad(hits, (0, max_span + q))
            ).astype(np.int32)
        symbols = hashes_to_symbols(hashes)
        candidates = [np.empty((0, 2), np.int64)]
        for size_class in self._classes:
            passes_filter = np.ones(len(hashes), bool)
            for q, prefix_sums in hit_prefix_sums.items():
                window_hits = (
                    prefix_sums[size_class.reach : size_class.reach + len(hashes)]
                    - prefix_sums[: len(hashes)]
                )
                passes_filter &= window_hits >= size_class.needed[q]
            pairs = size_class.index.candidates(symbols, np.flatnonzero(passes_filter))
            candidates.append(
                np.stack([size_class.items[pairs[:, 0]], pairs[:, 1]], axis=1)
            )
        return np.concatenate(candidates)

    def _stretches(
        self, words: Words, candidates: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (item, text, start, end) ranges to verify, covering spans that overlap a candidate."""
        item_indices, starts = candidates[np.lexsort(candidates.T[::-1])].T
        max_spans = self._lengths[item_indices] + self._edits[item_indices]
        cluster_ids = np.cumsum(np.diff(starts, prepend=0) > 2 * max_spans)
        run_bounds = run_offsets(item_indices, cluster_ids).tolist()
        for run_start, run_end in zip(run_bounds, run_bounds[1:]):
            start = max(starts[run_start] - max_spans[run_start], 0)
            end = min(starts[run_end - 1] + 2 * max_spans[run_start], len(words))
            first_text_idx = words.offsets.searchsorted(start, "right") - 1
            for text_idx in range(first_text_idx, words.offsets.searchsorted(end)):
                bounds = max(start, words.offsets[text_idx]), min(
                    end, words.offsets[text_idx + 1]
                )
                yield item_indices[run_start], text_idx, *bounds


def find_closest_span(
    item: np.ndarray, text: np.ndarray, max_edits: int
) -> tuple[int, int, int] | None:
    """Return (edit distance, start, end) for the span of `text` closest to `item`.

    Returns None if the distance exceeds `max_edits`. Uses Sellers' algorithm, computing one row at
    a time. Each cell packs its cost and start position into a single integer.
    """
    text_words = set(text.tolist())
    if sum(word not in text_words for word in item.tolist()) > max_edits:
        return None
    edit_cost = len(text) + 1
    row = np.arange(edit_cost)
    insertion_costs = row * edit_cost
    for word in item:
        next_row = row + edit_cost
        np.minimum(
            next_row[1:], row[:-1] + edit_cost * (text != word), out=next_row[1:]
        )
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int(np.argmin(row // edit_cost))
    edits, start = divmod(int(row[end]), edit_cost)
    return (edits, start, end) if edits <= max_edits else None
