"""Test HyperMinHash estimates, and check connected components against an all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_text,
    with_clashing_columns,
)
from tests.rows import create_df
from tickloom.llm.hyperminhash import HyperMinHash
from tickloom.llm.near_duplicates import NearDuplicateDetector


def brute_force(texts):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    labels = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if left and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def replace_random_words(rng: Random, words: list[str], count: int) -> list[str]:
    positions = rng.sample(range(len(words)), count)
    return [
        f"n{rng.random()}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def sketch_pairs(num_pairs: int, size: int, overlap: int) -> tuple[np.ndarray, ...]:
    hashes = np.random.default_rng(size).integers(
        2**64, size=(num_pairs, 2 * size), dtype=np.uint64
    )
    sides = (
        np.sort(hashes[:, start : start + size]).ravel()
        for start in (0, size - overlap)
    )
    registers = [
        HyperMinHash().registers(side, np.arange(num_pairs + 1) * size)
        for side in sides
    ]
    return *registers, np.full(num_pairs, size), np.full(num_pairs, size)


def test_register_encodes_leading_zeros_and_mantissa():
    bucket = 5
    low_bits = int("0001" + "1100000001".ljust(52, "1"), 2)
    hashes = np.array([bucket << 56 | low_bits, bucket << 56 | 1 << 55], np.uint64)
    (registers,) = HyperMinHash().registers(hashes, np.array([0, 2]))
    assert np.flatnonzero(registers).tolist() == [bucket]
    assert divmod(registers[bucket], 1024) == (3 + 1, 0b1100000001)


@pytest.mark.parametrize("size", [7, 70, 2100])
def test_estimates_are_unbiased_and_pairs_at_the_threshold_share_a_band(size):
    sketch = HyperMinHash()
    pairs = sketch_pairs(1000, size, size * 6 // 7)
    assert sketch.similarity(*pairs)[0].mean() == pytest.approx(0.75, abs=0.01)
    assert (sketch.band_keys(pairs[0]) == sketch.band_keys(pairs[1])).any(axis=1).all()


def test_register_collisions_match_expected_rate():
    left, right, *sizes = sketch_pairs(8000, 600, 0)
    expected = HyperMinHash().expected_collisions(*sizes).sum()
    assert np.count_nonzero((left == right) & (left > 0)) == pytest.approx(
        expected, rel=0.25
    )


def test_rejects_too_few_bands_for_threshold():
    with pytest.raises(ValueError, match="bands"):
        NearDuplicateDetector(percent=50)
    NearDuplicateDetector(percent=50, sketch=HyperMinHash(band_rows=2))


@pytest.mark.parametrize("block_rows", [256, 7])
def test_components_match_brute_force(spark, block_rows):
    rng = Random(1)
    base = random_words(rng, 200)
    passage = random_words(rng, 60)
    chain = [random_words(rng, 150)]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 3))
    word_lists = chain + [
        replace_random_words(rng, base, rng.randrange(8)) for _ in range(150)
    ]
    word_lists += [passage + random_words(rng, rng.randrange(4, 60)) for _ in range(80)]
    for num_shingles in (4, 8, 40, 400):
        at_threshold = random_words(rng, num_shingles + 4)
        below_threshold = random_words(rng, num_shingles + 5)
        word_lists += [
            at_threshold,
            at_threshold[num_shingles // 4 :],
            below_threshold,
            below_threshold[num_shingles // 4 + 1 :],
        ]
    long_doc = random_words(rng, 30_000)
    word_lists += [
        long_doc,
        replace_random_words(rng, long_doc, 500),
        long_doc[:15_000] + random_words(rng, 15_000),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS * 2,
        "Two  Words",
        "two\nwords",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    docs = with_clashing_columns(documents(spark, texts))
    assert_rows_equal(
        NearDuplicateDetector(block_rows=block_rows).components(docs),
        brute_force(texts),
    )


def test_drop_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(Random(2), 80)
    expected = [(-3, text), (None, text), (7, None), (8, None)]
    docs = with_clashing_columns(
        create_df(spark, [*expected, (-3, text), (1, f"{text} more")], DOCUMENTS)
    )
    deduplicated_df = NearDuplicateDetector().drop(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)
