"""Tests for substring deduplication against a brute-force sliding-window reference."""

from random import Random

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.rows import create_df
from tickloom.llm.substrings import deduplicate_substrings


def brute_force(texts, window: int):
    seen = set()
    for doc_id, text in enumerate(texts):
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        kept_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), b" ".join(kept_words).decode()


@pytest.mark.parametrize(
    ("window", "phrase", "bucket_rows"),
    [(20, 5, 256), (20, 5, 1), (7, 2, 3), (1, 5, 9)],
)
def test_deduplication_matches_brute_force_regardless_of_bucketing(
    spark, window, phrase, bucket_rows
):
    rng = Random(window)
    passages = [
        random_text(rng, count) for count in (window - 1, window, window + 1, 70)
    ]
    texts = [
        " ".join(
            [
                random_text(rng, rng.randrange(30)),
                rng.choice(passages),
                random_text(rng, i % 3),
            ]
        )
        for i in range(150)
    ]
    texts += [
        " ".join(rng.choices("ab", k=1500)),
        "a " * 500,
        "x y z " * 8,
        "v " * (window + 1),
    ]
    texts += [
        passages[-1].replace(" ", "\t\n"),
        passages[-1].upper(),
        *EDGE_CASE_TEXTS,
        *texts[:1] * 60,
    ]
    rng.shuffle(texts)
    docs_df = with_clashing_columns(documents(spark, texts))
    assert_rows_equal(
        deduplicate_substrings(docs_df, window, phrase, bucket_rows),
        brute_force(texts, window),
    )


def test_removes_duplicate_at_end_of_very_long_text(spark):
    passage = random_text(Random(1), 25)
    texts = [passage, f"{random_text(Random(2), 200_000)} {passage}"]
    assert_rows_equal(
        deduplicate_substrings(documents(spark, texts)), brute_force(texts, 20)
    )


def test_handles_null_negative_and_duplicate_ids(spark):
    rows = [(None, "a b"), (-1, "a b"), (-1, "a b"), (5, "c a b"), (5, "d"), (5, "e f")]
    assert_rows_equal(
        deduplicate_substrings(create_df(spark, rows, DOCUMENTS), window=2).select(
            "doc_id", "kept_text"
        ),
        [(None, "a b"), (-1, "a b"), (-1, "a b"), (5, "c"), (5, "d"), (5, "e")],
    )
