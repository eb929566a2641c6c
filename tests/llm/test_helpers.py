"""Test word splitting, hashing, fitting and running sums against plain Python references."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.rows import create_df
from tickloom.llm.arrays import HashIndex, mix64, split_by_weight
from tickloom.llm.batches import map_groups
from tickloom.llm.fitting import minimise
from tickloom.llm.frames import with_running_sums
from tickloom.llm.words import Words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \n\t\0é", max_size=40)))
def test_words_match_bytes_split_without_hash_collisions(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [(text or "").encode().split() for text in texts]
    actual = words.strings().to_pylist()
    assert (words.counts.tolist(), actual) == (
        list(map(len, expected)),
        sum(expected, []),
    )
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_hash_index_finds_all_matching_pairs(index_keys, probe_keys):
    index = HashIndex(mix64(np.array(index_keys, np.uint64)))
    actual = zip(*index.find(mix64(np.array(probe_keys, np.uint64))))
    expected = [
        (i, j)
        for i, probe in enumerate(probe_keys)
        for j, key in enumerate(index_keys)
        if probe == key
    ]
    assert list(actual) == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 30)))
def test_split_by_weight_covers_input_and_splits_at_limit(weights):
    chunks = [
        weights[chunk_slice]
        for chunk_slice in split_by_weight(np.array(weights, int), 20)
    ]
    assert sum(chunks, []) == weights
    assert all(chunk and sum(chunk[:-1]) < 20 for chunk in chunks)


def test_minimise_solves_least_squares():
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(50, 8)) * np.arange(1, 9)
    targets = rng.normal(size=50)

    def objective(weights):
        residuals = inputs @ weights - targets
        return residuals @ residuals, 2 * residuals @ inputs

    expected = np.linalg.lstsq(inputs, targets)[0]
    assert np.allclose(minimise(objective, 8, tolerance=1e-12), expected, atol=1e-5)


def test_running_sums_accumulate_across_slices(spark):
    rows = [(key, i // 7, i, i * i) for key in "ab" for i in range(-9, 30, 2)]
    df = create_df(spark, rows, "key string, part int, no int, x bigint")
    sums_df = with_running_sums(df, "key", "part", ["no"], total=F.col("x"))
    totals = list(accumulate(row[3] for row in rows[:20])) * 2
    assert_rows_equal(sums_df, [(*row, total) for row, total in zip(rows, totals)])


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_by_key(batch):
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        return pa.record_batch({"key": keys, "rows": counts})

    df = spark.range(90_000).selectExpr("id % 6 AS key", "repeat('x', 50) AS text")
    counts_df = map_groups(df, ["key"], "text", count_by_key, "key long, rows long")
    assert_rows_equal(counts_df, [(key, 15_000) for key in range(6)])
