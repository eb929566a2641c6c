"""Tests for the balanced tree, bin packing and distributed sharding against sequential references."""

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from math import log2
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns, write_corpus
from tests.rows import create_df
from tickloom.llm.balanced_tree import BalancedTree
from tickloom.llm.queries import document_shards
from tickloom.llm.sharding import (
    assign_shards,
    pack_best_fit_decreasing,
    pack_into_shards,
    write_shards,
)

ITEM_SCHEMA = "no int, bytes bigint, family string"


def pack_sequentially(sizes, capacity) -> tuple[list[int], list[int]]:
    """Return each item's best-fit shard, in descending size order, and the load of each shard."""
    shards, loads = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            shard for shard, load in enumerate(loads) if load + size <= capacity
        ]
        shards.append(max(candidates, key=loads.__getitem__, default=len(loads)))
        loads += [0] * (shards[-1] == len(loads))
        loads[shards[-1]] += size
    return shards, loads


def histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def shard_loads(rows) -> list[int]:
    """Assert that `(size, shard, slot)` rows have contiguous slots and return each shard's total size."""
    shards = defaultdict(list)
    for size, shard, slot in rows:
        shards[shard].append((slot, size or 0))
    assert all(
        sorted(dict(entries)) == list(range(len(entries)))
        for entries in shards.values()
    )
    return [sum(size for _, size in shards[shard]) for shard in range(len(shards))]


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 40)), max_size=300))
def test_tree_behaves_like_sorted_list(operations):
    tree, keys = BalancedTree(), []
    for is_insert, key in operations:
        if is_insert:
            tree.add(key)
            insort(keys, key)
        else:
            index = bisect_left(keys, key)
            assert tree.take_at_least(key) == (
                keys.pop(index) if index < len(keys) else None
            )


def test_tree_height_stays_logarithmic():
    tree = BalancedTree()
    for key in [*range(2000), *Random(1).sample(range(2000, 4000), 2000)]:
        tree.add(key)
    for _ in range(3000):
        tree.take_at_least(500)
    assert tree.height <= 1.45 * log2(1000)


@given(st.lists(st.integers(1, 30)), st.integers(1, 60))
def test_histogram_packing_matches_best_fit_decreasing(sizes, capacity):
    packing = pack_best_fit_decreasing(histogram(sizes), capacity)
    shards = [
        shard
        for shard, count in zip(packing.shards, packing.counts)
        for _ in range(count)
    ]
    assert shards == pack_sequentially(sizes, capacity)[0]


@given(st.lists(st.integers(0, 10**6)), st.integers(1, 9))
def test_shard_count_never_exceeds_limit(sizes, max_shards):
    packing = pack_into_shards(histogram(sizes), max_shards)
    assert packing.shard_count <= max_shards and sum(packing.counts) == len(sizes)


def test_edge_case_rows_are_packed_by_group_and_written_in_order(spark, tmp_path):
    rng = Random(2)
    rows = [
        (i, rng.choice([5, 5, 9, 40, None]), f"f{rng.randrange(90)}")
        for i in range(200)
    ]
    rows += [(None, 7, None), (None, 7, None)] + [(0, 9, "huge")] * 100
    items_df = with_clashing_columns(create_df(spark, rows, ITEM_SCHEMA)).withColumn(
        "shard", F.lit("old")
    )
    sharded_df = assign_shards(items_df, F.col("bytes"), F.col("family"), capacity=300)
    assert sharded_df.columns == [*items_df.columns, "slot"]

    actual = collect_rows(sharded_df.select("family", "bytes", "shard", "slot"))
    group_sizes = Counter()
    for _, size, family in rows:
        group_sizes[family] += size or 0
    assert len(actual) == len(rows)
    assert len({(family, shard) for family, _, shard, _ in actual}) == len(group_sizes)
    assert (
        shard_loads(row[1:] for row in actual)
        == pack_sequentially(group_sizes.values(), 300)[1]
    )

    write_shards(sharded_df.select("no", "shard", "slot"), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards/shard=0").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(sum(row[2] == 0 for row in actual)))


def test_sample_data_fills_forty_balanced_shards_regardless_of_partition_count(
    spark, sample_dir
):
    rows = sorted(collect_rows(document_shards(spark, sample_dir)))
    loads = shard_loads((size, shard, slot) for _, size, _, _, shard, slot, _ in rows)
    assert len(loads) == 40 and max(loads) < 1.05 * min(loads)
    (other_session := spark.newSession()).conf.set("spark.sql.shuffle.partitions", 3)
    assert sorted(collect_rows(document_shards(other_session, sample_dir))) == rows


def test_sizes_and_checksums_of_edge_case_texts(spark, tmp_path):
    shards_df = document_shards(
        spark, write_corpus(tmp_path, documents=enumerate(EDGE_CASE_TEXTS))
    )
    payloads = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    expected = [
        (doc_id, len(payload) + 16, zlib.crc32(payload))
        for doc_id, payload in enumerate(payloads)
    ]
    assert (
        sorted(collect_rows(shards_df.select("doc_id", "size", "text_crc32")))
        == expected
    )


@pytest.mark.parametrize("options", [{}, {"shards": 0}, {"shards": 2, "capacity": 9}])
def test_requires_exactly_one_of_shards_or_capacity(spark, options):
    with pytest.raises(ValueError, match="either"):
        assign_shards(
            create_df(spark, [], ITEM_SCHEMA),
            F.col("bytes"),
            F.col("family"),
            **options,
        )
