"""Sharding by best-fit-decreasing bin packing of indivisible groups.

Best fit is sequential, but groups of the same size are interchangeable. Spark therefore aggregates
the groups into a size histogram, the packing runs on that histogram, and Spark ranks the groups of
each size to assign their shards. No group, size class or shard has to fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import sizes_to_offsets
from tickloom.llm.balanced_tree import BalancedTree
from tickloom.llm.frames import with_running_sums
from tickloom.storage import materialize

# Group sizes are rounded up to this many significant bits. That wastes less than 1/8,000 of a
# shard, and bounds the histogram at 420,000 entries for any input.
_SIZE_DIGITS = 14

# (size, group count) pairs in descending order of size.
Histogram = Sequence[tuple[int, int]]


@dataclass(frozen=True)
class Packing:
    """Shard assignments in descending size order: the next `counts[i]` groups go to `shards[i]`."""

    shards: list[int]
    counts: list[int]

    @property
    def shard_count(self) -> int:
        return max(self.shards, default=-1) + 1


def assign_shards(
    rows: DataFrame,
    size: Column,
    group: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add a `shard` and a consecutive `slot` within it, both 0-based, without splitting a `group`.

    Pass either `capacity`, to pack into few shards of that size, or `shards`, to search for the
    smallest capacity that fits that shard count and thus get near-equal sizes. A group that exceeds
    the capacity gets its own shard. With few groups, the last shards may be empty.

    A row hash orders slots and breaks ties, which shuffles each shard deterministically. A null or
    negative size counts as 0, null groups form one group, and duplicate rows each get a slot. Empty
    input gives empty output. Existing `shard` and `slot` columns are overwritten. All columns are
    materialized and shuffled, so pass ids rather than texts.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError("give either a capacity or a number of shards, of at least 1")
    items = rows.select(
        F.struct("*").alias("row"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.struct(group.alias("value")).alias("group"),
    )
    items = materialize(items, "shard-items")
    groups = items.groupBy("group").agg(_round_up_size(F.sum("size")).alias("size"))
    groups = materialize(groups, "shard-groups")
    histogram = sorted(
        map(tuple, groups.groupBy("size").count().collect()), reverse=True
    )
    packing = (
        pack_best_fit_decreasing(histogram, capacity)
        if capacity
        else pack_into_shards(histogram, shards)
    )
    shard = _build_shard_mapper(histogram, packing)("size", "rank").alias("shard")
    assignments = materialize(
        _with_hash_rank(groups, "size", "group").select("group", shard), "shard-homes"
    )
    sharded_df = materialize(
        items.join(assignments, "group").select("row", "shard"), "shard-rows"
    )
    sharded_df = sharded_df.withColumn("content", F.to_json("row"))
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("rank"))
    )
    return (
        _with_hash_rank(sharded_df, "shard", "content")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(rows: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with rows sorted by `slot`."""
    sorted_df = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def pack_best_fit_decreasing(histogram: Histogram, capacity: int) -> Packing:
    """Assign each group to the shard with the least free space that fits it, or to a new shard.

    That shard remains the best fit while this size still fits, so equal-sized groups are batched.
    """
    shards_by_free_space = BalancedTree()
    n_shards = 0
    packing = Packing([], [])
    for size, n_remaining in histogram:
        while n_remaining:
            free_space, shard = shards_by_free_space.take_at_least((size, 0)) or (
                max(capacity, size),
                n_shards,
            )
            n_shards = max(n_shards, shard + 1)
            n_assigned = min(n_remaining, free_space // size) if size else n_remaining
            shards_by_free_space.add((free_space - n_assigned * size, shard))
            packing.shards.append(shard)
            packing.counts.append(n_assigned)
            n_remaining -= n_assigned
    return packing


def pack_into_shards(histogram: Histogram, shards: int) -> Packing:
    """Pack into at most `shards` shards, using exponential search from the balanced capacity."""
    lower_bound = _compute_balanced_capacity(histogram, shards) - 1
    step = precision = max(lower_bound >> _SIZE_DIGITS, 1)
    while (
        best := pack_best_fit_decreasing(histogram, lower_bound + step)
    ).shard_count > shards:
        lower_bound, step = lower_bound + step, step * 2
    while step > precision:
        step //= 2
        if (
            packing := pack_best_fit_decreasing(histogram, lower_bound + step)
        ).shard_count > shards:
            lower_bound += step
        else:
            best = packing
    return best


def _compute_balanced_capacity(histogram: Histogram, shards: int) -> int:
    """Return the average shard size, rounded up, after giving each larger group its own shard."""
    total = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * shards <= total:
            break
        total = total - size * count
        shards = shards - count
    return max(-(-total // shards), 1)


def _round_up_size(size: Column) -> Column:
    excess_bits = F.greatest(F.length(F.bin(size)) - _SIZE_DIGITS, F.lit(0))
    return size + F.pmod(-size, F.pow(2, excess_bits).cast("long"))


def _with_hash_rank(rows: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Add a 0-based `rank` within each `key_col` value, ordered by a hash of `id_col`.

    Slices are ranges of that hash, so the number of slices does not affect the ranks.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced_df = rows.withColumn("lot", F.xxhash64(id_col))
    sliced_df = sliced_df.withColumn(
        "slice_no", F.shiftright("lot", 64 - n_partitions.bit_length())
    )
    ranked_df = with_running_sums(
        sliced_df, key_col, "slice_no", ["lot", id_col], rank=F.lit(1)
    )
    return ranked_df.withColumn("rank", F.col("rank") - 1)


def _build_shard_mapper(histogram: Histogram, packing: Packing):
    """Build a UDF that maps a group's size and its rank within that size to its shard."""
    sizes, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    size_offsets = sizes_to_offsets(counts)
    run_ends = sizes_to_offsets(packing.counts)[1:]
    shards = np.array(packing.shards, np.int32)

    def lookup_shard(size: pa.Array, rank: pa.Array) -> pa.Array:
        global_rank = (
            size_offsets[np.searchsorted(-sizes, -size.to_numpy())] + rank.to_numpy()
        )
        return pa.array(shards[np.searchsorted(run_ends, global_rank, "right")])

    return F.arrow_udf(lookup_shard, "int")
