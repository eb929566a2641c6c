"""Exact search for strongly correlated series, using tiled matrix multiplication.

Series are compared only on their overlapping positions, so means differ per pair and no index on
values can prune candidates. Instead, series with similar time ranges are grouped into blocks, and
each block pair (tile) with enough overlap is computed as a small dense matrix product. Tasks emit
only the pairs that meet the threshold.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.projection import alias_columns
from tickloom.storage import materialize

SERIES_PER_BLOCK = 1024

# Below this fraction of the sum of squares, the one-pass variance suffers catastrophic
# cancellation, so the pair is recomputed with the two-pass formula.
_CANCELLATION_LIMIT = 1e-4
_CELLS_PER_CHUNK = 1_000_000


def pack_series(
    df: DataFrame, name_col: str, position_col: str, value_col: str
) -> DataFrame:
    """Aggregate each series into one row, with arrays of its integer `positions` and its `values`."""
    entries = df.groupBy(name_col).agg(
        *alias_columns(entries=f"collect_list(struct({position_col}, {value_col}))")
    )
    return entries.select(
        *alias_columns(
            name=name_col,
            positions=f"entries.{position_col}",
            values=f"entries.{value_col}",
        )
    )


def unpack_series(
    packed: pd.DataFrame, positions: np.ndarray, fill_value: float = 0.0
) -> np.ndarray:
    """Convert packed series to a dense matrix, with series as rows and sorted `positions` as columns."""
    matrix = np.full((len(packed), len(positions)), fill_value)
    row_indices = np.repeat(np.arange(len(packed)), packed["values"].map(len))
    col_indices = np.searchsorted(
        positions, np.concatenate(packed["positions"].tolist())
    )
    matrix[row_indices, col_indices] = np.concatenate(packed["values"].tolist())
    return matrix


def find_correlated_pairs(
    series: DataFrame,
    threshold: float,
    min_overlap: int,
    block_size: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Find pairs of packed series with a Pearson correlation of at least `threshold`.

    Returns `name_a` < `name_b`, the number of `shared` positions and the `correlation`.
    """
    return _map_tiles(
        series,
        lambda tile: _correlate_tile(tile, threshold, min_overlap),
        "name_a string, name_b string, shared int, correlation double",
        min_overlap,
        block_size,
    )


def find_correlation_edges(
    series: DataFrame,
    threshold: float,
    min_overlap: int,
    block_size: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Find edges (`name_a`, `name_b`) with the same connected components as all correlated pairs.

    A tile emits at most one edge per series, even if all of its series are correlated.
    """
    return _map_tiles(
        series,
        lambda tile: _reduce_to_spanning_edges(
            _correlate_tile(tile, threshold, min_overlap)
        ),
        "name_a string, name_b string",
        min_overlap,
        block_size,
    )


def replicate_series_to_tiles(
    series: DataFrame, min_overlap: int, block_size: int
) -> DataFrame:
    """Replicate each eligible series once per `other` block that its `block` is compared with."""
    is_eligible = (
        f"size(values) >= {min_overlap} AND array_min(values) < array_max(values)"
    )
    blocked = (
        series.where(is_eligible)
        .withColumn("era", F.expr(f"array_min(positions) div {max(min_overlap, 1)}"))
        .hint("rebalance", "era")
        .sortWithinPartitions("era", F.array_max("positions"), "name")
        .withColumn("block", F.expr(f"monotonically_increasing_id() div {block_size}"))
    )
    blocked = materialize(blocked.drop("era"), "series-blocks")
    return blocked.join(_find_overlapping_blocks(blocked, min_overlap), "block")


def _find_overlapping_blocks(blocked: DataFrame, min_overlap: int) -> DataFrame:
    """Find (`block`, `other`) pairs sharing at least `min_overlap` positions, including self-pairs."""
    bitmaps = (
        blocked.select("block", F.explode("positions").alias("position"))
        .groupBy("block", *alias_columns(word_no="shiftright(position, 6)"))
        .agg(*alias_columns(bits="bit_or(shiftleft(1L, int(position & 63)))"))
    )
    return (
        bitmaps.join(bitmaps.toDF("other", "word_no", "other_bits"), "word_no")
        .groupBy("block", "other")
        .agg(*alias_columns(common="sum(bit_count(bits & other_bits))"))
        .where(f"common >= {min_overlap}")
        .drop("common")
    )


def _map_tiles(
    series: DataFrame,
    tile_func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    min_overlap: int,
    block_size: int,
) -> DataFrame:
    """Apply `tile_func` per tile. Tiles are small but CPU-heavy, so AQE must not coalesce them."""
    tile_keys = {
        "row": F.least("block", "other"),
        "column": F.greatest("block", "other"),
    }
    num_partitions = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiled = replicate_series_to_tiles(series, min_overlap, block_size).withColumns(
        tile_keys
    )
    return (
        tiled.repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInPandas(tile_func, schema)
    )


def _correlate_tile(
    tile: pd.DataFrame, threshold: float, min_overlap: int
) -> pd.DataFrame:
    matrix = unpack_series(
        tile, np.unique(np.concatenate(tile["positions"].tolist())), np.nan
    )
    left = np.flatnonzero(tile["block"] <= tile["other"])
    right = np.flatnonzero(tile["block"] >= tile["other"])
    overlap, correlation = _pairwise_correlation(
        matrix[left], matrix[right], min_overlap
    )
    is_correlated = correlation >= threshold
    i, j = np.nonzero(
        np.triu(is_correlated, 1)
        if tile["block"].equals(tile["other"])
        else is_correlated
    )

    names = tile["name"].to_numpy()
    left_names = names[left[i]]
    right_names = names[right[j]]
    return pd.DataFrame(
        {
            "name_a": np.minimum(left_names, right_names),
            "name_b": np.maximum(left_names, right_names),
            "shared": overlap[i, j].astype(np.int32),
            "correlation": np.minimum(correlation[i, j], 1.0),
        }
    )


def _pairwise_correlation(
    left: np.ndarray, right: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and correlation of each left-right row pair. NaN means missing."""
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    overlap = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        centred_sq_x = sum_sq_x - sum_x**2 / overlap
        centred_sq_y = sum_sq_y - sum_y**2 / overlap
        correlation = (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(
            centred_sq_x * centred_sq_y
        )

    is_comparable = (overlap >= min_overlap) & (sum_sq_x > 0) & (sum_sq_y > 0)
    is_imprecise = (centred_sq_x < _CANCELLATION_LIMIT * sum_sq_x) | (
        centred_sq_y < _CANCELLATION_LIMIT * sum_sq_y
    )
    to_recompute = np.argwhere(is_comparable & is_imprecise)
    for pairs in np.array_split(
        to_recompute, len(to_recompute) * left.shape[1] // _CELLS_PER_CHUNK + 1
    ):
        correlation[*pairs.T] = _centred_correlation(
            left[pairs[:, 0]], right[pairs[:, 1]]
        )
    return overlap, np.where(is_comparable, correlation, np.nan)


def _centred_correlation(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise correlations with the two-pass formula; NaN if either row is constant."""
    stacked = np.where(np.isnan(left + right), np.nan, [left, right])
    stacked -= np.nanmin(stacked, axis=2, keepdims=True)
    x, y = np.nan_to_num(stacked - np.nanmean(stacked, axis=2, keepdims=True))
    with np.errstate(invalid="ignore"):
        return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def _reduce_to_spanning_edges(pairs: pd.DataFrame) -> pd.DataFrame:
    """Reduce pairs to one edge from each name to the smallest name in its connected component."""
    endpoints, names = pd.factorize(
        pd.concat([pairs["name_a"], pairs["name_b"]]), sort=True
    )
    neighbours = np.roll(endpoints, len(pairs))
    root = np.arange(len(names))
    while (root[endpoints] != root[neighbours]).any():
        np.minimum.at(root, endpoints, root[neighbours])
        root = root[root]
    edges = pd.DataFrame({"name_a": names[root], "name_b": names})
    return edges[root != np.arange(len(names))]
