"""Apply vectorized functions to batches of sorted groups."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickloom.operators.ordering import shuffled


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scan_fn: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame],
    schema: str,
    num_tasks: int | None = None,
) -> DataFrame:
    """Apply `scan_fn(pdf, bounds)` to batches of complete groups, each sorted by `order_by`.

    Each pandas DataFrame holds multiple groups, with group `i` at rows `bounds[i]:bounds[i + 1]`.
    Unlike `applyInPandas`, this has no per-group overhead. The `keys` must not be null. Groups are
    distributed across `num_tasks` tasks; if that is None, Spark chooses the number.
    """

    def process_batches(batches: list[pd.DataFrame]) -> pd.DataFrame:
        pdf = pd.concat(batches, ignore_index=True)
        return scan_fn(pdf, np.array([0, *_find_group_boundaries(pdf, keys), len(pdf)]))

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            if len(boundaries := _find_group_boundaries(batch, keys)):
                yield process_batches([*buffer, batch.iloc[: boundaries[-1]]])
                buffer, batch = [], batch.iloc[boundaries[-1] :]
            buffer.append(batch)
        if buffer:
            yield process_batches(buffer)

    sorted_df = shuffled(df, keys, num_tasks).sortWithinPartitions(*keys, *order_by)
    return sorted_df.mapInPandas(scan_partition, schema)


def _find_group_boundaries(pdf: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Return the positions of rows whose keys differ from the previous row's."""
    key_arrays = [pdf[key].to_numpy() for key in keys]
    return (
        np.flatnonzero(
            np.logical_or.reduce([arr[1:] != arr[:-1] for arr in key_arrays])
        )
        + 1
    )
