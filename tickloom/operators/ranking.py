"""Top-k rankings and exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import floor_div
from tickloom.operators.ordering import Ordering
from tickloom.operators.projection import alias_columns
from tickloom.operators.running import Running, WindowFrame, with_running_aggregates

VALUES_PER_SLICE = 1 << 20


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `place`.

    Spark turns the filter into a per-task limit before the shuffle, so a large group shuffles only
    `limit` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit}")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute exact nearest-rank percentiles (0-100) of the integer `value_col` for each group.

    Spark's built-in exact percentile collects a group's values in one task. This instead builds a
    histogram and computes cumulative counts over slices of the value range. Additional `aggregates`
    run on the histogram, which has one row per distinct value with its count in `occurrences`.
    """
    histogram_df = df.groupBy(*keys, value_col).agg(
        *alias_columns(occurrences="count(*)")
    )
    cumulative_df = with_running_aggregates(
        histogram_df,
        Ordering(keys, [value_col], floor_div(value_col, VALUES_PER_SLICE)),
        reached=Running.sum("occurrences"),
        remaining=Running.sum("occurrences", WindowFrame.AFTER),
    )
    total_expr = "(reached + coalesce(remaining, 0))"
    percentile_exprs = {
        name: f"min({value_col}) FILTER (WHERE 100 * reached >= {percentile} * {total_expr})"
        for name, percentile in percentiles.items()
    }
    return cumulative_df.groupBy(*keys).agg(
        *aggregates, *alias_columns(**percentile_exprs)
    )
