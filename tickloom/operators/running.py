"""Running sums, minima and maxima over ordered series."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.ordering import Ordering


class WindowFrame(Enum):
    """The window frame of a running aggregate, relative to the current row."""

    UP_TO = auto()
    BEFORE = auto()
    AFTER = auto()


@dataclass(frozen=True)
class Running:
    """An aggregate of `value` over the frame `span`, with a function to merge partial results."""

    value: Column | str
    span: WindowFrame
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(
        cls, value: Column | str, span: WindowFrame = WindowFrame.UP_TO
    ) -> "Running":
        return cls(value, span, F.sum, lambda a, b: F.coalesce(a + b, a, b))

    @classmethod
    def min(
        cls, value: Column | str, span: WindowFrame = WindowFrame.UP_TO
    ) -> "Running":
        return cls(value, span, F.min, F.least)

    @classmethod
    def max(
        cls, value: Column | str, span: WindowFrame = WindowFrame.UP_TO
    ) -> "Running":
        return cls(value, span, F.max, F.greatest)

    def within_slice(self, ordering: Ordering) -> Column:
        """Aggregate the part of the frame that falls within the current row's slice."""
        window = ordering.in_slice(backwards=self.span is WindowFrame.AFTER)
        end = Window.currentRow if self.span is WindowFrame.UP_TO else -1
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )

    def of_other_slices(self, total_col: str, ordering: Ordering) -> Column:
        """Aggregate the per-slice `total_col` over the other slices that the frame fully covers."""
        window = ordering.across_slices(backwards=self.span is WindowFrame.AFTER)
        return self.aggregate(total_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def with_running_aggregates(
    rows: DataFrame,
    ordering: Ordering,
    predicate: str = "true",
    /,
    **aggregates: Running,
) -> DataFrame:
    """Add the slice number and one column per running aggregate (null if its frame has no values).

    Each slice is pre-aggregated to one row. These partial aggregates are accumulated per key, then
    joined back and combined with the running aggregate within each slice.

    All rows contribute to the aggregates, but only those matching `predicate` are returned. Slices
    with no matching rows do not need to be sorted.
    """
    sliced_df = ordering.sliced(rows)
    local_cols = {name: agg.within_slice(ordering) for name, agg in aggregates.items()}
    if ordering.is_whole:
        return sliced_df.withColumns(local_cols).filter(predicate)

    partial_aggs = []
    carry_cols = {}
    combined_cols = {}
    for name, agg in aggregates.items():
        carry_name = f"{name}_carried"
        partial_aggs.append(agg.aggregate(agg.value).alias(carry_name))
        carry_cols[carry_name] = agg.of_other_slices(carry_name, ordering)
        combined_cols[name] = agg.combine(F.col(carry_name), F.col(name))
    summary_df = (
        sliced_df.groupBy(*ordering.slice_keys)
        .agg(*partial_aggs, F.bool_or(F.expr(predicate)).alias("is_wanted"))
        .withColumns(carry_cols)
        .filter("is_wanted")
    )
    if ordering.tasks:
        # Use a shuffle hash join: broadcasting the sliced rows would undo their repartitioning.
        sliced_df = ordering.spread(sliced_df)
        summary_df = summary_df.hint("shuffle_hash")
    joined_df = sliced_df.join(summary_df, ordering.slice_keys)
    return (
        joined_df.withColumns(local_cols)
        .filter(predicate)
        .withColumns(combined_cols)
        .drop("is_wanted", *carry_cols)
    )
