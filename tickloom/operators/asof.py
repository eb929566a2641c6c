"""As-of join: match each row to the latest row of another series at or before its timestamp."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import epoch_micros, micros, micros_between
from tickloom.operators.ordering import SLICE_COLUMN, Ordering, TimeSlices
from tickloom.operators.projection import alias_columns


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    max_age: timedelta,
    slices: TimeSlices | None,
) -> DataFrame:
    """Join each `left` row to the latest `right` row for its key at or before `left_time_col`.

    The joined columns are null if there is no match within `max_age`. `right` must be unique per
    key and timestamp. Both sides are unioned in time order and the latest row is forward-filled, so
    the cost is linear regardless of how many rows fall within `max_age`.
    """
    value_cols = [name for name in right.columns if name not in keys]
    ordering = Ordering.by_time(keys, left_time_col, slices)
    entries = ordering.sliced(
        right.select(
            *keys,
            *alias_columns(
                **{left_time_col: right_time_col}, entry=F.struct(*value_cols)
            ),
        )
    )
    if slices:
        entries = entries.unionByName(
            _carry_forward_last_entries(entries, ordering, slices, max_age)
        )

    running_window = (
        Window.partitionBy(*ordering.slice_keys)
        .orderBy(left_time_col, F.isnull("entry"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_fresh = micros_between(f"latest.{right_time_col}", left_time_col) <= micros(
        max_age
    )
    return (
        ordering.sliced(left)
        .unionByName(entries, allowMissingColumns=True)
        .transform(ordering.spread)
        .withColumn("latest", F.last("entry", ignorenulls=True).over(running_window))
        .filter("entry IS NULL")
        .withColumn("latest", F.when(is_fresh, F.col("latest")))
        .select(*left.columns, "latest.*")
    )


def _carry_forward_last_entries(
    entries: DataFrame, ordering: Ordering, slices: TimeSlices, max_age: timedelta
) -> DataFrame:
    """Replicate each slice's last entry to the later slices that start while it is still valid.

    Newer entries supersede redundant copies, so the next non-empty slice is only looked up within
    the same day.
    """
    (time_col,) = ordering.order
    day_window = Window.partitionBy(*ordering.keys, F.to_date(time_col)).orderBy(
        SLICE_COLUMN
    )
    next_nonempty_slice = F.lead(SLICE_COLUMN).over(day_window)
    return (
        entries.groupBy(*ordering.slice_keys)
        .agg(*alias_columns(last=f"max(struct({time_col}, entry))"))
        .select(*ordering.slice_keys, "last.*")
        .transform(slices.numbered, "reach", epoch_micros(time_col) + micros(max_age))
        .withColumn("reach", F.least(next_nonempty_slice, "reach"))
        .filter(f"reach > {SLICE_COLUMN}")
        .withColumn(
            SLICE_COLUMN, F.expr(f"explode(sequence({SLICE_COLUMN} + 1, reach))")
        )
        .drop("reach")
    )
