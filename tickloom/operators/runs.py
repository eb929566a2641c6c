"""Run detection (gaps and islands) for ordered series, and sessionization of intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.ordering import SLICE_COLUMN, Ordering
from tickloom.operators.projection import alias_columns


def find_runs(
    df: DataFrame, ordering: Ordering, state: Sequence[str], lowest: Sequence[str] = ()
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal `state` columns.

    The ordering must have a single sort column that is unique per key. The output has the keys,
    the state, `run_start`, `run_end`, `run_length`, `next_start` (the start of the next run) and
    the minimum of each `lowest` column. Runs are detected per slice. Only a slice's first and last
    runs can cross its boundaries, so only those are merged again per key.
    """
    (time_col,) = ordering.order
    null_time = F.lit(None).cast(df.schema[time_col].dataType)
    partial_runs_df = ordering.sliced(df).select(
        *ordering.slice_keys,
        *state,
        *lowest,
        *alias_columns(
            run_start=time_col, run_end=time_col, next_start=null_time, run_length="1L"
        ),
    )
    slice_runs_df = _merge_partial_runs(
        ordering.spread(partial_runs_df), ordering.slice_keys, state, lowest
    ).drop(SLICE_COLUMN)
    if ordering.is_whole:
        return slice_runs_df.drop("run_no")
    is_boundary = F.expr("run_no = 1 OR next_start IS NULL")
    merged_df = _merge_partial_runs(
        slice_runs_df.filter(is_boundary), ordering.keys, state, lowest
    )
    return slice_runs_df.filter(~is_boundary).unionByName(merged_df).drop("run_no")


def _merge_partial_runs(
    partial_runs_df: DataFrame,
    keys: Sequence[str],
    state: Sequence[str],
    lowest: Sequence[str],
) -> DataFrame:
    """Merge each run into the previous one if that has the same state and a null `next_start`."""
    window = Window.partitionBy(*keys).orderBy("run_start")
    open_state = F.when(F.isnull("next_start"), F.struct(*state))
    flagged_df = partial_runs_df.withColumns(
        {
            "starts_run": ~F.lag(open_state).over(window).eqNullSafe(F.struct(*state)),
            "next_start": F.coalesce("next_start", F.lead("run_start").over(window)),
        }
    )
    return (
        flagged_df.withColumn("run_no", F.count_if("starts_run").over(window))
        .groupBy(*keys, "run_no", *state)
        .agg(
            *alias_columns(
                run_start="min(run_start)",
                run_end="max(run_end)",
                next_start="max_by(next_start, run_start)",
                run_length="sum(run_length)",
                **{name: f"min({name})" for name in lowest},
            )
        )
    )


def with_session_no(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
) -> DataFrame:
    """Add a per-key `session_no`, grouping intervals that overlap or are at most `gap` apart.

    One task processes all of a key's intervals, so pre-aggregate events to one interval per `gap`.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "starts_session", F.col(start_col) > prev_max_end + F.lit(gap)
        )
        .withColumn("session_no", F.count_if("starts_session").over(window))
        .drop("starts_session")
    )
