"""Detect data skew: hot keys and time periods with too many rows for one task.

The results only affect how work is partitioned across tasks. Every row is processed either way.
"""

from dataclasses import dataclass
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame

from tickloom.functions.times import DAY, epoch_micros, parse_duration, period_no
from tickloom.operators.ordering import TimeSlices
from tickloom.operators.projection import alias_columns
from tickloom.storage import materialize

BUSY_ROWS_SETTING = "spark.tickloom.busyRows"
SLICE_WIDTH_SETTING = "spark.tickloom.sliceWidth"
TASK_ROWS_SETTING = "spark.tickloom.taskRows"

# Upper bound on the number of splits, which also bounds the size of the skew detection results.
MAX_SPLITS = 16_384

# A quote takes about 25 bytes in a shuffle, but up to 1,000 during aggregation and sorting. Spark
# coalesces partitions by shuffle size, so it would assign millions of quotes to one task.
_DEFAULT_TASK_ROWS = 200_000
# One task sorts this many rows quickly, so splitting a shorter series is not worth the overhead.
_SHORT_SERIES_ROWS = 20_000
# Expected number of rows sampled from a key or period right at the skew threshold.
_HOT_KEY_SAMPLE_SIZE = 16


@dataclass(frozen=True)
class Skew:
    """A table's skew profile: its hot keys (`busy_keys`), time `slices` and number of `tasks`.

    `slices` and `tasks` are None if all rows fit in one task.
    """

    busy_keys: list
    slices: TimeSlices | None
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        time_col: Column,
        key: str | None = None,
        total: int | None = None,
    ) -> "Skew":
        """Estimate the skew of `df` from a random sample taken in one scan of `time_col` and `key`.

        The rows are counted first unless `total` is given.

        A key or period is hot if it has more rows than an even split, with two splits per shuffle
        partition, or more than `spark.tickloom.busyRows` if set. A day has one period per
        partition unless `spark.tickloom.sliceWidth` sets the period length. Hot periods are split
        further at their distinct sampled timestamps, so boundaries fall where the data is dense.

        One task is allocated per `spark.tickloom.taskRows` rows. If tasks outnumber shuffle
        partitions, splits and periods are based on the task count instead, so their size does not
        grow with the table.
        """
        conf = df.sparkSession.conf
        total = df.count() if total is None else total
        required_tasks = ceil(
            total / int(conf.get(TASK_ROWS_SETTING, None) or _DEFAULT_TASK_ROWS)
        )
        num_splits = get_split_count(df, required_tasks)
        num_tasks = _clamp_task_count(df, required_tasks)
        threshold = conf.get(BUSY_ROWS_SETTING, None)
        width = conf.get(SLICE_WIDTH_SETTING, None)
        threshold = (
            int(threshold)
            if threshold
            else max(_SHORT_SERIES_ROWS, total // num_splits)
        )
        width = parse_duration(width) if width else 2 * DAY // num_splits
        if total <= threshold:
            return cls([], None, num_tasks)

        min_samples = min(_HOT_KEY_SAMPLE_SIZE, threshold + 1)
        sample_df = (
            df.sample(min_samples / (threshold + 1), seed=0)
            .select(*alias_columns(key=key or "string(NULL)", time=time_col))
            .select(
                "key",
                *alias_columns(
                    period_no=period_no("time", width), cut=epoch_micros("time")
                ),
            )
        )
        stack_expr = (
            "stack(2, key, NULL, NULL, NULL, period_no, cut) AS (key, period_no, cut)"
        )
        hot_groups = (
            sample_df.selectExpr(stack_expr)
            .groupBy("key", "period_no")
            .agg(*alias_columns(draws="count(key)", cuts="size(collect_set(cut))"))
            .filter(f"draws >= {min_samples} OR cuts >= {_HOT_KEY_SAMPLE_SIZE}")
            .select("key")
            .collect()
        )
        hot_keys = sorted(row.key for row in hot_groups if row.key is not None)
        has_hot_periods = len(hot_groups) > len(hot_keys)
        boundaries_df = (
            _materialize_slice_boundaries(sample_df) if has_hot_periods else None
        )
        return cls(hot_keys, TimeSlices(width, boundaries_df, num_tasks), num_tasks)


def estimate_period_skew(
    df: DataFrame, key: str, time_col: Column, width: timedelta
) -> tuple[list, int | None]:
    """Return the keys exceeding a task's row limit in any period of `width`, and the task count.

    Both are estimated from a random sample taken in one scan of `key` and `time_col`. The task
    count is two per `spark.tickloom.taskRows` rows, or None if all rows fit in one task.
    """
    rows_per_task = int(
        df.sparkSession.conf.get(TASK_ROWS_SETTING, None) or _DEFAULT_TASK_ROWS
    )
    min_samples = min(_HOT_KEY_SAMPLE_SIZE, rows_per_task)
    sample_counts = (
        df.sample(min_samples / rows_per_task, seed=0)
        .select(*alias_columns(key=key, time=time_col))
        .dropna()
        .withColumn("period_no", period_no("time", width))
        .groupingSets([["key", "period_no"], []], "key", "period_no")
        .agg(*alias_columns(draws="count(*)"))
        .filter(f"draws >= {min_samples}")
        .orderBy("draws", ascending=False)
        .take(MAX_SPLITS + 1)
    )
    hot_keys = sorted({row.key for row in sample_counts if row.key is not None})
    sample_size = max((row.draws for row in sample_counts), default=0)
    return hot_keys, _clamp_task_count(df, ceil(2 * sample_size / min_samples))


def get_split_count(df: DataFrame, num_tasks: int = 1) -> int:
    """Return the number of equal splits needed to balance work across partitions and tasks."""
    return min(2 * max(_get_shuffle_partitions(df), num_tasks), MAX_SPLITS)


def _clamp_task_count(df: DataFrame, required_tasks: int) -> int | None:
    """Clamp the task count to at least one per core and at most one per split or partition."""
    if required_tasks <= 1:
        return None
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(required_tasks, num_cores), max(MAX_SPLITS, _get_shuffle_partitions(df))
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _materialize_slice_boundaries(sample_df: DataFrame) -> DataFrame:
    periods_df = sample_df.groupBy("period_no").agg(
        *alias_columns(cuts="collect_set(cut)")
    )
    hot_periods_df = periods_df.filter(f"size(cuts) >= {_HOT_KEY_SAMPLE_SIZE}")
    return materialize(hot_periods_df.selectExpr("explode(cuts) AS cut"), "slice-cuts")
