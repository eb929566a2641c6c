"""Ordered series, split into slices when a series is too large for one task.

A window partitioned by symbol sends every quote of the most active asset to one task. To avoid this
skew, the ordered operators can partition by (key, slice) and pass only a few rows per slice to a
per-key merge step. Results never depend on the slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import epoch_micros, micros

SLICE_COLUMN = "slice_no"

_FIRST_SLICE = -(2**62)


@dataclass(frozen=True)
class TimeSlices:
    """Time slices that start at every multiple of `width` and at each `cut` in the `cuts` table.

    Cut points and timestamps are in epoch microseconds. `tasks` is the number of partitions to
    distribute the slices over; if it is unset, Spark chooses.
    """

    width: timedelta
    cuts: DataFrame | None = None
    tasks: int | None = None

    def numbered(
        self, df: DataFrame, output_col: str, *timestamps: Column
    ) -> DataFrame:
        """Add a timestamp's slice number as `output_col`, summed if several timestamps are given.

        Slice numbers increase with time. The cut points are a scalar subquery referenced only once,
        so the optimiser inlines it into the binary search instead of attaching it to every row.
        """
        width = F.lit(micros(self.width))
        bucket_no = sum(
            F.call_function("div", ts - F.pmod(ts, width), width) for ts in timestamps
        )
        if self.cuts is None:
            return df.withColumn(output_col, bucket_no)
        cut_counts = F.transform(
            F.array(output_col),
            lambda cuts: sum(_bisect_right(cuts, ts) for ts in timestamps),
        )
        sorted_cuts = self.cuts.select(F.sort_array(F.collect_set("cut"))).scalar()
        return df.withColumn(output_col, sorted_cuts).withColumn(
            output_col, bucket_no + cut_counts[0]
        )

    def slicer(self, *timestamps: Column) -> Callable[[DataFrame], DataFrame]:
        """Wrap `numbered` as a DataFrame transform for use as `Ordering.slice_no`."""
        return lambda df: self.numbered(df, SLICE_COLUMN, *timestamps)

    def echoed(self, shift: timedelta) -> "TimeSlices":
        """Return these slices with each cut point duplicated `shift` later, for time-shifted rows."""
        if self.cuts is None:
            return self
        cuts_expr = f"explode(array(cut, cut + {micros(shift)})) AS cut"
        return replace(self, cuts=self.cuts.selectExpr(cuts_expr))


def _bisect_right(cuts: Column, timestamp: Column) -> Column:
    """Count the ascending `cuts` at or before `timestamp`, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(cuts, candidate - 1) <= timestamp, candidate).otherwise(
            count
        )

    return F.aggregate(
        F.sequence(F.length(F.bin(F.size(cuts))) - 1, F.lit(0)), F.lit(0), advance
    )


@dataclass(frozen=True)
class Ordering:
    """Defines series by their non-null partition `keys`, sort `order` and optional slice number.

    The slice number is a column, or a transform that adds it, and must be non-decreasing in the
    sort order. Without one, each series is a single slice and no merge step is needed.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_no: Column | Callable[[DataFrame], DataFrame] | None = None
    tasks: int | None = None

    @classmethod
    def by_time(
        cls,
        keys: Sequence[str],
        time_col: str,
        slices: TimeSlices | None,
        ties: Sequence[str] = (),
    ) -> "Ordering":
        """Order by `time_col` with `ties` as tie-breakers, split into `slices` if given."""
        return cls.by_moments(keys, [time_col, *ties], slices, epoch_micros(time_col))

    @classmethod
    def by_moments(
        cls,
        keys: Sequence[str],
        order: Sequence[str],
        slices: TimeSlices | None,
        *timestamps: Column,
    ) -> "Ordering":
        """Create an ordering sliced by `timestamps`, or an unsliced one if `slices` is None."""
        if slices is None:
            return cls(keys, order)
        return cls(keys, order, slices.slicer(*timestamps), slices.tasks)

    @property
    def is_whole(self) -> bool:
        return self.slice_no is None

    @property
    def slice_keys(self) -> list[str]:
        return [*self.keys, SLICE_COLUMN]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice number as a non-nullable column, so joins infer no null filter on it.

        Rows with a null slice number go in the first slice, matching nulls-first ordering.
        """
        first_slice = F.lit(_FIRST_SLICE)
        if callable(self.slice_no):
            return self.slice_no(df).withColumn(
                SLICE_COLUMN, F.coalesce(SLICE_COLUMN, first_slice)
            )
        return df.withColumn(
            SLICE_COLUMN,
            first_slice if self.is_whole else F.coalesce(self.slice_no, first_slice),
        )

    def spread(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition by key and slice into `tasks` partitions, if set. AQE does not coalesce these.

        Subsequent windows, joins and aggregations by slice need no further shuffle.
        """
        return (
            sliced_df.repartition(self.tasks, *self.slice_keys)
            if self.tasks
            else sliced_df
        )

    def in_series(self) -> WindowSpec:
        """Return the ordered window partitioned by key."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def in_slice(self, backwards: bool = False) -> WindowSpec:
        """Return the ordered window partitioned by key and slice."""
        order = map(F.desc, self.order) if backwards else self.order
        return Window.partitionBy(*self.slice_keys).orderBy(*order)

    def across_slices(self, backwards: bool = False) -> WindowSpec:
        """Return the window over a key's per-slice aggregates, ordered by slice number."""
        return Window.partitionBy(*self.keys).orderBy(
            F.desc(SLICE_COLUMN) if backwards else SLICE_COLUMN
        )


def shuffled(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition `df` by `keys` into `num_partitions`, or let Spark choose the count if unset."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
