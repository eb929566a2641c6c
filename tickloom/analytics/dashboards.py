"""Dashboard queries on the point store, and checks for empty or misleading panels."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite
from tickloom.functions.times import (
    EPOCH,
    epoch_micros,
    floor_div,
    from_epoch_micros,
    in_range,
    micros,
    parse_lookback,
    time_literal,
)
from tickloom.operators.projection import alias_columns
from tickloom.schemas import MEASUREMENT, NUMERIC_FIELDS
from tickloom.transforms.panels import (
    SERIES_KEY,
    PanelReach,
    filter_valid_panels,
    has_known_field,
    join_panel_values,
    with_durations,
)
from tickloom.transforms.points import unpivot_points

_WINDOWS_PER_CHUNK = 10_000


def field_series(
    points: DataFrame,
    symbol: str,
    now: datetime,
    range_start: str = "-1h",
    field: str = "priceUsd",
    measurement: str = MEASUREMENT,
) -> DataFrame:
    """Return an asset's `field` from the relative `range_start` (inclusive) to `now` (exclusive)."""
    if field not in NUMERIC_FIELDS:
        return unpivot_points(points).limit(0)
    predicate = (
        in_range("point_time", now - parse_lookback(range_start), now)
        & (F.col("measurement") == measurement)
        & (F.col("symbol") == symbol)
    )
    return unpivot_points(points.filter(predicate), [field])


def panel_series(panels: DataFrame, points: DataFrame, now: datetime) -> DataFrame:
    """Return the points in each panel's lookback range before `now`, skipping malformed panels."""
    return _values_in_range(panels, points, now).select("panel_id", "_time", "_value")


def panel_window_means(
    panels: DataFrame, points: DataFrame, now: datetime
) -> DataFrame:
    """Count and average each panel's finite values per window, including empty windows."""
    windowed_values = (
        _values_in_range(panels, points, now)
        .filter(F.isnotnull("every") & is_finite("_value"))
        .withColumn("moment", epoch_micros("_time"))
        .select(
            "panel_id",
            "every",
            floor_div("moment", "every").alias("window_no"),
            "_value",
        )
    )
    return (
        windowed_values.unionByName(
            _generate_windows(panels, now), allowMissingColumns=True
        )
        .groupBy(
            "panel_id", from_epoch_micros("window_no * every").alias("window_start")
        )
        .agg(*alias_columns(points="count(_value)", mean_value="avg(_value)"))
    )


def audit_panels(
    panels: DataFrame, points: DataFrame, views: DataFrame, now: datetime
) -> DataFrame:
    """Report each panel's first `problem` as of `now`, if any, latest point time and view count.

    A broken panel only shows an empty chart, so this reports the cause and the views affected.
    """
    latest_times = (
        points.filter(F.col("point_time") < time_literal(now))
        .groupBy(*SERIES_KEY)
        .agg(*alias_columns(newest_point="max(point_time)"))
    )
    view_counts = views.groupBy("panel_id").agg(
        *alias_columns(views="count(DISTINCT view_id)")
    )
    age_micros = micros(now - EPOCH) - epoch_micros("newest_point")
    problem = (
        F.when(F.isnull("lookback"), "bad_range")
        .when(F.isnull("every"), "bad_window")
        .when(~has_known_field().eqNullSafe(True), "unknown_field")
        .when(F.isnull("newest_point"), "unknown_series")
        .when(age_micros > F.col("lookback"), "stale")
    )
    return (
        with_durations(panels)
        .join(latest_times, list(SERIES_KEY), "left")
        .join(view_counts, "panel_id", "left")
        .select(
            "panel_id",
            *alias_columns(
                problem=problem, newest_point="newest_point", views="coalesce(views, 0)"
            ),
        )
    )


def zero_fill_bias(points: DataFrame) -> DataFrame:
    """Compute the mean with and without zeros for each series field that is sometimes zero.

    Missing quote values are stored as zero, which biases chart averages downward. Fields that are
    always zero, such as the max supply of an uncapped asset, are not misleading and are excluded.
    """
    return (
        points.unpivot(list(SERIES_KEY), list(NUMERIC_FIELDS), "field_name", "value")
        .filter(is_finite("value"))
        .groupBy(*SERIES_KEY, "field_name")
        .agg(
            *alias_columns(
                points="count(*)", zeros="count_if(value = 0)", mean_value="avg(value)"
            )
        )
        .filter("zeros BETWEEN 1 AND points - 1")
        .selectExpr("*", "mean_value * points / (points - zeros) AS mean_without_zeros")
    )


def _values_in_range(panels: DataFrame, points: DataFrame, now: datetime) -> DataFrame:
    """Join each panel to the values in its range, pruning the scan to what the panels can show."""
    scan_bounds = PanelReach.of(panels)
    recent_points = points.filter(
        in_range("point_time", scan_bounds.start(now), now) & scan_bounds.symbols
    )
    start = micros(now - EPOCH) - F.col("lookback")
    return join_panel_values(filter_valid_panels(panels), recent_points).filter(
        epoch_micros("_time") >= start
    )


def _generate_windows(panels: DataFrame, now: datetime) -> DataFrame:
    """Generate the `window_no` of every window that overlaps its panel's range.

    A short window over a long range produces many rows, so they are generated in chunks
    distributed across partitions.
    """
    end = f"{micros(now - EPOCH)}L"
    window_bounds = {
        "first_no": floor_div(f"{end} - lookback", "every"),
        "last_no": floor_div(f"{end} - 1", "every"),
    }
    last_in_chunk = f"least(chunk + {_WINDOWS_PER_CHUNK - 1}, last_no)"
    return (
        with_durations(panels)
        .dropna(subset=["lookback", "every"])
        .withColumns(window_bounds)
        .withColumn(
            "chunk",
            F.expr(f"explode(sequence(first_no, last_no, {_WINDOWS_PER_CHUNK}L))"),
        )
        .repartition("panel_id", "chunk")
        .selectExpr(
            "panel_id",
            "every",
            f"explode(sequence(chunk, {last_in_chunk})) AS window_no",
        )
    )
