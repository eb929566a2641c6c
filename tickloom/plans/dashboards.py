"""Dashboard queries on the point store. Time ranges are start-inclusive and end-exclusive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import dashboards, downsampling, panel_views
from tickloom.functions.times import WEEK, parse_lookback
from tickloom.plans.defaults import LEAD_SYMBOL, SNAPSHOT_TIME
from tickloom.sources.tables import (
    Tables,
    resolve_measurement_name,
    read_points,
    read_table,
)
from tickloom.transforms.panels import PanelReach


def dashboard_last_hour(
    spark: SparkSession,
    tables: Tables,
    *,
    now: datetime = SNAPSHOT_TIME,
    range_start: str = "-1h",
    measurement: str = "",
    field: str = "priceUsd",
    symbol: str = LEAD_SYMBOL,
) -> DataFrame:
    """Return one asset's points for a field and time range (by default, the last hour of prices).

    This query backs every live chart. Returns one row per point, with its value as stored.
    """
    points_df = read_points(spark, tables, now - parse_lookback(range_start), now)
    measurement = resolve_measurement_name(spark, tables, measurement)
    return dashboards.field_series(
        points_df, symbol, now, range_start, field, measurement
    )


def panel_series(
    spark: SparkSession, tables: Tables, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the series of all saved panels, using a single scan instead of one per panel.

    Returns one row per panel and point in its range. Panels with invalid settings produce no rows.
    """
    return dashboards.panel_series(*_read_panels_and_points(spark, tables), now)


def panel_window_means(
    spark: SparkSession, tables: Tables, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Average each panel's series over its configured windows, including empty windows.

    An empty window has a null mean, so charts show an outage as a gap in the line. Windows are
    aligned to the Unix epoch, and non-finite values are ignored.
    """
    return dashboards.panel_window_means(*_read_panels_and_points(spark, tables), now)


def panel_view_last_value(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the latest value shown in each dashboard view, and its age at view time.

    Measures data freshness as users saw it. Returns one row per view, with nulls for empty charts.
    """
    return panel_views.view_last_values(*_read_view_inputs(spark, tables))


def panel_view_range_stats(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the count, minimum, maximum and mean over each dashboard view's time range.

    These are the statistics shown in the chart legend at view time. Returns one row per view.
    """
    return panel_views.view_range_stats(*_read_view_inputs(spark, tables))


def panel_audit(
    spark: SparkSession, tables: Tables, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Diagnose why panels show an empty chart, and count each panel's views.

    Returns one row per panel. `problem` is null or the first that applies of 'bad_range',
    'bad_window', 'unknown_field', 'unknown_series' and 'stale'.
    """
    views_df = read_table(spark, tables, "panel_views")
    return dashboards.audit_panels(
        *_read_panels_and_points(spark, tables), views_df, now
    )


def zero_fill_bias(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure how much zero-filling missing values biases the mean of each series.

    Returns one row per series and field that has both zero and non-zero values, with the mean as a
    chart computes it and `mean_without_zeros`.
    """
    return dashboards.zero_fill_bias(read_table(spark, tables, "quote_points"))


def chart_downsample(
    spark: SparkSession,
    tables: Tables,
    *,
    now: datetime = SNAPSHOT_TIME,
    slices: int = 100,
    measurement: str = "",
) -> DataFrame:
    """Downsample each asset's last week of prices for a line chart.

    Averaging would hide spikes, so each time slice keeps its first, last, minimum and maximum
    points instead (M4 downsampling).
    """
    points_df = read_points(spark, tables, now - WEEK, now)
    measurement = resolve_measurement_name(spark, tables, measurement)
    return downsampling.downsample_prices(
        points_df, now - WEEK, now, slices, measurement
    )


def _read_panels_and_points(
    spark: SparkSession, tables: Tables
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "dashboard_panels"), read_table(
        spark, tables, "quote_points"
    )


def _read_view_inputs(spark: SparkSession, tables: Tables) -> tuple[DataFrame, ...]:
    """Read the views, panels and points, filtering out points that no view could have shown."""
    views_df = read_table(spark, tables, "panel_views")
    panels_df = read_table(spark, tables, "dashboard_panels")
    scan_bounds, (first_view_time, last_view_time) = PanelReach.of(
        panels_df
    ), panel_views.viewing_period(views_df)
    return (
        views_df,
        panels_df,
        read_points(
            spark, tables, scan_bounds.start(first_view_time), last_view_time
        ).filter(scan_bounds.symbols),
    )
