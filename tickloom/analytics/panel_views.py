"""Point-in-time reconstruction of the data shown in each dashboard panel view.

Joining every view with the points in its range would be quadratic for a popular panel. Views are
interleaved with the points in time order instead, so the work is linear in both.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite
from tickloom.functions.times import EPOCH, MICROSECOND, micros_between
from tickloom.operators.lookup import lookup_join
from tickloom.operators.ordering import Ordering, TimeSlices
from tickloom.operators.projection import alias_columns
from tickloom.operators.running import Running, with_running_aggregates
from tickloom.operators.skew import Skew
from tickloom.operators.trailing import compute_trailing_stats
from tickloom.schemas import NUMERIC_FIELDS
from tickloom.transforms.panels import (
    SERIES_KEY,
    filter_valid_panels,
    field_value,
    join_panel_values,
)


def viewing_period(views: DataFrame) -> tuple[datetime, datetime]:
    """Return the first and last view timestamps, or an empty period if there are no views."""
    first, last = views.selectExpr("min(viewed_at)", "max(viewed_at)").first()
    return first or EPOCH, last or EPOCH


def view_last_values(
    views: DataFrame, panels: DataFrame, points: DataFrame
) -> DataFrame:
    """Return the latest point in the panel's range as of each view, and the point's age.

    The latest point of a series is forward-filled as a struct, so each point is processed once
    regardless of how many panels show its fields.
    """
    panels = filter_valid_panels(panels)
    panel_points = lookup_join(
        points, panels.select(*SERIES_KEY).distinct(), SERIES_KEY, ["point_time"]
    )
    point = F.struct("point_time", *NUMERIC_FIELDS)
    events = _distinct_view_requests(views, panels).unionByName(
        panel_points.select(
            *SERIES_KEY, *alias_columns(seen_until="point_time", point=point)
        ),
        allowMissingColumns=True,
    )
    # Points have a null `panel_id`, so they sort before views with the same `seen_until`.
    ordering = Ordering.by_time(
        SERIES_KEY, "seen_until", _plan_time_slices(views, points), ties=["panel_id"]
    )
    results = (
        with_running_aggregates(
            events, ordering, "panel_id IS NOT NULL", newest=Running.max("point")
        )
        .select("panel_id", "seen_until", "field_name", "lookback", "newest.*")
        .withColumn("age_micros", micros_between("point_time", "seen_until") + 1)
        .filter("age_micros <= lookback")
    )
    return _join_view_results(views, results).select(
        "view_id",
        *alias_columns(_time="point_time", _value=field_value()),
        "age_micros",
    )


def view_range_stats(
    views: DataFrame, panels: DataFrame, points: DataFrame
) -> DataFrame:
    """For each view, compute count, min, max and mean of the finite values in its panel's range."""
    panels = filter_valid_panels(panels)
    series = join_panel_values(panels, points).filter(is_finite("_value"))
    results = compute_trailing_stats(
        series.withColumnRenamed("_time", "seen_until"),
        keys=["panel_id", "lookback"],
        time="seen_until",
        value="_value",
        width="lookback",
        slices=_plan_time_slices(views, points),
        probes=_distinct_view_requests(views, panels),
    )
    return _join_view_results(views, results).select(
        "view_id",
        *alias_columns(
            points="coalesce(values, 0)",
            min_value="low",
            max_value="high",
            mean_value="mean",
        ),
    )


def _plan_time_slices(views: DataFrame, points: DataFrame) -> TimeSlices | None:
    timestamps = views.select(F.col("viewed_at").alias("time")).union(
        points.select("point_time")
    )
    return Skew.of(timestamps, F.col("time")).slices


def _with_seen_until(views: DataFrame) -> DataFrame:
    """Add `seen_until`, one microsecond before `viewed_at`, as a view's range is end-exclusive."""
    return views.withColumn("seen_until", F.col("viewed_at") - F.lit(MICROSECOND))


def _distinct_view_requests(views: DataFrame, panels: DataFrame) -> DataFrame:
    """Deduplicate views to one request per panel and timestamp, and join the panel definitions."""
    requests = _with_seen_until(views).select("panel_id", "seen_until").distinct()
    return lookup_join(requests, panels, ["panel_id"], spread_by=["seen_until"])


def _join_view_results(views: DataFrame, results: DataFrame) -> DataFrame:
    distinct_views = (
        _with_seen_until(views).select("view_id", "panel_id", "seen_until").distinct()
    )
    return distinct_views.join(results, ["panel_id", "seen_until"], "left")
