"""Point store maintenance: backlog processing, retention, downsampling and backfill."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.downsampling import hourly_field_summaries
from tickloom.operators.projection import alias_columns
from tickloom.schemas import MEASUREMENT
from tickloom.sinks.point_store import PointStore
from tickloom.sinks.tables import PartitionedTable, Partitioning
from tickloom.storage import materialize
from tickloom.transforms.points import to_points_with_arrival, to_points
from tickloom.transforms.quotes import (
    QUOTE_KEY,
    TIME_FIRST_KEY,
    preferred_version,
    filter_quotes_between,
    with_parsed_quote,
)

RETENTION = timedelta(days=7)


def merge_backlog(
    store: PointStore, messages: DataFrame, measurement: str = MEASUREMENT
) -> None:
    """Merge stored messages into the point store, keeping the latest arrival for each point."""
    store.merge(to_points_with_arrival(with_parsed_quote(messages), measurement))


def enforce_retention(
    store: PointStore, now: datetime, retention: timedelta = RETENTION
) -> None:
    """Delete points older than `now - retention` across all measurements."""
    store.expire(now - retention)


def roll_up_hours(points: DataFrame, path: str) -> DataFrame:
    """Upsert hourly summaries of `points` into the table at `path`, and return that table.

    Recomputed hours are overwritten. Summaries whose source points have expired are retained.
    """
    summaries = hourly_field_summaries(points)
    table = PartitionedTable.like(summaries, path, Partitioning.by_date("hour_start"))
    table.upsert(summaries, ["measurement", "symbol", "hour_start"])
    return table.read()


def backfill_points(
    store: PointStore,
    archive: DataFrame,
    now: datetime,
    retention: timedelta = RETENTION,
    measurement: str = MEASUREMENT,
) -> DataFrame:
    """Backfill missing points in the retention period from the archive, and return the new points.

    Existing points are never overwritten, and a rerun inserts only those still missing.
    """
    start = now - retention
    store.table.recover()
    existing = store.read_range(start, now).filter(F.col("measurement") == measurement)
    candidates = filter_quotes_between(archive, start, now).unionByName(
        existing.selectExpr("symbol", "point_time AS quote_time", "true AS is_stored"),
        allowMissingColumns=True,
    )
    missing = (
        candidates.groupBy(*TIME_FIRST_KEY)
        .agg(*alias_columns(quote=preferred_version(), stored="count(is_stored)"))
        .filter("stored = 0")
        .select(*QUOTE_KEY, "quote.*")
    )
    new_points = materialize(to_points(missing, measurement), "missing-points")
    store.upsert(new_points)
    return new_points
