"""Point store maintenance, read model and reconciliation against the archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.layers import reconcile, with_upsert_outcome
from tickloom.functions.times import parse_duration
from tickloom.jobs.line_protocol import export_archive
from tickloom.jobs.points import (
    backfill_points,
    enforce_retention,
    merge_backlog,
    roll_up_hours,
)
from tickloom.plans.defaults import RETENTION, SNAPSHOT_TIME
from tickloom.schemas import POINT_KEY
from tickloom.sinks.point_store import PointStore
from tickloom.sources.tables import (
    Tables,
    resolve_measurement_name,
    read_points,
    read_table,
)
from tickloom.storage import new_scratch_path
from tickloom.transforms.lines import describe_lines
from tickloom.transforms.points import unpivot_points


def points_long(spark: SparkSession, tables: Tables) -> DataFrame:
    """Unpivot points to one row per field, the long format that charting tools expect.

    Returns eight rows per point, with `_time`, `_measurement`, `symbol`, `_field` and `_value`.
    """
    return unpivot_points(read_table(spark, tables, "quote_points"))


def points_upsert(
    spark: SparkSession, tables: Tables, *, measurement: str = ""
) -> DataFrame:
    """Upsert the backlog into a copy of the store and return every point with its outcome.

    This is how the store catches up after a speed layer outage. The latest arrival overwrites all
    fields of a point. `outcome` is 'inserted', 'updated' or 'unchanged'.
    """
    before = read_table(spark, tables, "quote_points")
    store = _copy_to_store(before)
    backlog = read_table(spark, tables, "quote_messages")
    merge_backlog(store, backlog, resolve_measurement_name(spark, tables, measurement))
    return with_upsert_outcome(store.read(), before, POINT_KEY)


def points_retention(
    spark: SparkSession,
    tables: Tables,
    *,
    now: datetime = SNAPSHOT_TIME,
    retention: str = RETENTION,
) -> DataFrame:
    """Delete expired points from a copy of the store and return the remaining points.

    The store only serves recent charts; history is kept in the archive. In every measurement, a
    point expires once it is more than `retention` older than `now`.
    """
    store = _copy_to_store(read_table(spark, tables, "quote_points"))
    enforce_retention(store, now, parse_duration(retention))
    return store.read()


def points_backfill(
    spark: SparkSession,
    tables: Tables,
    *,
    now: datetime = SNAPSHOT_TIME,
    retention: str = RETENTION,
    measurement: str = "",
) -> DataFrame:
    """Backfill a copy of the store from the archive and return the inserted points.

    Inserts a point for each timestamped quote in the retention period that lacks one, filling the
    chart gaps left by skipped batches. Existing points are not modified.
    """
    store = _copy_to_store(read_table(spark, tables, "quote_points"))
    archive = read_table(spark, tables, "quote_archive")
    measurement = resolve_measurement_name(spark, tables, measurement)
    return backfill_points(store, archive, now, parse_duration(retention), measurement)


def points_hourly_rollup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write and return hourly rollups of every field.

    Rollups support long-range charts after the raw points expire. Returns one row per series, field
    and clock hour, with the count, min, max, mean, first and last of its finite values.
    """
    points = read_table(spark, tables, "quote_points")
    return roll_up_hours(points, new_scratch_path(spark, "hourly-rollup"))


def layer_reconciliation(
    spark: SparkSession,
    tables: Tables,
    *,
    now: datetime = SNAPSHOT_TIME,
    retention: str = RETENTION,
    measurement: str = "",
) -> DataFrame:
    """Reconcile the archive with the point store by asset and day.

    Both consume the same topic, so any mismatch within the retention period indicates data loss or
    a fault. Counts the quotes that match, differ in price, or exist on only one side.
    """
    start = now - parse_duration(retention)
    archive = read_table(spark, tables, "quote_archive")
    points = read_points(spark, tables, start, now)
    return reconcile(
        archive,
        points,
        start,
        now,
        resolve_measurement_name(spark, tables, measurement),
    )


def line_protocol_export(
    spark: SparkSession, tables: Tables, *, measurement: str = ""
) -> DataFrame:
    """Export the archive as line protocol and return the written lines with their main components.

    Bulk loading these files into a time-series database is much faster than individual writes.
    Returns one row per quote timestamped from 1970 to 2261. NaN and infinite fields are omitted
    because the protocol cannot represent them.
    """
    archive = read_table(spark, tables, "quote_archive")
    path = new_scratch_path(spark, "lines")
    measurement = resolve_measurement_name(spark, tables, measurement)
    return describe_lines(export_archive(archive, path, measurement))


def _copy_to_store(points: DataFrame) -> PointStore:
    store = PointStore(
        points.sparkSession, new_scratch_path(points.sparkSession, "point-store")
    )
    store.load(points)
    return store
