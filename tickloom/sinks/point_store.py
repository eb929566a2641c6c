"""Time-series store with one point per measurement, symbol and time, partitioned by date."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import in_range, time_literal
from tickloom.schemas import (
    ARRIVAL_FIELDS,
    ARRIVAL_SCHEMA,
    NUMERIC_FIELDS,
    POINT_COLUMNS,
    POINT_KEY,
    POINT_SCHEMA,
)
from tickloom.sinks.point_sender import PointSender
from tickloom.sinks.tables import PartitionedTable, Partitioning, overwrite


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Return one row per point key, taking all fields from the latest arrival."""
    latest = F.max(F.struct(*ARRIVAL_FIELDS, *NUMERIC_FIELDS)).alias("last")
    by_point = points.groupBy("point_time", "symbol", "measurement")
    return by_point.agg(latest).select(*POINT_KEY, "last.*")


class PointStore:
    """A Parquet table of points with last-write-wins semantics.

    Each point stores the arrival metadata of its source message, so the latest arrival wins even if
    writes are reordered or replayed. Points without arrival metadata have the lowest precedence.

    There are two ways to upsert. `merge` is copy-on-write: it rewrites the affected date
    partitions. `upsert` is merge-on-read, so its cost depends only on its input: it appends rows as
    `pending`, and reads deduplicate those partitions until `merge` or `compact` rewrites them.

    With a `sender`, both methods keep an external database in sync with the store. They record the
    keys before writing, then send the stored points for all recorded keys. Keys are cleared only
    after a successful send, so the next write retries a failed one.
    """

    def __init__(
        self, spark: SparkSession, path: str, sender: PointSender | None = None
    ):
        schema = f"{POINT_SCHEMA}, {ARRIVAL_SCHEMA}, pending boolean"
        partitioning = Partitioning.by_date("point_time")
        self.table = PartitionedTable(
            spark, path, schema, partitioning, sorted_by=POINT_KEY
        )
        self._sender = sender
        self._unsent_path = f"{path}-unsent"

    def read(self) -> DataFrame:
        return self._read(F.lit(True))

    def read_range(self, start: datetime, stop: datetime) -> DataFrame:
        """Read the points in [`start`, `stop`), scanning only the matching date partitions."""
        points = self._read(self.table.partition.between(start.date(), stop.date()))
        return points.filter(in_range("point_time", start, stop))

    def load(self, points: DataFrame) -> None:
        """Overwrite the affected date partitions with `points`, which must be deduplicated."""
        self.table.replace_partitions(self._stored(points, pending=False))

    def upsert(self, points: DataFrame) -> None:
        """Append `points` as pending without reading the store, or merge them if it is new."""
        with self._sent_on(points):
            if self.table.exists():
                self.table.append(self._stored(points, pending=True))
            else:
                self.table.merge(points, self._settled)

    def merge(self, points: DataFrame) -> None:
        """Upsert `points` by rewriting the affected date partitions."""
        with self._sent_on(points):
            self.table.merge(points, self._settled)

    def compact(self) -> None:
        """Deduplicate the partitions that have pending rows and rewrite them as large files."""
        table = self.table
        table.recover()
        if dates := self._pending_dates(F.lit(True)):
            table.rewrite(dates, self._settled(table.read_partitions(dates)))

    def expire(self, cutoff: datetime) -> None:
        """Delete the points before `cutoff`. Only the cutoff date has rows left to rewrite."""
        table = self.table
        is_retained = F.col("point_time") >= time_literal(cutoff)
        table.recover()
        expired = table.read(table.partition <= cutoff.date()).filter(~is_retained)
        if dates := table.partitions_of(expired):
            table.rewrite(dates, table.read_partitions(dates).filter(is_retained))

    @contextmanager
    def _sent_on(self, points: DataFrame) -> Iterator[None]:
        """Record the keys of `points` before the wrapped write, then send all unsent points."""
        if not self._sender:
            yield
            return
        table = self.table
        empty_keys = self.table.no_rows().select(*POINT_KEY)
        points.select(*POINT_KEY).write.parquet(self._unsent_path, "append")
        yield
        keys = (
            table.spark.read.schema(empty_keys.schema)
            .parquet(self._unsent_path)
            .distinct()
        )
        if dates := table.partitions_of(keys):
            bounds = map(
                time_literal, keys.agg(F.min("point_time"), F.max("point_time")).first()
            )
            candidates = table.read_partitions(dates).filter(
                F.col("point_time").between(*bounds)
            )
            self._sender.send(
                deduplicate_points(candidates).join(keys, list(POINT_KEY), "semi")
            )
        overwrite(empty_keys, self._unsent_path)

    def _read(self, partition_filter: Column) -> DataFrame:
        table = self.table
        dates = self._pending_dates(partition_filter)
        points = table.read(partition_filter & ~table.partition.isin(dates)).select(
            *POINT_COLUMNS
        )
        if not dates:
            return points
        return points.union(
            deduplicate_points(table.read_partitions(dates)).select(*POINT_COLUMNS)
        )

    def _pending_dates(self, partition_filter: Column) -> list:
        """Return the dates with pending rows. Parquet statistics let Spark skip compacted files."""
        return self.table.partitions_of(
            self.table.read(partition_filter).filter("pending")
        )

    def _settled(
        self, stored: DataFrame, updates: DataFrame | None = None
    ) -> DataFrame:
        rows = (
            stored
            if updates is None
            else stored.unionByName(updates, allowMissingColumns=True)
        )
        return self._stored(deduplicate_points(rows), pending=False)

    def _stored(self, points: DataFrame, pending: bool) -> DataFrame:
        """Align `points` with the table schema, filling missing arrival columns with nulls."""
        flagged = points.withColumn("pending", F.lit(pending))
        return self.table.no_rows().unionByName(flagged, allowMissingColumns=True)
