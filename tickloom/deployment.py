"""Jobs and tables configured for a deployment's topic, directories and databases.

The public methods of `Streams` and `BatchJobs` are exposed as CLI commands.
"""

from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.analytics.history import asset_directory, supply_history
from tickloom.jobs.all_layers import run_all_layers
from tickloom.jobs.archive import (
    compact_archive,
    read_with_compacted,
    write_clean_history,
)
from tickloom.jobs.daily_bars import DailyBarStore
from tickloom.jobs.line_protocol import export_archive, import_points
from tickloom.jobs.points import (
    RETENTION,
    backfill_points,
    enforce_retention,
    merge_backlog,
    roll_up_hours,
)
from tickloom.jobs.serving import (
    IncrementalRefresh,
    publish_daily_documents,
    refresh_collection,
)
from tickloom.schemas import QUOTE_SCHEMA, REPORT_SCHEMA
from tickloom.settings import Settings
from tickloom.sinks.tables import overwrite
from tickloom.sources.files import stream_files
from tickloom.sources.tables import TABLE_SCHEMAS
from tickloom.streaming.alerts import PriceJumps, RangeBreakouts
from tickloom.streaming.archiver import Archiver
from tickloom.streaming.boards import FeedSessions, LatestQuotes, SlidingStats
from tickloom.streaming.delivery import DeliveryReconciler
from tickloom.streaming.job import StreamJob, Trigger
from tickloom.streaming.monitoring import BatchOffsetTracker, DebugView, Quarantine
from tickloom.streaming.publisher import Publisher
from tickloom.streaming.replay import ArchiveReplay
from tickloom.streaming.speed_layer import SpeedLayer
from tickloom.streaming.timely import Deduplicator, HourlyBars

Queries = list[StreamingQuery]


@dataclass(frozen=True)
class DeployedTables:
    """Exposes a deployment's polls, topic, archive and point store as queryable tables."""

    settings: Settings

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        match name:
            case "asset_polls":
                return self.settings.polls.read(spark)
            case "quote_messages":
                return self.settings.topic.read(spark)
            case "quote_points":
                return SpeedLayer(spark, self.settings.home).read()
            case "quote_archive":
                compacted_path = self.settings.compacted_path
                return read_with_compacted(
                    spark, self.archive_path(spark), compacted_path
                )
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self._path_of(spark, name)
        )

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        match name:
            case "asset_polls":
                return self.settings.polls.stream(spark)
            case "quote_messages":
                return self.settings.topic.from_beginning().stream(spark)
        return stream_files(spark, self._path_of(spark, name), TABLE_SCHEMAS[name])

    def read_points(
        self, spark: SparkSession, start: datetime, stop: datetime
    ) -> DataFrame:
        return SpeedLayer(spark, self.settings.home).store.read_range(start, stop)

    def archive_path(self, spark: SparkSession) -> str:
        return Archiver(spark, self.settings.home, self.settings.topic.name).path

    def topic_name(self, spark: SparkSession) -> str:
        return self.settings.topic.name

    def measurement(self, spark: SparkSession) -> str:
        return self.settings.measurement

    def _path_of(self, spark: SparkSession, name: str) -> str:
        return {
            "quote_archive": self.archive_path(spark),
            "delivery_reports": self.settings.reports_path,
            "dashboard_panels": f"{self.settings.home}/dashboard-panels",
            "panel_views": f"{self.settings.home}/panel-views",
        }[name]


@dataclass(frozen=True)
class _Deployment:
    spark: SparkSession
    settings: Settings
    now: datetime

    def _job[Job: StreamJob](self, job_class: type[Job], *args, **kwargs) -> Job:
        home = self.settings.home
        checkpoints = self.settings.checkpoints
        return job_class(self.spark, home, *args, checkpoints=checkpoints, **kwargs)

    def _publisher(self) -> Publisher:
        return self._job(Publisher, self.settings.topic, self.settings.reports_path)

    def _archiver(self) -> Archiver:
        return self._job(Archiver, self.settings.topic.name)

    def _speed_layer(self) -> SpeedLayer:
        return self._job(
            SpeedLayer,
            measurement=self.settings.measurement,
            sender=self.settings.sender,
            skip_failed_writes=self.settings.skip_failed_writes,
            retention=self.settings.retention,
        )

    def _polls(self) -> DataFrame:
        return self.settings.polls.stream(self.spark)

    def _archive(self) -> DataFrame:
        return DeployedTables(self.settings).read(self.spark, "quote_archive")

    def _folder(self, name: str) -> str:
        return f"{self.settings.home}/{name}"


@dataclass(frozen=True)
class Streams(_Deployment):
    """Streaming jobs. Each uses `trigger` if set, or its own default trigger otherwise."""

    trigger: Trigger | None = None

    def publisher(self) -> Queries:
        """Publish landed polls as messages and write delivery reports, every minute by default."""
        return self._publisher().start(self._polls(), trigger=self.trigger)

    def speed_layer(self) -> Queries:
        """Write messages to the point store."""
        return self._consume(self._speed_layer())

    def archiver(self) -> Queries:
        """Append messages to the archive."""
        return self._consume(self._archiver())

    def console(self) -> Queries:
        """Print the schema and the JSON fields of every message."""
        return self._consume(self._job(DebugView, console=True))

    def console_typed(self) -> Queries:
        """Print the schema and the typed quote of every message."""
        return self._consume(self._job(DebugView, console=True, typed=True))

    def batch_ledger(self) -> Queries:
        """Record the offsets consumed by each micro-batch."""
        return self._consume(self._job(BatchOffsetTracker))

    def quarantine(self) -> Queries:
        """Quarantine invalid messages with a rejection reason."""
        return self._consume(self._job(Quarantine))

    def deduplicator(self) -> Queries:
        """Deduplicate quotes, keeping the first arrival within the allowed lateness."""
        return self._consume(self._job(Deduplicator, self.settings.lateness))

    def hourly_bars(self) -> Queries:
        """Maintain hourly price bars."""
        return self._consume(self._job(HourlyBars, self.settings.lateness))

    def sliding_stats(self) -> Queries:
        """Maintain price statistics over a one-hour sliding window."""
        return self._consume(self._job(SlidingStats))

    def latest_quotes(self) -> Queries:
        """Maintain the latest quote for each asset."""
        return self._consume(self._job(LatestQuotes))

    def feed_sessions(self) -> Queries:
        """Track feed activity sessions for each asset."""
        return self._consume(self._job(FeedSessions))

    def price_jumps(self) -> Queries:
        """Alert on sudden price moves."""
        return self._consume(self._job(PriceJumps))

    def range_breakouts(self) -> Queries:
        """Report prices that break out of the asset's range for the week before today."""
        midnight = datetime.combine(self.now, time.min)
        return self._consume(self._job(RangeBreakouts, self._archive(), midnight))

    def delivery_match(self) -> Queries:
        """Reconcile delivery reports with the topic's messages."""
        reports = stream_files(self.spark, self.settings.reports_path, REPORT_SCHEMA)
        return self._consume(self._job(DeliveryReconciler), reports)

    def _consume(self, job: StreamJob, *other_streams: DataFrame) -> Queries:
        return job.start(
            self.settings.topic.stream(self.spark), *other_streams, trigger=self.trigger
        )


@dataclass(frozen=True)
class BatchJobs(_Deployment):
    """Batch jobs intended to be run by a scheduler."""

    def all_layers(self) -> None:
        """Bring every layer up to date, and store the counts per asset."""
        layers = self._publisher(), self._archiver(), self._speed_layer()
        counts = run_all_layers(
            self._polls(), *layers, self.settings.collection, self.now
        )
        overwrite(counts, self._folder("layer-counts"))

    def refresh(self) -> None:
        """Replace the collection with the whole archive. Meant to run hourly."""
        refresh_collection(self.spark, self._archiver().path, self.settings.collection)

    def incremental_refresh(self) -> None:
        """Append newly archived rows to a collection, tagged with the hour of the run."""
        collection = self.settings.sibling_collection("incremental")
        refresh = self._job(IncrementalRefresh, collection, int(f"{self.now:%Y%m%d%H}"))
        refresh.catch_up(self._archive_files())

    def daily_documents(self) -> None:
        """Upsert one nested document per asset and day."""
        publish_daily_documents(
            self._archive(), self.settings.sibling_collection("daily")
        )

    def merge_backlog(self) -> None:
        """Merge all of the topic's messages into the point store."""
        backlog = self.settings.topic.read(self.spark)
        merge_backlog(self._speed_layer().store, backlog, self.settings.measurement)

    def retention(self) -> None:
        """Remove expired points."""
        enforce_retention(self._speed_layer().store, self.now, self._retention())

    def compact_points(self) -> None:
        """Compact the point store's recent writes to one row per point."""
        self._speed_layer().store.compact()

    def backfill(self) -> None:
        """Backfill archived quotes missing from the point store, and send unsent points."""
        store = self._speed_layer().store
        measurement = self.settings.measurement
        backfill_points(
            store, self._archive(), self.now, self._retention(), measurement
        )

    def hourly_rollup(self) -> None:
        """Roll up points by hour, starting at the first full hour within the retention period."""
        cutoff = self.now - self._retention()
        start = cutoff + (datetime.min - cutoff) % timedelta(hours=1)
        points = self._speed_layer().store.read_range(start, self.now)
        roll_up_hours(points, self._folder("hourly-rollup"))

    def compaction(self) -> None:
        """Write a compacted, date-partitioned copy of the archive for queries to read."""
        source = self._archiver().path
        target = self.settings.compacted_path
        compact_archive(self.spark, source, target, self.settings.compacted_file_bytes)

    def clean_history(self) -> None:
        """Write a deduplicated history with one row per asset and timestamp."""
        path = self._folder("clean-history")
        write_clean_history(self._archive(), path, f"{path}-set-aside")

    def export_lines(self) -> None:
        """Export the archive as line protocol files."""
        export_archive(
            self._archive(), self.settings.lines_path, self.settings.measurement
        )

    def import_lines(self) -> None:
        """Merge line protocol files into the point store."""
        store = self._speed_layer().store
        quarantine_path = self._folder("line-protocol-set-aside")
        import_points(self.spark, store, self.settings.lines_path, quarantine_path)

    def replay(self) -> None:
        """Replay archived quotes from the retention period to `<topic>-replay-<date>`."""
        midnight = datetime.combine(self.now, time.min)
        period = midnight - self._retention(), midnight + timedelta(days=1)
        topic = self.settings.sibling_topic(f"replay-{midnight:%Y%m%d}")
        self._job(ArchiveReplay, topic, period).catch_up(self._archive_files())

    def build_daily_bars(self) -> None:
        """Build and store daily bars from the full archive."""
        DailyBarStore(self.spark, self._folder("daily-bars")).build(self._archive())

    def merge_daily_bars(self) -> None:
        """Recompute the daily bars affected by the topic's messages."""
        backlog = self.settings.topic.read(self.spark)
        DailyBarStore(self.spark, self._folder("daily-bars")).merge(
            backlog, self._archive()
        )

    def asset_directory(self) -> None:
        """Write the directory of polled assets."""
        polls = self.settings.polls.read(self.spark)
        overwrite(asset_directory(polls), self._folder("asset-directory"))

    def supply_history(self) -> None:
        """Write the supply history as periods of unchanged supply."""
        overwrite(supply_history(self._archive()), self._folder("supply-history"))

    def _archive_files(self) -> DataFrame:
        return stream_files(self.spark, self._archiver().path, QUOTE_SCHEMA)

    def _retention(self) -> timedelta:
        return self.settings.retention or RETENTION
