"""Reconciliation of producer delivery reports against the messages on the topic."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.times import MINUTE, micros, micros_between, time_literal
from tickloom.operators.projection import alias_columns
from tickloom.schemas import MESSAGE_ID_FIELDS
from tickloom.sinks.tables import PartitionedTable, Partitioning
from tickloom.storage import cached
from tickloom.streaming.job import StreamJob, for_each_batch

_SCHEMA = (
    "partition_no bigint, offset_no bigint, report_id bigint, "
    "logged_at timestamp_ntz, reported_at timestamp_ntz, status string"
)
_EVENT_TIME_EXPR = "coalesce(logged_at, reported_at)"
_DATE_PARTITIONING = Partitioning.by_date(_EVENT_TIME_EXPR)


@dataclass(frozen=True)
class DeliveryReconciler(StreamJob):
    """Tracks each message and successful delivery report as confirmed, unconfirmed or lost.

    A stream-stream outer join emits unmatched rows only after the watermark passes them, and drops
    reports that arrive after that. This job stores complete results after every batch and corrects
    them when a late match arrives.

    Confirmed rows are final, so their table is append-only. Only the few unmatched rows are
    rewritten, and only in the date partitions that a batch can affect.
    """

    max_delay: timedelta = 10 * MINUTE

    name = "deliveries"

    @property
    def confirmed(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.folder("deliveries/confirmed"), _SCHEMA, _DATE_PARTITIONING
        )

    @property
    def unmatched(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.folder("deliveries/unmatched"), _SCHEMA, _DATE_PARTITIONING
        )

    def numbered_outputs(self) -> list[str]:
        """Return no paths, since matching is idempotent without batch IDs."""
        return []

    def writer(self, messages: DataFrame, reports: DataFrame) -> DataStreamWriter:
        delivered = reports.filter("error IS NULL").dropna(
            subset=list(MESSAGE_ID_FIELDS)
        )
        events = messages.select(*MESSAGE_ID_FIELDS, "logged_at").unionByName(
            delivered.select(*MESSAGE_ID_FIELDS, "report_id", "reported_at"),
            allowMissingColumns=True,
        )
        return for_each_batch(events, self._match)

    def read(self) -> DataFrame:
        return self.confirmed.read().unionByName(self.unmatched.read())

    def _match(self, events: DataFrame, batch_id: int) -> None:
        """Reconcile a batch, writing confirmations first so a retry can detect and skip them."""
        dates, start_time, end_time = self._reach(events)
        self.unmatched.recover()
        confirmed = self.confirmed.read_partitions(dates).filter(
            F.col("logged_at").between(time_literal(start_time), time_literal(end_time))
        )
        stored_events = confirmed.unionByName(self.unmatched.read_partitions(dates))
        all_events = stored_events.unionByName(events, allowMissingColumns=True)
        with cached(self._unsettled_outcomes(all_events)) as outcomes:
            self.confirmed.append(outcomes.filter("status = 'confirmed'"))
            self.unmatched.rewrite(dates, outcomes.filter("status <> 'confirmed'"))

    def _reach(self, events: DataFrame) -> tuple[list[date], datetime, datetime]:
        """Return the date partitions and time bounds that may contain matches for `events`."""
        earliest, latest = (
            F.expr(_EVENT_TIME_EXPR) + F.lit(sign * self.max_delay) for sign in (-1, 1)
        )
        day = F.explode(F.sequence(F.to_date(earliest), F.to_date(latest)))
        bounds = events.select(
            *alias_columns(day=day, earliest=earliest, latest=latest)
        )
        return bounds.agg(
            F.collect_set("day"), F.min("earliest"), F.max("latest")
        ).first()

    def _unsettled_outcomes(self, events: DataFrame) -> DataFrame:
        """Recompute the status of all messages and reports, excluding stored confirmations."""
        messages = (
            events.filter("logged_at IS NOT NULL")
            .select(*MESSAGE_ID_FIELDS, "logged_at")
            .distinct()
        )
        reports = (
            events.filter("report_id IS NOT NULL")
            .groupBy(*MESSAGE_ID_FIELDS, "report_id", "reported_at")
            .agg(*alias_columns(settled="bool_or(status <=> 'confirmed')"))
        )
        is_on_time = micros_between("logged_at", "reported_at").between(
            0, micros(self.max_delay)
        )
        report_outcomes = (
            reports.join(messages, list(MESSAGE_ID_FIELDS), "left")
            .withColumn("logged_at", F.when(is_on_time, F.col("logged_at")))
            .withColumn(
                "status", F.expr("nvl2(logged_at, 'confirmed', 'not_in_topic')")
            )
        )
        confirmed_ids = (
            report_outcomes.filter("logged_at IS NOT NULL")
            .select(*MESSAGE_ID_FIELDS)
            .distinct()
        )
        unconfirmed = messages.join(
            confirmed_ids, list(MESSAGE_ID_FIELDS), "anti"
        ).withColumn("status", F.lit("unconfirmed"))
        pending_outcomes = report_outcomes.filter("NOT settled").drop("settled")
        return pending_outcomes.unionByName(unconfirmed, allowMissingColumns=True)
