"""Streaming jobs that enforce an allowed lateness.

A message is on time if it was logged within `lateness` before or after its quote time. This depends
only on the message. There is no watermark, so on-time messages are included regardless of processing
delay or partition lag. All other messages are routed to a side output with their raw bytes.
"""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.times import (
    HOUR,
    MINUTE,
    micros,
    micros_between,
    period_start,
    time_literal,
)
from tickloom.operators.projection import alias_columns
from tickloom.schemas import (
    ARRIVAL_FIELDS,
    MESSAGE_ID_SCHEMA,
    MESSAGE_SCHEMA,
    NUMERIC_FIELDS,
    NUMERIC_SCHEMA,
)
from tickloom.sinks.summaries import SummaryTable
from tickloom.sinks.tables import BatchTable, PartitionedTable, Partitioning
from tickloom.streaming.job import StreamJob, for_each_batch
from tickloom.transforms.quotes import (
    QUOTE_KEY,
    TIME_FIRST_KEY,
    priced_messages,
    filter_timestamped_quotes,
    with_parsed_quote,
)

ALLOWED_LATENESS = 10 * MINUTE


@dataclass(frozen=True)
class LateDataRoutingJob(StreamJob):
    """Parses each batch once and splits it into on-time quotes and a side output."""

    lateness: timedelta = ALLOWED_LATENESS

    @abstractmethod
    def _usable(self, messages: DataFrame) -> DataFrame:
        """Return the messages that are valid for this job, with parsed fields and `quote_time`."""

    @abstractmethod
    def _store(self, on_time_quotes: DataFrame, batch_id: int) -> None:
        """Write a batch of on-time quotes. Implementations must be idempotent."""

    @property
    def untimely(self) -> BatchTable:
        """The side output table of raw messages that were logged too early or too late."""
        return BatchTable(
            self.spark, self.folder(f"{self.name}-untimely"), MESSAGE_SCHEMA
        )

    def numbered_outputs(self) -> list[str]:
        return [self.folder(self.name), self.untimely.path]

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        is_on_time = F.abs(micros_between("quote_time", "logged_at")) <= micros(
            self.lateness
        )
        routing_columns = {
            "timely": is_on_time,
            "value": F.when(~is_on_time, F.col("value")),
        }
        return for_each_batch(
            self._usable(messages).withColumns(routing_columns), self._split
        )

    def _split(self, quotes: DataFrame, batch_id: int) -> None:
        side_output = quotes.filter("NOT timely").select(
            "key", "value", "topic", *ARRIVAL_FIELDS
        )
        self.untimely.append(side_output, batch_id)
        self._store(quotes.filter("timely"), batch_id)


@dataclass(frozen=True)
class Deduplicator(LateDataRoutingJob):
    """Deduplicates by symbol and time, keeping the earliest arrival in the first batch with that key.

    The output table is the only state. Each batch is checked only against stored quotes in its own
    time range, so older data is pruned: after six hours its files are not even listed.
    """

    name = "deduplicated"

    @property
    def table(self) -> PartitionedTable:
        schema = f"symbol string, quote_time timestamp_ntz, {MESSAGE_ID_SCHEMA}, {NUMERIC_SCHEMA}"
        path = self.folder(self.name)
        partitioning = Partitioning.by_quarter_day("quote_time")
        return PartitionedTable(
            self.spark, path, schema, partitioning, sorted_by=["quote_time"]
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _usable(self, messages: DataFrame) -> DataFrame:
        return filter_timestamped_quotes(with_parsed_quote(messages))

    def _store(self, on_time_quotes: DataFrame, batch_id: int) -> None:
        partition = F.expr(self.table.partitioning.expression)
        aggregations = (
            F.collect_set(partition),
            F.min("quote_time"),
            F.max("quote_time"),
        )
        partitions, *time_range = on_time_quotes.agg(*aggregations).first()
        if not partitions:
            return
        in_time_range = F.col("quote_time").between(*map(time_literal, time_range))
        existing = self.table.read_partitions(partitions).filter(in_time_range)
        first_arrival = F.min(F.struct(*ARRIVAL_FIELDS, *NUMERIC_FIELDS)).alias("first")
        deduplicated = (
            on_time_quotes.groupBy(*TIME_FIRST_KEY)
            .agg(first_arrival)
            .select(*QUOTE_KEY, "first.*")
        )
        self.table.append(
            deduplicated.join(existing, list(TIME_FIRST_KEY), "anti").drop("logged_at")
        )


@dataclass(frozen=True)
class HourlyBars(LateDataRoutingJob):
    """Maintains an OHLC bar per asset and clock hour, including hours still in progress."""

    name = "hourly-bars"

    @property
    def table(self) -> SummaryTable:
        schema = (
            "symbol string, bar_start timestamp_ntz, opened_at timestamp_ntz, open double, "
            "high double, low double, closed_at timestamp_ntz, close double, messages bigint"
        )
        path = self.folder(self.name)
        partitioning = Partitioning.by_date("bar_start")
        return SummaryTable(
            self.spark, path, schema, partitioning, _merge_bars, self.compact_every
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("opened_at", "closed_at")

    def _usable(self, messages: DataFrame) -> DataFrame:
        return priced_messages(messages)

    def _store(self, on_time_quotes: DataFrame, batch_id: int) -> None:
        partial_bars = on_time_quotes.select(
            "symbol",
            *alias_columns(bar_start=period_start("quote_time", HOUR), messages="1L"),
            *alias_columns(opened_at="quote_time", closed_at="quote_time"),
            *alias_columns(
                open="priceUsd", high="priceUsd", low="priceUsd", close="priceUsd"
            ),
        )
        self.table.append(partial_bars, batch_id)


def _merge_bars(bars: DataFrame) -> DataFrame:
    """Merge partial bars, breaking ties on the open or close time by highest price."""
    return bars.groupBy("symbol", "bar_start").agg(
        *alias_columns(
            opened_at="min(opened_at)",
            open="-min(struct(opened_at, -open AS negated)).negated",
            high="max(high)",
            low="min(low)",
            closed_at="max(closed_at)",
            close="max(struct(closed_at, close)).close",
            messages="sum(messages)",
        )
    )
