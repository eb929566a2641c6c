"""Live tables that accept arbitrarily late messages.

Without a watermark, Spark could never evict its streaming state. These jobs instead aggregate each
micro-batch and append it to a summary table, which is their only state.
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.times import (
    HOUR,
    MINUTE,
    date_spans,
    format_interval,
    period_no,
    period_start,
    time_literal,
)
from tickloom.operators.projection import alias_columns
from tickloom.operators.runs import with_session_no
from tickloom.schemas import (
    ARRIVAL_FIELDS,
    ARRIVAL_SCHEMA,
    NUMERIC_FIELDS,
    NUMERIC_SCHEMA,
    TIME_FIELDS,
)
from tickloom.sinks.summaries import SummaryTable
from tickloom.sinks.tables import PartitionedTable, Partitioning
from tickloom.streaming.job import StreamJob, for_each_batch
from tickloom.transforms.quotes import (
    QUOTE_KEY,
    priced_messages,
    filter_timestamped_quotes,
    with_parsed_quote,
)


@dataclass(frozen=True)
class LatestQuotes(StreamJob):
    """Maintains the latest quote for each asset, breaking ties by latest arrival."""

    name = "latest-quotes"

    @property
    def table(self) -> SummaryTable:
        schema = f"symbol string, quote_time timestamp_ntz, {ARRIVAL_SCHEMA}, {NUMERIC_SCHEMA}"
        path = self.folder(self.name)
        partitioning = Partitioning.by_hash("symbol")
        return SummaryTable(
            self.spark,
            path,
            schema,
            partitioning,
            _get_latest_quotes,
            self.compact_every,
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        quotes = filter_timestamped_quotes(with_parsed_quote(messages)).select(
            *QUOTE_KEY, *ARRIVAL_FIELDS, *NUMERIC_FIELDS
        )
        return for_each_batch(quotes, self.table.append)

    def read(self) -> DataFrame:
        return self.table.read().drop(*ARRIVAL_FIELDS)


@dataclass(frozen=True)
class SlidingStats(StreamJob):
    """Computes the count, mean, low and high of each asset's prices in windows sliding by `step`."""

    width: timedelta = HOUR
    step: timedelta = 15 * MINUTE

    name = "sliding-stats"

    def __post_init__(self):
        if self.width % self.step:
            raise ValueError("the window's width must be a multiple of its step")

    @property
    def table(self) -> SummaryTable:
        schema = (
            "symbol string, window_start timestamp_ntz, "
            "messages bigint, total double, low double, high double"
        )
        path = self.folder(self.name)
        partitioning = Partitioning.by_date("window_start")
        return SummaryTable(
            self.spark,
            path,
            schema,
            partitioning,
            _merge_window_stats,
            self.compact_every,
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        message_stats = priced_messages(messages).select(
            "symbol",
            period_start("quote_time", self.step).alias("window_start"),
            *alias_columns(
                messages="1L", total="priceUsd", low="priceUsd", high="priceUsd"
            ),
        )
        return for_each_batch(message_stats, self._add)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "symbol",
            "window_start",
            "messages",
            "total / messages AS mean_price",
            "low",
            "high",
        )

    def _add(self, message_stats: DataFrame, batch_id: int) -> None:
        """Pre-aggregate by step, then expand only those aggregates into the overlapping windows."""
        window = F.window(
            "window_start", format_interval(self.width), format_interval(self.step)
        )
        window_stats = (
            _merge_window_stats(message_stats)
            .withColumn("window", window)
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )
        self.table.append(window_stats, batch_id)


@dataclass(frozen=True)
class FeedSessions(StreamJob):
    """Sessionizes each asset's quotes, starting a new session when they are more than `gap` apart.

    Sessions are partitioned by end date. Compaction rewrites only the partitions of new quotes and
    their neighboring sessions, even if a quote is years late.
    """

    gap: timedelta = 5 * MINUTE

    name = "feed-sessions"

    @property
    def table(self) -> SummaryTable:
        schema = "symbol string, session_start timestamp_ntz, session_end timestamp_ntz, messages bigint"
        path = self.folder(self.name)
        partitioning = Partitioning.by_date("session_end")
        return SummaryTable(
            self.spark,
            path,
            schema,
            partitioning,
            self._joined,
            self.compact_every,
            self._dates_near,
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        quotes = filter_timestamped_quotes(
            with_parsed_quote(messages, TIME_FIELDS)
        ).select(*QUOTE_KEY)
        return for_each_batch(quotes, self._add)

    def read(self) -> DataFrame:
        return self.table.read()

    def _add(self, quotes: DataFrame, batch_id: int) -> None:
        """Append one partial session per `gap`-sized bucket, whose quotes always share a session."""
        aggregations = alias_columns(
            session_start="min(quote_time)",
            session_end="max(quote_time)",
            messages="count(*)",
        )
        period = period_no("quote_time", self.gap).alias("period_no")
        self.table.append(
            quotes.groupBy("symbol", period).agg(*aggregations).drop("period_no"),
            batch_id,
        )

    def _dates_near(
        self, table: PartitionedTable, new_sessions: DataFrame
    ) -> list[date]:
        """Return the end-date partitions of stored sessions that may merge with `new_sessions`."""
        dates_expr = (
            "explode(sequence(date(session_start), date(session_end))) AS session_end"
        )
        gap, overlap_conditions = F.lit(self.gap), []
        for start_date, end_date in date_spans(
            table.partitions_of(new_sessions.selectExpr(dates_expr))
        ):
            earliest = time_literal(datetime.combine(start_date, time.min)) - gap
            latest = time_literal(datetime.combine(end_date, time.max)) + gap
            overlap_conditions.append(
                (F.col("session_end") >= earliest) & (F.col("session_start") <= latest)
            )
        return table.partitions_of(table.read().filter(reduce(or_, overlap_conditions)))

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions that overlap or are at most `gap` apart."""
        aggregations = alias_columns(
            session_start="min(session_start)",
            session_end="max(session_end)",
            messages="sum(messages)",
        )
        sessionized = with_session_no(
            partial_sessions, ["symbol"], "session_start", "session_end", self.gap
        )
        return (
            sessionized.groupBy("symbol", "session_no")
            .agg(*aggregations)
            .drop("session_no")
        )


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    latest_quote = F.max(
        F.struct("quote_time", *ARRIVAL_FIELDS, *NUMERIC_FIELDS)
    ).alias("quote")
    return quotes.groupBy("symbol").agg(latest_quote).select("symbol", "quote.*")


def _merge_window_stats(stats: DataFrame) -> DataFrame:
    return stats.groupBy("symbol", "window_start").agg(
        *alias_columns(
            messages="sum(messages)",
            total="sum(total)",
            low="min(low)",
            high="max(high)",
        )
    )
