"""Streaming tables and alerts. Each job runs until it has processed the topic's backlog.

A message is *on time* if it was logged no more than `lateness` before or after its event time.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import parse_duration
from tickloom.plans.defaults import SNAPSHOT_TIME
from tickloom.sources.tables import Tables, read_table, stream_table
from tickloom.storage import new_scratch_path
from tickloom.streaming.alerts import PriceJumps, RangeBreakouts
from tickloom.streaming.boards import FeedSessions, LatestQuotes, SlidingStats
from tickloom.streaming.delivery import DeliveryReconciler
from tickloom.streaming.timely import Deduplicator, HourlyBars


def stream_dedup(
    spark: SparkSession, tables: Tables, *, lateness: str = "10m"
) -> DataFrame:
    """Deduplicate quotes to prevent double counting, keeping the first on-time message for each.

    Later duplicates are dropped even if their values differ. Messages outside the lateness
    threshold go to a side output.
    """
    job = Deduplicator(
        spark, new_scratch_path(spark, "deduplicator"), parse_duration(lateness)
    )
    return job.catch_up(stream_table(spark, tables, "quote_messages"))


def stream_hourly_bars(
    spark: SparkSession, tables: Tables, *, lateness: str = "10m"
) -> DataFrame:
    """Aggregate on-time messages into hourly OHLC bars, including incomplete hours.

    The lateness threshold excludes stale and clock-skewed quotes, which go to a side output.
    """
    job = HourlyBars(
        spark, new_scratch_path(spark, "hourly-bars"), parse_duration(lateness)
    )
    return job.catch_up(stream_table(spark, tables, "quote_messages"))


def stream_sliding_stats(
    spark: SparkSession, tables: Tables, *, width: str = "1h", step: str = "15m"
) -> DataFrame:
    """Compute price statistics over sliding windows of length `width` that start every `step`.

    Returns one row per asset and window, with count, mean, low and high. Every message with a valid
    price updates the windows containing its event time, however late it arrives.
    """
    work_dir = new_scratch_path(spark, "sliding-stats")
    job = SlidingStats(spark, work_dir, parse_duration(width), parse_duration(step))
    return job.catch_up(stream_table(spark, tables, "quote_messages"))


def stream_latest_quotes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the latest quote per asset for a ticker board.

    Quotes are ordered by event time, so a late message never overwrites a newer quote.
    """
    job = LatestQuotes(spark, new_scratch_path(spark, "latest-quotes"))
    return job.catch_up(stream_table(spark, tables, "quote_messages"))


def stream_price_jumps(
    spark: SparkSession, tables: Tables, *, percent: float = 3.0
) -> DataFrame:
    """Alert on price moves of at least `percent` (3% by default) between consecutive quotes.

    Only quotes with a later event time than all of the asset's earlier arrivals are considered, so
    duplicate and out-of-order messages do not trigger false alerts.
    """
    job = PriceJumps(spark, new_scratch_path(spark, "price-jumps"), percent)
    return job.catch_up(stream_table(spark, tables, "quote_messages"))


def stream_feed_sessions(
    spark: SparkSession, tables: Tables, *, gap: str = "5m"
) -> DataFrame:
    """Sessionize each asset's feed into periods of continuous activity.

    Inactivity longer than `gap` ends a session, and a late message may merge two sessions. Open
    sessions are included.
    """
    job = FeedSessions(
        spark, new_scratch_path(spark, "feed-sessions"), parse_duration(gap)
    )
    return job.catch_up(stream_table(spark, tables, "quote_messages"))


def stream_range_breakouts(
    spark: SparkSession, tables: Tables, *, since: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Detect live prices outside the asset's archived range for the week before `since`.

    Returns one row per breakout message, with the `bound` it crossed. The range is never updated.
    """
    archive = read_table(spark, tables, "quote_archive")
    job = RangeBreakouts(spark, new_scratch_path(spark, "breakouts"), archive, since)
    return job.catch_up(stream_table(spark, tables, "quote_messages"))


def stream_delivery_match(
    spark: SparkSession, tables: Tables, *, max_delay: str = "10m"
) -> DataFrame:
    """Reconcile delivery reports with the topic to find lost and unconfirmed messages.

    A message is 'confirmed' if its report follows within `max_delay`, and 'unconfirmed' otherwise.
    A successful delivery report with no matching message is 'not_in_topic'.
    """
    messages = stream_table(spark, tables, "quote_messages")
    reports = stream_table(spark, tables, "delivery_reports")
    job = DeliveryReconciler(
        spark, new_scratch_path(spark, "deliveries"), parse_duration(max_delay)
    )
    return job.catch_up(messages, reports)
