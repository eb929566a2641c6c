"""Health metrics for polling, publishing and the topic, and message data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import ingest_health, message_quality, sketches
from tickloom.functions.times import parse_duration
from tickloom.sources.tables import Tables, read_table


def poll_health(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report failed and unusable polls and the longest polling gap per producer and hour.

    The publisher skips bad polls, so they are not visible downstream. A poll is `failed` unless its
    status is 200, and `unusable` if it succeeded but its body contains no asset array.
    """
    return ingest_health.poll_health(read_table(spark, tables, "asset_polls"))


def delivery_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count delivered and failed sends per producer and hour, with the most frequent error.

    Failures limited to one producer suggest a producer issue; failures across all producers suggest
    a broker issue.
    """
    return ingest_health.delivery_counts(read_table(spark, tables, "delivery_reports"))


def topic_partition_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Audit each partition for missing offsets, key skew and invalid keys.

    `missing_offsets` counts lost messages and `gaps` counts the missing offset ranges. Null or
    mismatched keys route an asset's quotes to other partitions, which breaks their ordering.
    """
    return ingest_health.partition_audit(read_table(spark, tables, "quote_messages"))


def ingest_lag(
    spark: SparkSession, tables: Tables, *, late_after: str = "10m"
) -> DataFrame:
    """Measure the lag from event time to broker timestamp per ingestion hour.

    Percentiles are exact and in microseconds. `early` messages were logged before their event time,
    which indicates clock skew.
    """
    messages = read_table(spark, tables, "quote_messages")
    return ingest_health.ingest_lag(messages, parse_duration(late_after))


def lateness_tradeoff(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare daily data loss under lateness thresholds from ten seconds to one day.

    A low threshold keeps streaming state small but excludes more data. `set_aside` counts excluded
    messages, and `quotes_lost` counts quotes with no on-time message.
    """
    return ingest_health.lateness_tradeoff(read_table(spark, tables, "quote_messages"))


def message_resends(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report resent quotes, resends with a different price and the longest resend delay per hour.

    The longest delay determines how long deduplication state must be retained.
    """
    return ingest_health.message_resends(read_table(spark, tables, "quote_messages"))


def producer_clocks(
    spark: SparkSession, tables: Tables, *, leeway: str = "10m"
) -> DataFrame:
    """Measure each producer's clock skew relative to the broker per day.

    Clock skew gives valid prices incorrect timestamps. Messages are attributed to producers by
    joining to the delivery reports.
    """
    messages = read_table(spark, tables, "quote_messages")
    reports = read_table(spark, tables, "delivery_reports")
    return ingest_health.producer_clocks(messages, reports, parse_duration(leeway))


def heavy_keys(
    spark: SparkSession, tables: Tables, *, min_share: float = 0.015
) -> DataFrame:
    """Return the topic's hot keys with approximate message counts.

    Messages with the same key share a partition, so hot keys cause partition skew. Counts come from
    a sketch, with an error below 0.1% of all keyed messages.
    """
    return sketches.heavy_keys(read_table(spark, tables, "quote_messages"), min_share)


def field_quality_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count missing, null, unparseable and non-finite values per day and field.

    The first three all become null after casting. This profile distinguishes them in well-formed
    messages, so an upstream change in number format is not mistaken for missing data.
    """
    return message_quality.field_quality(read_table(spark, tables, "quote_messages"))


def message_schema_drift(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the fields and JSON types observed in messages, and when each was first seen.

    Consumers silently ignore fields outside their schema. Rows where `declared` is false identify
    fields that producers have added, renamed or changed to another type.
    """
    return message_quality.schema_drift(read_table(spark, tables, "quote_messages"))
