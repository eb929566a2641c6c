"""Entry points for the publishing, speed, archive and serving layers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.layers import merged_prices
from tickloom.functions.json_text import decode_utf8_lossy
from tickloom.jobs.all_layers import run_all_layers
from tickloom.jobs.serving import publish_daily_documents, refresh_collection
from tickloom.operators.projection import alias_columns
from tickloom.plans.defaults import POLLS_END
from tickloom.schemas import MESSAGE_ID_FIELDS, PRICE_FIELDS, QUOTE_FIELDS
from tickloom.sinks.collection import FolderCollection
from tickloom.sources.tables import (
    Tables,
    archive_path,
    resolve_measurement_name,
    read_table,
    stream_table,
    topic_name,
)
from tickloom.sources.topic import FolderTopic, KeyPartitioner
from tickloom.storage import new_scratch_path
from tickloom.streaming.archiver import Archiver
from tickloom.streaming.monitoring import DebugView, Quarantine
from tickloom.streaming.publisher import Publisher
from tickloom.streaming.replay import ArchiveReplay
from tickloom.streaming.speed_layer import SpeedLayer
from tickloom.transforms.polls import SENDER_COLUMNS
from tickloom.transforms.quotes import with_json_fields, with_parsed_quote
from tickloom.transforms.rejects import recover_quotes, with_rejection_reason


def publish_quotes_job(
    spark: SparkSession, tables: Tables, *, topic: str = ""
) -> DataFrame:
    """Publish the landed polls and return the resulting topic messages.

    This is where quotes enter the pipeline. Each asset in a successful poll becomes one JSON
    message, keyed by asset ID and timestamped with the poll time. Failed and duplicate polls are
    skipped. Returns one row per message, with its key and ten fields as strings.
    """
    work_dir = new_scratch_path(spark, "publisher")
    target = FolderTopic(f"{work_dir}/topic", topic_name(spark, tables, topic))
    published = Publisher(spark, work_dir, target).catch_up(
        stream_table(spark, tables, "asset_polls")
    )
    message_key = decode_utf8_lossy("key").alias("message_key")
    return with_json_fields(published).select("topic", message_key, *QUOTE_FIELDS)


def delivery_report_job(
    spark: SparkSession,
    tables: Tables,
    *,
    partitions: int = 8,
    max_key_bytes: int = 200,
) -> DataFrame:
    """Publish the landed polls to a keyed topic and return a delivery report for each send.

    The topic rejects messages whose key is null or longer than `max_key_bytes`, and their reports
    contain an `error`. All other reports contain the message's partition and offset. The job fails
    unless the topic holds exactly the messages reported as delivered.
    """
    work_dir = new_scratch_path(spark, "reporting-publisher")
    partitioner = KeyPartitioner(partitions, max_key_bytes, keys_required=True)
    topic = FolderTopic(f"{work_dir}/topic", keyed=partitioner)
    publisher = Publisher(
        spark, work_dir, topic, reports_path=f"{work_dir}/delivery-reports"
    )
    publisher.catch_up(stream_table(spark, tables, "asset_polls"))
    publisher.verify_reports()
    return publisher.read_reports().select(
        *SENDER_COLUMNS,
        *alias_columns(message_key=decode_utf8_lossy("key"), delivered="error IS NULL"),
        *MESSAGE_ID_FIELDS,
        "error",
    )


def speed_layer_job(
    spark: SparkSession, tables: Tables, *, measurement: str = ""
) -> DataFrame:
    """Stream messages into an empty time-series store and return its points.

    Dashboards read these points seconds after a poll. Returns one row per symbol and timestamp,
    with all fields from the last message to arrive and missing numeric values filled with zero.
    Quotes with no timestamp fall back to the broker timestamp.
    """
    work_dir = new_scratch_path(spark, "speed-layer")
    job = SpeedLayer(
        spark, work_dir, resolve_measurement_name(spark, tables, measurement)
    )
    return job.catch_up(stream_table(spark, tables, "quote_messages"))


def archive_job(spark: SparkSession, tables: Tables, *, topic: str = "") -> DataFrame:
    """Stream messages into an empty archive and return its contents.

    The archive is the source of truth for rebuilding all other datasets, so nothing is filtered
    out: each message produces exactly one typed row, with nulls for unparseable values. The archive
    directory is named after the topic.
    """
    job = Archiver(
        spark, new_scratch_path(spark, "archiver"), topic_name(spark, tables, topic)
    )
    return job.catch_up(stream_table(spark, tables, "quote_messages"))


def collection_refresh_job(spark: SparkSession, tables: Tables) -> DataFrame:
    """Overwrite a document collection with the full archive and return its contents.

    Reporting tools read the collection rather than Parquet. Each archived row becomes one document
    with its ten fields unchanged.
    """
    collection = FolderCollection(new_scratch_path(spark, "collection"))
    return refresh_collection(spark, archive_path(spark, tables), collection)


def all_layers_job(
    spark: SparkSession, tables: Tables, *, now: datetime = POLLS_END
) -> DataFrame:
    """Run the polls through the full pipeline and return per-asset record counts for each layer.

    As an end-to-end check, `messages`, `archived` and `documents` are each counted in their own
    store and must match. `last_hour_points` and `last_price` are the dashboard values as of `now`.
    """
    work_dir = new_scratch_path(spark, "all-layers")
    return run_all_layers(
        stream_table(spark, tables, "asset_polls"),
        Publisher(spark, work_dir, FolderTopic(f"{work_dir}/topic")),
        Archiver(spark, work_dir),
        SpeedLayer(spark, work_dir),
        FolderCollection(f"{work_dir}/collection"),
        now,
    )


def archive_replay_job(spark: SparkSession, tables: Tables) -> DataFrame:
    """Replay the archive's timestamped quotes to a topic and return the parsed messages.

    This backfills new consumers with history beyond the brokers' retention period. Returns one row
    per message, with its key and a typed quote identical to the archived one.
    """
    work_dir = new_scratch_path(spark, "replay")
    job = ArchiveReplay(spark, work_dir, FolderTopic(f"{work_dir}/topic"))
    replayed = job.catch_up(stream_table(spark, tables, "quote_archive"))
    return with_parsed_quote(replayed).select(
        decode_utf8_lossy("key").alias("message_key"), *QUOTE_FIELDS
    )


def parsed_messages(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each streamed message's key and ten fields as strings, before casting.

    Use this to inspect what the producer sent when a typed field is unexpectedly null.
    """
    job = DebugView(spark, new_scratch_path(spark, "debug-view"))
    return job.catch_up(stream_table(spark, tables, "quote_messages"))


def message_quarantine(spark: SparkSession, tables: Tables) -> DataFrame:
    """Validate streamed messages and return the quarantined ones with their rejection reasons.

    The archive stores a bad message as an untraceable row of nulls, while the quarantine keeps its
    raw payload. `reason` is the first match among 'empty', 'malformed', 'no_symbol', 'bad_time' and
    'bad_price'.
    """
    job = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    rejected = job.catch_up(stream_table(spark, tables, "quote_messages"))
    return rejected.selectExpr(
        *MESSAGE_ID_FIELDS, "reason", "octet_length(value) AS value_bytes"
    )


def message_salvage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Recover quotes with valid prices from messages that fail validation.

    A truncated message often has its symbol, timestamp and price intact, and a missing symbol can
    be taken from the key. Returns one row per recovered message, with its rejection `reason`.
    """
    quotes = with_parsed_quote(
        read_table(spark, tables, "quote_messages"), PRICE_FIELDS
    )
    rejected = with_rejection_reason(quotes).filter("reason IS NOT NULL")
    return recover_quotes(rejected.select(*MESSAGE_ID_FIELDS, "key", "value", "reason"))


def merged_serving_view(spark: SparkSession, tables: Tables) -> DataFrame:
    """Merge the archive and the topic's messages into a complete price history.

    The archive lags and the topic has limited retention, so neither is complete alone. Returns one
    row per symbol and timestamp. The last message to arrive on the topic takes precedence over the
    archive, and `found_in` indicates which sources contain the quote.
    """
    archive = read_table(spark, tables, "quote_archive")
    return merged_prices(archive, read_table(spark, tables, "quote_messages"))


def daily_symbol_documents(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write one nested document per asset and day to a collection and return its contents.

    This lets reports fetch a day in a single lookup. Each document contains the daily low, high and
    quote count, and a list of hourly closes.
    """
    collection = FolderCollection(new_scratch_path(spark, "daily-documents"))
    return publish_daily_documents(
        read_table(spark, tables, "quote_archive"), collection
    )
