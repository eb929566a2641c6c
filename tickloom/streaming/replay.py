"""Replay of archived quotes for consumers that missed them on the topic."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tickloom.operators.projection import alias_columns
from tickloom.sources.topic import Topic
from tickloom.streaming.job import AVAILABLE_NOW_TRIGGER, StreamJob
from tickloom.transforms.quotes import (
    to_messages,
    filter_quotes_between,
    filter_timestamped_quotes,
)


@dataclass(frozen=True)
class ArchiveReplay(StreamJob):
    """Republishes every archived quote that has a symbol and a timestamp, without a shuffle.

    Brokers retain messages for only days, so use this to backfill a new or repaired consumer.
    Each replay needs a dedicated `topic` that the archiver does not read; reruns publish only newly
    archived quotes. An optional `period` limits the replay to the range [start, end).
    """

    topic: Topic
    period: tuple[datetime, datetime] | None = None

    default_trigger = AVAILABLE_NOW_TRIGGER

    @property
    def name(self) -> str:
        return f"replay-to-{self.topic.name}"

    def numbered_outputs(self) -> list[str]:
        return self.topic.folders()

    def writer(self, archive_files: DataFrame) -> DataStreamWriter:
        id_columns = alias_columns(
            partition_no="xxhash64(_metadata.file_path)",
            offset_no="_metadata.row_index",
        )
        quotes_with_ids = archive_files.select("*", *id_columns)
        quotes = (
            filter_quotes_between(quotes_with_ids, *self.period)
            if self.period
            else filter_timestamped_quotes(quotes_with_ids)
        )
        messages = to_messages(quotes.withColumnRenamed("quote_time", "logged_at"))
        return messages.writeStream.foreachBatch(self.topic.send)

    def read(self) -> DataFrame:
        return self.topic.read(self.spark)
