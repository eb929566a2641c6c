"""The batch layer: every message is appended to the Parquet archive as a typed quote."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tickloom.schemas import TOPIC
from tickloom.sources.files import read_archive
from tickloom.streaming.job import StreamJob
from tickloom.transforms.quotes import typed_quotes


@dataclass(frozen=True)
class Archiver(StreamJob):
    """Appends quotes to a directory named after the topic, without a shuffle.

    The file sink's commit log provides exactly-once semantics.
    """

    topic_name: str = TOPIC

    name = "archive"

    @property
    def path(self) -> str:
        return self.folder(self.topic_name)

    def numbered_outputs(self) -> list[str]:
        return [self.path]

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            typed_quotes(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        return read_archive(self.spark, self.path)
