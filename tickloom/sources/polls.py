"""Readers for the landing directory of quote service responses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import from_instant
from tickloom.operators.projection import alias_columns
from tickloom.schemas import POLL_SCHEMA
from tickloom.sources.files import stream_files


@dataclass(frozen=True)
class PollRecords:
    """Polls recorded by a poller with an ID, timestamp and status, as Parquet or JSON Lines."""

    path: str
    file_format: str = "parquet"
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self.path, self.file_format, POLL_SCHEMA)

    def stream(self, spark: SparkSession) -> DataFrame:
        max_files = self.max_files_per_batch
        return stream_files(spark, self.path, POLL_SCHEMA, self.file_format, max_files)


@dataclass(frozen=True)
class PollSnapshots:
    """Raw responses saved one per file, so that any download tool can act as the poller.

    Each file is one successful poll, identified by its path and timestamped by its modification
    time. Move a file into the directory only after it has been fully written.
    """

    path: str
    max_files_per_batch: int | None = None
    producer_id: int = 0

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_polls(spark.read.text(self.path, wholetext=True))

    def stream(self, spark: SparkSession) -> DataFrame:
        max_files = self.max_files_per_batch
        files = stream_files(
            spark, self.path, "value string", "text", max_files, wholetext="true"
        )
        return self._as_polls(files)

    def _as_polls(self, files: DataFrame) -> DataFrame:
        return files.select(
            *alias_columns(
                poll_id="xxhash64(_metadata.file_path)",
                producer_id=f"bigint({self.producer_id})",
                polled_at=from_instant("_metadata.file_modification_time"),
                status="200",
                body="value",
            )
        )


PollSource = PollRecords | PollSnapshots
