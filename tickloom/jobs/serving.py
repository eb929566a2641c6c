"""Serving layer jobs that build document collections from the archive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.analytics.bars import daily_documents
from tickloom.schemas import QUOTE_SCHEMA
from tickloom.sinks.collection import Collection, FolderCollection
from tickloom.sinks.tables import Partitioning
from tickloom.sources.files import read_archive
from tickloom.streaming.job import AVAILABLE_NOW_TRIGGER, StreamJob


def refresh_collection(
    spark: SparkSession, archive_path: str, collection: Collection
) -> DataFrame:
    """Overwrite the collection with one document per archived row, and return its contents."""
    collection.replace(read_archive(spark, archive_path))
    return collection.read(spark, QUOTE_SCHEMA)


@dataclass(frozen=True)
class IncrementalRefresh(StreamJob):
    """Appends rows from archive files added since the last run, tagged with this run's number."""

    collection: Collection
    run_no: int

    name = "incremental-refresh"
    default_trigger = AVAILABLE_NOW_TRIGGER

    def numbered_outputs(self) -> list[str]:
        return (
            [self.collection.path]
            if isinstance(self.collection, FolderCollection)
            else []
        )

    def writer(self, archive_stream: DataFrame) -> DataStreamWriter:
        row_id = F.expr("concat(_metadata.file_name, ':', _metadata.row_index)")
        documents = archive_stream.withColumn("run_no", F.lit(self.run_no))
        return self.collection.appender(documents, row_id)

    def read(self) -> DataFrame:
        return self.collection.read(self.spark, f"{QUOTE_SCHEMA}, run_no int")


def publish_daily_documents(archive: DataFrame, collection: Collection) -> DataFrame:
    """Upsert one nested document per asset and day, and return the collection's contents."""
    documents = daily_documents(archive)
    collection.upsert(documents, "doc_id", Partitioning.by_date("day"))
    return collection.read(archive.sparkSession, documents.schema.toDDL())
