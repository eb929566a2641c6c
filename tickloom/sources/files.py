"""Batch and streaming file readers with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import QUOTE_SCHEMA
from tickloom.storage import Location


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived quotes, ignoring files that the archiving stream never committed.

    A missing archive raises an error, so that a mistyped path cannot empty downstream tables.
    """
    return spark.read.schema(QUOTE_SCHEMA).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if it does not exist yet."""
    paths = [path] if Location(spark, path).exists() else []
    return spark.read.schema(schema).parquet(*paths)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    max_files: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream a directory or a single file, reading at most `max_files` files per trigger."""
    if Location(spark, path).is_file():
        # The file source treats a plain path as a directory, so match a single file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    if max_files:
        options["maxFilesPerTrigger"] = str(max_files)
    return spark.readStream.load(path, file_format, schema, **options)
