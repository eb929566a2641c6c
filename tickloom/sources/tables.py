"""Read query input tables by name, from a directory of Parquet tables or from a deployment."""

from dataclasses import dataclass
from datetime import datetime
from os import PathLike, fspath
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.functions.times import in_range
from tickloom.sources.files import stream_files

TABLE_SCHEMAS = {
    "asset_polls": schemas.POLL_SCHEMA,
    "dashboard_panels": schemas.PANEL_SCHEMA,
    "delivery_reports": schemas.REPORT_SCHEMA,
    "panel_views": schemas.VIEW_SCHEMA,
    "quote_archive": schemas.QUOTE_SCHEMA,
    "quote_messages": schemas.MESSAGE_SCHEMA,
    "quote_points": schemas.POINT_SCHEMA,
}


class TableSource(Protocol):
    """Provides each table in `TABLE_SCHEMAS` with its declared schema."""

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the current contents of a table."""

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        """Stream an append-only table from the beginning."""

    def read_points(
        self, spark: SparkSession, start: datetime, stop: datetime
    ) -> DataFrame:
        """Read the `quote_points` in [`start`, `stop`)."""

    def archive_path(self, spark: SparkSession) -> str:
        """Return the path of `quote_archive`, for jobs that operate on its files."""

    def topic_name(self, spark: SparkSession) -> str:
        """Return the name of the topic that these tables belong to."""

    def measurement(self, spark: SparkSession) -> str:
        """Return the measurement name of the topic's points."""


@dataclass(frozen=True)
class TableFolder:
    """A directory that stores each table as `<name>.parquet`, either a file or a subdirectory."""

    path: str

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path_of(name))

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        return stream_files(spark, self.path_of(name), TABLE_SCHEMAS[name])

    def read_points(
        self, spark: SparkSession, start: datetime, stop: datetime
    ) -> DataFrame:
        return self.read(spark, "quote_points").filter(
            in_range("point_time", start, stop)
        )

    def archive_path(self, spark: SparkSession) -> str:
        return self.path_of("quote_archive")

    def topic_name(self, spark: SparkSession) -> str:
        """Read the topic name from a single row, since all messages share the same topic."""
        message = self.read(spark, "quote_messages").select("topic").first()
        return message.topic if message else schemas.TOPIC

    def measurement(self, spark: SparkSession) -> str:
        return schemas.get_default_measurement(self.topic_name(spark))

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"


# The input type of every query. A plain path is treated as a `TableFolder`.
Tables = str | PathLike | TableSource


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read the current contents of the named table."""
    return _resolve_source(tables).read(spark, name)


def stream_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Stream the named table from the beginning."""
    return _resolve_source(tables).stream(spark, name)


def read_points(
    spark: SparkSession, tables: Tables, start: datetime, stop: datetime
) -> DataFrame:
    """Read the points in a time range. A point store scans only the matching date partitions."""
    return _resolve_source(tables).read_points(spark, start, stop)


def archive_path(spark: SparkSession, tables: Tables) -> str:
    """Return the path of the archive file or directory."""
    return _resolve_source(tables).archive_path(spark)


def topic_name(spark: SparkSession, tables: Tables, override: str = "") -> str:
    """Return `override` if set, otherwise the table source's topic name."""
    return override or _resolve_source(tables).topic_name(spark)


def resolve_measurement_name(
    spark: SparkSession, tables: Tables, override: str = ""
) -> str:
    """Return `override` if set, otherwise the table source's measurement name."""
    return override or _resolve_source(tables).measurement(spark)


def _resolve_source(tables: Tables) -> TableSource:
    return TableFolder(fspath(tables)) if isinstance(tables, str | PathLike) else tables
