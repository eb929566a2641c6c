"""Bulk import and export of history as line protocol files for a time-series database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.line_protocol import fits_line_protocol, point_line
from tickloom.schemas import MEASUREMENT, POINT_COLUMNS
from tickloom.sinks.point_store import PointStore
from tickloom.sinks.tables import overwrite
from tickloom.storage import cached
from tickloom.transforms.lines import parse_lines
from tickloom.transforms.points import to_points
from tickloom.transforms.quotes import filter_timestamped_quotes


def export_points(points: DataFrame, path: str) -> DataFrame:
    """Write points to UTF-8 text files, one per line, and return the output as a `line` column."""
    overwrite(
        points.filter(fits_line_protocol("point_time")).select(point_line()),
        path,
        "text",
    )
    return _read_lines(points.sparkSession, path)


def export_archive(
    archive: DataFrame, path: str, measurement: str = MEASUREMENT
) -> DataFrame:
    """Export every archived quote that has a symbol and a timestamp, including duplicates."""
    return export_points(
        to_points(filter_timestamped_quotes(archive), measurement), path
    )


def import_points(
    spark: SparkSession, store: PointStore, path: str, quarantine_path: str
) -> None:
    """Merge the line protocol files at `path` into the store, quarantining non-point lines.

    Points written from messages are preserved. Files are unordered, so duplicate lines for a point
    resolve to the greatest one, which makes the import idempotent.
    """
    parsed = parse_lines(_read_lines(spark, path))
    with cached(parsed.withColumn("line", F.expr("if(is_point, NULL, line)"))) as lines:
        overwrite(lines.filter("NOT is_point").select("line"), quarantine_path, "text")
        store.merge(lines.filter("is_point").select(*POINT_COLUMNS))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).toDF("line")
