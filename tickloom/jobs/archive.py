"""Jobs that write compacted or cleaned copies of the archive."""

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics.history import clean_history
from tickloom.functions.times import parse_timestamp
from tickloom.operators.projection import alias_columns
from tickloom.schemas import QUOTE_FIELDS, QUOTE_SCHEMA
from tickloom.sinks.tables import BatchTable, overwrite, save_table
from tickloom.sources.files import read_archive
from tickloom.storage import Location
from tickloom.transforms.quotes import filter_invalid_key_quotes

TARGET_FILE_BYTES = 256 * 1024 * 1024


def compact_archive(
    spark: SparkSession, source: str, target: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the archive at `source` into large files at `target`, partitioned by `quote_date`.

    Rows without a valid timestamp go to the null partition. The file count per date is estimated
    from the source's average row size. The copy's row count is validated before a manifest of its
    source files is written to mark it complete. Returns the compacted copy.
    """
    if Location(spark, source).overlaps(Location(spark, target)):
        raise ValueError("the compacted copy must lie apart from the archive")
    archive = read_archive(spark, source)
    quotes = archive.select(
        *QUOTE_FIELDS,
        *alias_columns(
            quote_date=parse_timestamp("timestamp").cast("date"),
            row_hash="xxhash64(_metadata.file_path, _metadata.row_index)",
        ),
    )
    date_key = F.expr("coalesce(cast(quote_date AS string), '')")
    row_counts = dict(quotes.groupBy(date_key).count().collect())
    total_rows = sum(row_counts.values())
    rows_per_file = max(
        1, total_rows * file_bytes // max(1, Location(spark, source).size())
    )
    file_counts = {
        date: math.ceil(count / rows_per_file) for date, count in row_counts.items()
    }

    multi_file_json = json.dumps(
        {date: count for date, count in file_counts.items() if count > 1}
    )
    num_files = F.from_json(F.lit(multi_file_json), "map<string, bigint>")[date_key]
    file_no = F.pmod("row_hash", F.coalesce(num_files, F.lit(1)))
    salted = quotes.withColumn("file_no", file_no).drop("row_hash")
    shuffled = salted.repartition(
        max(1, sum(file_counts.values())), "quote_date", "file_no"
    )
    overwrite(
        shuffled.drop("file_no"),
        target,
        partitionBy="quote_date",
        maxRecordsPerFile=rows_per_file,
    )

    compacted = spark.read.schema(f"{QUOTE_SCHEMA}, quote_date date").parquet(target)
    if (written := compacted.count()) != total_rows:
        raise RuntimeError(
            f"compaction wrote {written} rows, but the archive has {total_rows}"
        )
    _compaction_manifest(spark, target).append(
        archive.select("_metadata.file_name").distinct(), 0
    )
    return compacted


def read_with_compacted(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read the compacted copy at `target` plus any files committed to `source` since compaction.

    Falls back to `source` if there is no complete copy. Already compacted files are not opened.
    """
    manifest = _compaction_manifest(spark, target)
    if not manifest.has_batch(0):
        return read_archive(spark, source)
    committed = spark.read.load(source, "binaryFile").select(
        "path", "_metadata.file_name"
    )
    new_paths = [
        row.path
        for row in committed.join(manifest.read(), "file_name", "anti").collect()
    ]
    reader = spark.read.schema(QUOTE_SCHEMA)
    return (
        reader.parquet(target).select(*QUOTE_FIELDS).union(reader.parquet(*new_paths))
    )


def write_clean_history(
    archive: DataFrame, path: str, quarantine_path: str
) -> DataFrame:
    """Write one row per asset and timestamp, quarantining rows with no symbol or timestamp."""
    overwrite(filter_invalid_key_quotes(archive), quarantine_path)
    return save_table(clean_history(archive), path)


def _compaction_manifest(spark: SparkSession, target: str) -> BatchTable:
    return BatchTable(spark, f"{target}/_covers/files", "file_name string")
