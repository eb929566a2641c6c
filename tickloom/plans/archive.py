"""Data quality checks, maintenance jobs and derived history tables for the quote archive."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import archive_quality, history, sketches
from tickloom.functions.times import parse_duration
from tickloom.jobs.archive import (
    TARGET_FILE_BYTES,
    compact_archive,
    write_clean_history,
)
from tickloom.sinks.tables import save_table
from tickloom.sources.tables import Tables, archive_path, read_table
from tickloom.storage import new_scratch_path


def quote_rule_violations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count data quality violations per asset and rule.

    The archive is not validated on write, so supply may exceed its maximum, or market cap may not
    equal price times supply. A row counts as `checked` if the rule's inputs are finite.
    """
    return archive_quality.rule_violations(read_table(spark, tables, "quote_archive"))


def symbol_variants(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find whitespace and case variants of symbols, which fragment an asset's history.

    Returns one row per variant, with the canonical symbol to map it to in `usual_symbol`.
    """
    return archive_quality.symbol_variants(read_table(spark, tables, "quote_archive"))


def feed_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the daily fraction of the feed's active minutes in which each asset was quoted.

    Minutes with no quotes at all are excluded, so feed-wide outages do not lower coverage. Between
    an asset's first and last quote, a day on which it has no quotes has coverage 0.
    """
    return archive_quality.feed_coverage(read_table(spark, tables, "quote_archive"))


def feed_gaps(
    spark: SparkSession, tables: Tables, *, longer_than: str = "2h"
) -> DataFrame:
    """Find gaps in each asset's history, over which its statistics are unreliable.

    Returns one row per gap between consecutive timed quotes that exceeds `longer_than`, with the
    number of missed one-minute polls.
    """
    archive_df = read_table(spark, tables, "quote_archive")
    return archive_quality.feed_gaps(archive_df, parse_duration(longer_than))


def frozen_prices(
    spark: SparkSession, tables: Tables, *, min_quotes: int = 3, min_span: str = "1h"
) -> DataFrame:
    """Find periods in which the source kept reporting the same price.

    Row count checks alone cannot detect a stale source. Returns one row per long run of identical
    prices; pegged assets are also reported.
    """
    archive_df = read_table(spark, tables, "quote_archive")
    return archive_quality.frozen_prices(
        archive_df, min_quotes, parse_duration(min_span)
    )


def price_spikes(
    spark: SparkSession, tables: Tables, *, factor: float = 1.25
) -> DataFrame:
    """Detect isolated price outliers.

    Each price is compared with the rolling median of itself and five prices on either side. A
    sustained move also shifts the median, so it is not reported.
    """
    return archive_quality.price_spikes(
        read_table(spark, tables, "quote_archive"), factor=factor
    )


def change_24h_check(
    spark: SparkSession, tables: Tables, *, tolerance: float = 1.0
) -> DataFrame:
    """Recompute each quote's 24-hour change and compare it with the source's reported value.

    The reported value is not validated elsewhere. The baseline is the latest price 24 to 25 hours
    earlier, and `deviates` is true if the changes differ by over `tolerance` percentage points.
    """
    archive_df = read_table(spark, tables, "quote_archive")
    return archive_quality.change_24h_check(archive_df, tolerance=tolerance)


def archive_compaction(
    spark: SparkSession, tables: Tables, *, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the archive into a few files per date and return the compacted copy.

    The stream writes small files in every micro-batch, which slows down scans. The copy has all
    rows unchanged, plus `quote_date`, which is null for rows without a valid timestamp.
    """
    source_path = archive_path(spark, tables)
    target_path = new_scratch_path(spark, "compacted")
    return compact_archive(spark, source_path, target_path, file_bytes)


def archive_dedup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write and return a deduplicated history with one row per asset and timestamp.

    Resent messages would otherwise be double-counted. When `versions` conflict, the entire row with
    the highest price is kept, and `copies` is the number of archived rows it represents.
    """
    archive_df = read_table(spark, tables, "quote_archive")
    output_dir = new_scratch_path(spark, "clean-history")
    return write_clean_history(
        archive_df, f"{output_dir}/history", f"{output_dir}/set-aside"
    )


def asset_directory(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write and return the dimension table of polled assets.

    Messages contain only an asset's ID. This table holds its latest ticker, name and link for
    display, its first and last listing times, and its number of distinct `names`.
    """
    directory_df = history.asset_directory(read_table(spark, tables, "asset_polls"))
    return save_table(directory_df, new_scratch_path(spark, "asset-directory"))


def supply_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write and return each asset's supply history as an SCD Type 2 table.

    Supply values rarely change but are repeated in every quote. This keeps one numbered `version`
    per change, valid until the next one begins; `valid_to` is null for the current version.
    """
    history_df = history.supply_history(read_table(spark, tables, "quote_archive"))
    return save_table(history_df, new_scratch_path(spark, "supply-history"))


def rank_spells(spark: SparkSession, tables: Tables, *, top: int = 20) -> DataFrame:
    """Find when each asset entered and left the top ranks (the top 20 by default).

    Returns one row per continuous period, with its best rank; `left_at` is null if it is ongoing.
    """
    return history.rank_spells(read_table(spark, tables, "quote_archive"), top)


def approx_daily_distincts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate distinct quote and asset counts per day and trailing week.

    Together with the exact `archived_rows` count, this shows growth and the duplicate rate without
    shuffling any quotes. The estimates have a standard error below 1%.
    """
    return sketches.daily_distincts(read_table(spark, tables, "quote_archive"))
