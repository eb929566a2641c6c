"""Deduplicated histories with one row per quote, per asset or per period of unchanged values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or_null, is_positive
from tickloom.operators.ordering import Ordering
from tickloom.operators.projection import alias_columns
from tickloom.operators.running import Running, with_running_aggregates
from tickloom.operators.runs import find_runs
from tickloom.schemas import NUMERIC_FIELDS
from tickloom.transforms.polls import explode_listings
from tickloom.transforms.quotes import (
    QUOTE_KEY,
    TIME_FIRST_KEY,
    preferred_version,
    filter_timestamped_quotes,
)
from tickloom.transforms.series import Slices, order_by_quote_time, apply_per_asset


def clean_history(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes by asset and time, counting the `copies` and distinct `versions` of each."""
    return (
        filter_timestamped_quotes(quotes)
        .groupBy(*QUOTE_KEY, *NUMERIC_FIELDS)
        .agg(*alias_columns(copies="count(*)"))
        .groupBy(*TIME_FIRST_KEY)
        .agg(
            *alias_columns(
                kept=preferred_version(), copies="sum(copies)", versions="count(*)"
            )
        )
        .select(
            *QUOTE_KEY,
            *[f"kept.{name}" for name in NUMERIC_FIELDS],
            "copies",
            "versions",
        )
    )


def asset_directory(polls: DataFrame) -> DataFrame:
    """Return each asset's latest ticker, name and explorer URL, and when and how often it was listed."""
    attributes = "asset.symbol AS ticker, asset.name, asset.explorer"
    return (
        explode_listings(polls, ["id", "symbol", "name", "explorer"])
        .filter("asset.id <> ''")
        .groupBy(
            *alias_columns(symbol="asset.id"),
            "poll_id",
            *alias_columns(listed_name="asset.name"),
        )
        .agg(
            *alias_columns(
                latest=f"max(struct(polled_at, poll_id, position, {attributes}))"
            )
        )
        .groupBy("symbol")
        .agg(
            *alias_columns(
                latest="max(latest)",
                first_seen="min(latest.polled_at)",
                polls="count(DISTINCT poll_id)",
                names="count(DISTINCT listed_name)",
            )
        )
        .selectExpr(
            "symbol",
            "latest.ticker",
            "latest.name",
            "latest.explorer",
            "first_seen",
            "latest.polled_at AS last_seen",
            "polls",
            "names",
        )
    )


def supply_history(quotes: DataFrame) -> DataFrame:
    """Build a versioned (SCD Type 2) history of each asset's supply and max supply."""
    supply_struct = F.struct("supply", finite_or_null("maxSupply").alias("maxSupply"))

    def build_supply_versions(timestamped: DataFrame, slices: Slices) -> DataFrame:
        supplies = (
            timestamped.filter(is_positive("supply"))
            .groupBy(*QUOTE_KEY)
            .agg(F.max(supply_struct).alias("figures"))
            .select(*QUOTE_KEY, "figures.*")
        )
        periods = find_runs(
            supplies, order_by_quote_time(slices), state=["supply", "maxSupply"]
        )
        ordering = Ordering.by_time(["symbol"], "run_start", slices)
        return with_running_aggregates(periods, ordering, version=Running.sum(F.lit(1)))

    return apply_per_asset(quotes, build_supply_versions).select(
        "symbol",
        *alias_columns(
            version="int(version)", valid_from="run_start", valid_to="next_start"
        ),
        "supply",
        "maxSupply",
    )


def rank_spells(quotes: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the entry time, exit time and best rank of each period an asset was in the `top_n`."""

    def find_rank_runs(timestamped: DataFrame, slices: Slices) -> DataFrame:
        ranks = (
            timestamped.filter("rank >= 1")
            .groupBy(*QUOTE_KEY)
            .agg(*alias_columns(rank="min(rank)"))
        )
        flagged = ranks.withColumn("in_top", F.col("rank") <= top_n)
        return find_runs(
            flagged, order_by_quote_time(slices), state=["in_top"], lowest=["rank"]
        )

    return (
        apply_per_asset(quotes, find_rank_runs)
        .filter("in_top")
        .select(
            "symbol",
            *alias_columns(entered_at="run_start", left_at="next_start"),
            *alias_columns(best_rank="rank", quotes="run_length"),
        )
    )
