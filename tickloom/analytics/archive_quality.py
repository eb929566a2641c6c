"""Checks of archived quotes: impossible figures, outages, and stale or stray prices."""

import string
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or_null, is_finite, is_positive
from tickloom.functions.times import DAY, HOUR, MINUTE, micros, micros_between
from tickloom.operators.asof import asof_join
from tickloom.operators.neighbours import with_neighbours
from tickloom.operators.ordering import TimeSlices
from tickloom.operators.projection import alias_columns
from tickloom.operators.runs import find_runs
from tickloom.transforms.prices import deduplicate_prices
from tickloom.transforms.quotes import QUOTE_KEY, filter_timestamped_quotes
from tickloom.transforms.series import Slices, order_by_quote_time, apply_per_asset

# Each rule's name, the fields that must be finite to check it, and when it is broken.
QUOTE_RULES = {
    "price_not_positive": (["priceUsd"], "priceUsd <= 0"),
    "negative_volume": (["volumeUsd24Hr"], "volumeUsd24Hr < 0"),
    "rank_below_one": (["rank"], "rank < 1"),
    "supply_above_max": (["supply", "maxSupply"], "supply > maxSupply"),
    "cap_mismatch": (
        ["marketCapUsd", "priceUsd", "supply"],
        "abs(marketCapUsd - priceUsd * supply) > 0.01D * abs(marketCapUsd)",
    ),
}


def rule_violations(quotes: DataFrame) -> DataFrame:
    """Per asset and rule, how many rows could be checked and how many break the rule."""
    tallies = []
    for rule, (fields, broken) in QUOTE_RULES.items():
        checked = reduce(and_, map(is_finite, fields))
        counts = alias_columns(
            checked=F.count_if(checked), violations=F.count_if(checked & F.expr(broken))
        )
        tallies.append(F.struct(F.lit(rule).alias("rule"), *counts))
    return (
        quotes.filter("symbol <> ''")
        .groupBy("symbol")
        .agg(F.array(*tallies).alias("rules"))
        .selectExpr("symbol", "inline(rules)")
    )


def symbol_variants(quotes: DataFrame) -> DataFrame:
    """Symbols that differ from a more frequent one only in case or surrounding white space.

    Symbols compare exactly everywhere, so each such spelling splits rows off an asset's history.
    """
    spellings = (
        quotes.filter("symbol <> ''")
        .groupBy("symbol")
        .agg(*alias_columns(archived_rows="count(*)"))
        .withColumn("plain", F.lower(F.btrim("symbol", F.lit(string.whitespace))))
    )
    usual = spellings.groupBy("plain").agg(
        F.expr("min(struct(-archived_rows, symbol)).symbol AS usual_symbol"),
        F.max("archived_rows").alias("usual_rows"),
    )
    return (
        spellings.join(usual, "plain")
        .filter("symbol <> usual_symbol")
        .select("symbol", "archived_rows", "usual_symbol", "usual_rows")
    )


def feed_coverage(quotes: DataFrame) -> DataFrame:
    """Per asset and day, the share of the feed's live minutes in which the asset was quoted.

    A minute is live if any asset has a quote in it, so outages of the whole feed count against no
    asset. An asset has a row for every live day from its first quote to its last, even where it is
    missing altogether. The minutes of an hour are the bits of one number, which keeps the shuffle
    small, and the windows run over one row per day.
    """
    hours = (
        filter_timestamped_quotes(quotes)
        .groupBy(
            "symbol",
            *alias_columns(day="cast(quote_time AS date)", hour="hour(quote_time)"),
        )
        .agg(*alias_columns(minute_bits="bit_or(shiftleft(1L, minute(quote_time)))"))
    )
    live = (
        hours.groupBy("day", "hour")
        .agg(*alias_columns(minute_bits="bit_or(minute_bits)"))
        .groupBy("day")
        .agg(*alias_columns(live_minutes="sum(bit_count(minute_bits))"))
        .withColumn("day_no", F.row_number().over(Window.orderBy("day")))
    )
    next_quoted = F.lead("day_no").over(Window.partitionBy("symbol").orderBy("day_no"))
    until_next = F.sequence("day_no", F.coalesce(F.col("next_quoted") - 1, "day_no"))
    return (
        hours.groupBy("symbol", "day")
        .agg(*alias_columns(quoted="sum(bit_count(minute_bits))"))
        .join(live, "day")
        .withColumn("next_quoted", next_quoted)
        .select(
            "symbol", "quoted", F.posexplode(until_next).alias("days_later", "day_no")
        )
        .withColumn("minutes", F.expr("if(days_later = 0, quoted, 0)"))
        .join(live, "day_no")
        .selectExpr(
            "symbol",
            "day",
            "minutes",
            "live_minutes",
            "minutes / live_minutes coverage",
        )
    )


def feed_gaps(
    quotes: DataFrame,
    longer_than: timedelta = 2 * HOUR,
    poll_interval: timedelta = MINUTE,
) -> DataFrame:
    """The pauses between an asset's successive quotes that exceed `longer_than`.

    Such a pause cannot fit inside a period of that length, so the first and last time of each
    period is all that has to be shuffled.
    """
    ordering = order_by_quote_time(TimeSlices(longer_than))
    periods = (
        ordering.sliced(filter_timestamped_quotes(quotes))
        .groupBy(*ordering.slice_keys)
        .agg(*alias_columns(gap_end="min(quote_time)", last_time="max(quote_time)"))
    )
    return (
        periods.withColumn(
            "gap_start", F.lag("last_time").over(ordering.across_slices())
        )
        .withColumn("pause", micros_between("gap_start", "gap_end"))
        .filter(f"pause > {micros(longer_than)}")
        .selectExpr(
            "symbol",
            "gap_start",
            "gap_end",
            f"pause div {micros(poll_interval)} - 1 missed_polls",
        )
    )


def frozen_prices(
    quotes: DataFrame, min_quotes: int = 3, min_span: timedelta = HOUR
) -> DataFrame:
    """Runs of exactly equal prices that are at least `min_quotes` and `min_span` long."""

    def price_runs(timed: DataFrame, slices: Slices) -> DataFrame:
        return find_runs(
            deduplicate_prices(timed), order_by_quote_time(slices), state=["priceUsd"]
        )

    return (
        apply_per_asset(quotes, price_runs)
        .filter(f"run_length >= {min_quotes}")
        .filter(micros_between("run_start", "run_end") >= micros(min_span))
        .selectExpr(
            "symbol", "run_start", "run_end", "priceUsd", "run_length AS quotes"
        )
    )


def price_spikes(
    quotes: DataFrame, reach: int = 5, min_quotes: int = 5, factor: float = 1.25
) -> DataFrame:
    """Prices more than `factor` away from the median of up to `reach` quotes on either side."""

    def nearby(window: WindowSpec) -> dict[str, Column]:
        return {
            "nearby": F.collect_list("priceUsd").over(window.rowsBetween(-reach, reach))
        }

    def neighbourhoods(timed: DataFrame, slices: Slices) -> DataFrame:
        return with_neighbours(
            deduplicate_prices(timed), order_by_quote_time(slices), nearby, reach
        )

    lower = "nearby[int((size(nearby) - 1) div 2)]"
    upper = "nearby[int(size(nearby) div 2)]"
    # Most neighbourhoods are too narrow to hold a spike, and need not be sorted.
    is_wide = f"array_max(nearby) / array_min(nearby) >= {factor}D"
    return (
        apply_per_asset(quotes, neighbourhoods)
        .filter(f"size(nearby) >= {min_quotes} AND {is_wide}")
        .withColumn("nearby", F.sort_array("nearby"))
        .selectExpr(
            *QUOTE_KEY, "priceUsd", f"{lower} / 2 + {upper} / 2 AS local_median"
        )
        .selectExpr("*", "try_divide(priceUsd, local_median) AS ratio")
        .filter(f"ratio > {factor}D OR ratio < {1 / factor}D")
    )


def change_24h_check(
    quotes: DataFrame, base_leeway: timedelta = HOUR, tolerance: float = 1.0
) -> DataFrame:
    """Each quote's change since the latest quote a day earlier, next to the source's figure."""
    figures = alias_columns(
        priceUsd="max(priceUsd)",
        reported_percent=F.max(finite_or_null("changePercent24Hr")),
    )

    def with_base(timed: DataFrame, slices: Slices) -> DataFrame:
        prices = timed.filter(is_positive("priceUsd")).groupBy(*QUOTE_KEY).agg(*figures)
        probes = prices.withColumn("day_before", F.col("quote_time") - F.lit(DAY))
        # Both sides keep all columns, so that they share one scan and shuffle.
        bases = prices.toDF("symbol", "base_time", "base_price", "base_reported")
        slices = slices and slices.echoed(-DAY)
        return asof_join(
            probes, bases, ["symbol"], "day_before", "base_time", base_leeway, slices
        )

    return (
        apply_per_asset(quotes, with_base)
        .selectExpr(
            *QUOTE_KEY,
            "base_time",
            "100 * (priceUsd / base_price - 1) AS computed_percent",
            "reported_percent",
        )
        .selectExpr(
            "*", f"abs(computed_percent - reported_percent) > {tolerance}D AS deviates"
        )
    )
