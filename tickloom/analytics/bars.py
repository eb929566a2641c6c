"""Price resampling: OHLC bars, an hourly grid, time-weighted averages and daily documents."""

from collections.abc import Mapping
from datetime import timedelta
from math import lcm

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    micros,
    micros_between,
    period_from_no,
    period_no,
    period_start,
    parse_timestamp,
)
from tickloom.operators.neighbours import with_neighbours
from tickloom.operators.ordering import shuffled
from tickloom.operators.projection import alias_columns
from tickloom.operators.skew import estimate_period_skew
from tickloom.transforms.prices import deduplicate_prices, build_price_series
from tickloom.transforms.quotes import filter_priced_quotes
from tickloom.transforms.series import Slices, order_by_quote_time, apply_per_asset

BAR_SIZES = {"1m": MINUTE, "1h": HOUR, "1d": DAY}


def price_bars(prices: DataFrame, *period_cols: Column | str) -> DataFrame:
    """Aggregate a price series into OHLC bars, grouped by symbol and `period_cols`."""
    return prices.groupBy("symbol", *period_cols).agg(
        *alias_columns(
            open="min_by(priceUsd, quote_time)",
            high="max(priceUsd)",
            low="min(priceUsd)",
            close="max_by(priceUsd, quote_time)",
            quotes="count(*)",
        )
    )


def ohlc_bars(
    quotes: DataFrame, sizes: Mapping[str, timedelta] = BAR_SIZES
) -> DataFrame:
    """Build OHLC bars for all `sizes`. Volume is omitted, as the source reports a rolling total.

    Most short bars hold a single quote, so partial aggregation would increase the shuffle size.
    Instead, prices are repartitioned by asset and span: the shortest period that no bar crosses,
    by default a day. Only skewed assets, too large for one task per span, shuffle partial bars.
    """
    bar_periods = [
        F.struct(
            *alias_columns(
                bar_size=F.lit(label), bar_start=period_start("quote_time", width)
            )
        )
        for label, width in sizes.items()
    ]

    def aggregate_bars(prices: DataFrame, *partition_cols: str) -> DataFrame:
        exploded_prices = prices.select("*", F.inline(F.array(*bar_periods)))
        return price_bars(
            exploded_prices, *partition_cols, "bar_size", "bar_start"
        ).drop(*partition_cols)

    span = lcm(*map(micros, sizes.values())) * MICROSECOND
    skewed_symbols, num_partitions = estimate_period_skew(
        quotes, "symbol", parse_timestamp("timestamp"), span
    )
    is_skewed = F.col("symbol").isin(skewed_symbols)
    span_no = period_no("quote_time", span)
    prices = build_price_series(quotes.filter(~is_skewed)).withColumn(
        "span_no", span_no
    )
    non_skewed_bars = aggregate_bars(
        shuffled(prices, ["symbol", "span_no"], num_partitions), "span_no"
    )
    if not skewed_symbols:
        return non_skewed_bars
    return non_skewed_bars.unionByName(
        aggregate_bars(build_price_series(quotes.filter(is_skewed)))
    )


def daily_bars(prices: DataFrame) -> DataFrame:
    """Aggregate a price series into one OHLC bar per asset and `day`."""
    return price_bars(prices, *alias_columns(day="cast(quote_time AS date)"))


def daily_documents(quotes: DataFrame) -> DataFrame:
    """Build one nested document per asset and day, containing up to 24 hourly closes."""
    period_cols = alias_columns(day="cast(quote_time AS date)", hour="hour(quote_time)")
    daily_aggs = alias_columns(
        quotes="sum(quotes)",
        low="min(low)",
        high="max(high)",
        hours="sort_array(collect_list(struct(hour, close, quotes)))",
    )
    doc_id = "concat(symbol, '|', cast(day AS string)) AS doc_id"
    hourly_bars = price_bars(build_price_series(quotes), *period_cols)
    return hourly_bars.groupBy("symbol", "day").agg(*daily_aggs).selectExpr(doc_id, "*")


def hourly_grid(quotes: DataFrame, fill_limit_hours: int = 24) -> DataFrame:
    """Resample to the latest price on each hour, forward-filling for under `fill_limit_hours`."""
    first_hour = period_no(
        "quote_time + INTERVAL '59:59.999999' MINUTE TO SECOND", HOUR
    )
    next_hour = F.lead("first_hour").over(
        Window.partitionBy("symbol").orderBy("first_hour")
    )
    last_hour = f"least(first_hour + {fill_limit_hours}, next_hour) - 1"
    return (
        filter_priced_quotes(quotes)
        .groupBy("symbol", first_hour.alias("first_hour"))
        .agg(*alias_columns(latest="max(struct(quote_time, priceUsd))"))
        .withColumn("next_hour", next_hour)
        .selectExpr("*", f"explode(sequence(first_hour, {last_hour})) AS hour_no")
        .select(
            "symbol",
            period_from_no("hour_no", HOUR).alias("grid_time"),
            "latest.*",
            *alias_columns(carried="hour_no > first_hour"),
        )
    )


def time_weighted_prices(
    quotes: DataFrame, max_duration: timedelta = HOUR
) -> DataFrame:
    """Compute daily TWAP, weighting prices by time to the next quote, capped at `max_duration`."""

    def get_next_quote_time(window: WindowSpec) -> dict[str, Column]:
        return {"next": F.lead("quote_time").over(window)}

    def add_next_quote_time(timestamped_quotes: DataFrame, slices: Slices) -> DataFrame:
        return with_neighbours(
            deduplicate_prices(timestamped_quotes),
            order_by_quote_time(slices),
            get_next_quote_time,
        )

    valid_until = F.least("next", F.col("quote_time") + F.lit(max_duration))
    last_day = (F.col("held_until") - F.lit(MICROSECOND)).cast("date")
    duration_micros = micros_between(
        "greatest(quote_time, cast(day AS timestamp_ntz))",
        "least(held_until, cast(day + 1 AS timestamp_ntz))",
    )
    return (
        apply_per_asset(quotes, add_next_quote_time)
        .withColumns({"held_until": valid_until, "first_day": F.to_date("quote_time")})
        .withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.datediff(last_day, "first_day")))
        )
        .withColumn("day", F.expr("first_day + later"))
        .withColumn("held", duration_micros)
        .groupBy("symbol", "day")
        .agg(
            *alias_columns(
                covered_micros="sum(held)", twap="sum(priceUsd * held) / sum(held)"
            )
        )
    )
