"""Deduplicated price series, closes and returns shared by the market analyses.

Closes are partially aggregated before the first shuffle. After aggregation, an asset has at most
one row per period, so window partition sizes depend on the time range rather than quote volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_positive
from tickloom.functions.times import HOUR, period_from_no, period_no
from tickloom.operators.projection import alias_columns
from tickloom.transforms.quotes import (
    QUOTE_KEY,
    filter_priced_quotes,
    filter_timestamped_quotes,
)

# Clip hourly log returns to this magnitude so that individual price outliers cannot dominate.
RETURN_LIMIT = 0.1


def build_price_series(quotes: DataFrame) -> DataFrame:
    """Return one row per symbol and quote time, keeping the highest valid price."""
    return deduplicate_prices(filter_timestamped_quotes(quotes))


def deduplicate_prices(timestamped_quotes: DataFrame) -> DataFrame:
    """Like `build_price_series`, for quotes that already have a `quote_time` column."""
    valid_quotes = timestamped_quotes.filter(is_positive("priceUsd"))
    return valid_quotes.groupBy(*QUOTE_KEY).agg(
        *alias_columns(priceUsd="max(priceUsd)")
    )


def compute_period_closes(
    quotes: DataFrame, period: timedelta, fields: Sequence[str]
) -> DataFrame:
    """Return the latest row per symbol and period, breaking ties by the highest `fields`, in order.

    `quotes` must already have a `quote_time` column. The output columns are `symbol`, `period_no`,
    `period_start`, `quote_time` and the given fields.
    """
    period_start = period_from_no("period_no", period)
    return (
        quotes.groupBy("symbol", period_no("quote_time", period).alias("period_no"))
        .agg(F.max(F.struct("quote_time", *fields)).alias("latest"))
        .select("symbol", "period_no", period_start.alias("period_start"), "latest.*")
    )


def with_previous_period(closes: DataFrame, **fields: str) -> DataFrame:
    """Add lagged columns from each symbol's previous period, or nulls if that period has no close.

    Each keyword argument maps an output column name to its source column.
    """
    window = Window.partitionBy("symbol").orderBy("period_no")
    is_adjacent = F.lag("period_no").over(window) == F.expr("period_no - 1")
    return closes.withColumns(
        {
            name: F.when(is_adjacent, F.lag(field).over(window))
            for name, field in fields.items()
        }
    )


def compute_hourly_closes(quotes: DataFrame) -> DataFrame:
    """Return `symbol`, `period_no`, `hour_start` and `close` for each hour with a valid price."""
    return compute_period_closes(
        filter_priced_quotes(quotes), HOUR, ["priceUsd"]
    ).selectExpr(
        "symbol", "period_no", "period_start AS hour_start", "priceUsd AS close"
    )


def compute_hourly_returns(quotes: DataFrame) -> DataFrame:
    """Compute the clipped `log_return` between each symbol's closes in consecutive hours."""
    log_ratio = "coalesce(ln(close / previous_close), double('-Infinity'))"
    clipped = f"greatest(-{RETURN_LIMIT}D, least({RETURN_LIMIT}D, {log_ratio}))"
    return (
        with_previous_period(compute_hourly_closes(quotes), previous_close="close")
        .filter("previous_close IS NOT NULL")
        .selectExpr("symbol", "period_no", "hour_start", f"{clipped} AS log_return")
    )
