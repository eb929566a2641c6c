"""Cross rates, betas and return correlations between assets."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, MINUTE, parse_timestamp
from tickloom.operators.asof import asof_join
from tickloom.operators.components import connected_components
from tickloom.operators.correlation import (
    find_correlated_pairs,
    find_correlation_edges,
    pack_series,
)
from tickloom.operators.ordering import TimeSlices
from tickloom.operators.projection import alias_columns
from tickloom.operators.skew import Skew
from tickloom.storage import materialize
from tickloom.transforms.prices import compute_hourly_returns, build_price_series

MIN_SHARED_HOURS = 24
STRONG_CORRELATION = 0.7


def cross_rates(
    quotes: DataFrame, base_symbol: str, max_age: timedelta = 5 * MINUTE
) -> DataFrame:
    """Price all other assets in `base_symbol`, using its latest price no older than `max_age`."""
    is_base = F.col("symbol") == base_symbol
    asset_prices = build_price_series(quotes.filter(~is_base))
    base_prices = build_price_series(quotes.filter(is_base)).selectExpr(
        "quote_time AS base_time", "priceUsd AS base_price"
    )
    # This as-of join has no join key, so time slices are its only source of parallelism.
    slices = Skew.of(quotes, parse_timestamp("timestamp")).slices or TimeSlices(DAY)
    joined = asof_join(
        asset_prices, base_prices, [], "quote_time", "base_time", max_age, slices
    )
    return joined.selectExpr(
        *asset_prices.columns, "base_time", "priceUsd / base_price AS rate"
    )


def beta_to_lead(
    quotes: DataFrame, lead_symbol: str, min_hours: int = MIN_SHARED_HOURS
) -> DataFrame:
    """Fit a least-squares regression of each asset's hourly returns on those of `lead_symbol`."""
    is_lead = F.col("symbol") == lead_symbol
    lead_returns = compute_hourly_returns(quotes.filter(is_lead)).selectExpr(
        "period_no", "log_return AS x"
    )
    asset_returns = compute_hourly_returns(quotes.filter(~is_lead)).withColumnRenamed(
        "log_return", "y"
    )
    return (
        asset_returns.join(lead_returns, "period_no")
        .groupBy("symbol")
        .agg(
            *alias_columns(
                hours="int(count(*))",
                beta="if(min(x) < max(x), regr_slope(y, x), NULL)",
                alpha="if(min(x) < max(x), regr_intercept(y, x), NULL)",
                r_squared="if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL)",
            )
        )
        .filter(f"hours >= {min_hours}")
    )


def return_series(quotes: DataFrame) -> DataFrame:
    """Pack each asset's hourly returns into one row, indexed by hour number."""
    return pack_series(
        compute_hourly_returns(quotes), "symbol", "period_no", "log_return"
    )


def correlated_pairs(
    quotes: DataFrame,
    threshold: float = STRONG_CORRELATION,
    min_hours: int = MIN_SHARED_HOURS,
) -> DataFrame:
    """Return all asset pairs whose hourly return correlation is at least `threshold`."""
    pairs = find_correlated_pairs(return_series(quotes), threshold, min_hours)
    return pairs.toDF("symbol_a", "symbol_b", "hours", "correlation")


def correlation_groups(
    quotes: DataFrame,
    threshold: float = STRONG_CORRELATION,
    min_hours: int = MIN_SHARED_HOURS,
) -> DataFrame:
    """Label each asset with the first symbol of its connected component in the correlation graph."""
    series = materialize(return_series(quotes), "return-series")
    edges = find_correlation_edges(series, threshold, min_hours)
    roots = connected_components(edges, "name_a", "name_b").withColumnRenamed(
        "node", "name"
    )
    members = series.join(roots, "name", "left").selectExpr(
        "name AS symbol", "coalesce(root, name) AS group_symbol"
    )
    sizes = roots.groupBy(*alias_columns(group_symbol="root")).agg(
        *alias_columns(others="count(*)")
    )
    return members.join(sizes, "group_symbol", "left").selectExpr(
        "symbol", "group_symbol", "1 + coalesce(others, 0) AS group_size"
    )
