"""Technical indicators per asset: trailing price statistics, Bollinger Bands, MACD and RSI."""

from collections.abc import Callable, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, HOUR, micros, period_from_no
from tickloom.operators.projection import alias_columns
from tickloom.operators.scan import scan_groups
from tickloom.operators.trailing import compute_trailing_stats
from tickloom.transforms.prices import deduplicate_prices, compute_hourly_closes
from tickloom.transforms.series import Slices, apply_per_asset


def trailing_price_stats(quotes: DataFrame, window: timedelta = DAY) -> DataFrame:
    """For each quote, compute its asset's price count, mean, low and high in the trailing window."""

    def compute_stats(timestamped: DataFrame, slices: Slices) -> DataFrame:
        prices = deduplicate_prices(timestamped)
        return compute_trailing_stats(
            prices, ["symbol"], "quote_time", "priceUsd", micros(window), slices
        )

    return apply_per_asset(quotes, compute_stats).withColumnsRenamed(
        {"values": "quotes", "mean": "mean_price"}
    )


def bollinger_bands(
    quotes: DataFrame, periods: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands around the moving average of the last `periods` hourly closes.

    The bands are `num_std` standard deviations above and below the average. Hours without quotes
    are skipped, and each asset's output starts at its first full window.
    """
    window = (
        Window.partitionBy("symbol").orderBy("period_no").rowsBetween(1 - periods, 0)
    )
    middle = F.avg("close").over(window)
    half_width = num_std * F.stddev_pop("close").over(window)
    return (
        compute_hourly_closes(quotes)
        .select(
            "*",
            *alias_columns(
                closes=F.count("*").over(window), middle=middle, reach=half_width
            ),
        )
        .where(f"closes = {periods}")
        .select(
            "symbol",
            "hour_start",
            "close",
            *alias_columns(
                lower="middle - reach", middle="middle", upper="middle + reach"
            ),
        )
    )


def macd(
    quotes: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of hourly closes, the MACD line and its signal line."""

    def compute_macd(closes: pd.Series, asset_ids: np.ndarray) -> list[pd.Series]:
        fast_ema, slow_ema = (
            _exponential_average(closes, asset_ids, 2 / (span + 1))
            for span in (fast, slow)
        )
        macd_line = fast_ema - slow_ema
        return [
            fast_ema,
            slow_ema,
            macd_line,
            _exponential_average(macd_line, asset_ids, 2 / (signal + 1)),
        ]

    return _compute_indicators(
        quotes, compute_macd, [f"ema_{fast}", f"ema_{slow}", "macd", "signal"]
    )


def relative_strength(quotes: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index on hourly closes, once there are `periods` changes."""

    def compute_rsi(closes: pd.Series, asset_ids: np.ndarray) -> list[pd.Series]:
        changes = closes.groupby(asset_ids).diff()
        counts = closes.groupby(asset_ids).cumcount()

        def wilder_smooth(values: pd.Series) -> pd.Series:
            seed_mean = (
                (values / periods).groupby(asset_ids).cumsum().where(counts == periods)
            )
            return _exponential_average(
                values.where(counts > periods, seed_mean), asset_ids, 1 / periods
            )

        avg_gain = wilder_smooth(changes.clip(lower=0))
        avg_loss = wilder_smooth((-changes).clip(lower=0))
        return [
            (100 * (avg_gain / (avg_gain + avg_loss))).mask(
                avg_gain + avg_loss == 0, 50.0
            )
        ]

    return _compute_indicators(quotes, compute_rsi, ["rsi"])


def _exponential_average(
    values: pd.Series, asset_ids: np.ndarray, alpha: float
) -> pd.Series:
    """Compute each asset's exponential moving average, seeded with its first non-null value."""
    return values.groupby(asset_ids).ewm(alpha=alpha, adjust=False).mean().droplevel(0)


def _compute_indicators(
    quotes: DataFrame,
    indicator_fn: Callable[[pd.Series, np.ndarray], list[pd.Series]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Add the results of `indicator_fn(closes, asset_ids)` to the hourly closes as `output_cols`.

    Rows with a missing indicator are dropped. An asset has at most 8,784 closes a year, and many
    assets are batched into one call.
    """

    def process_batch(closes: pd.DataFrame, group_bounds: np.ndarray) -> pd.DataFrame:
        asset_ids = np.repeat(np.arange(len(group_bounds) - 1), np.diff(group_bounds))
        return closes.assign(
            **dict(zip(output_cols, indicator_fn(closes["close"], asset_ids)))
        ).dropna()

    double_fields = ", ".join(f"{name} double" for name in ("close", *output_cols))
    schema = f"symbol string, period_no bigint, {double_fields}"
    closes = compute_hourly_closes(quotes).drop("hour_start")
    indicators = scan_groups(closes, ["symbol"], ["period_no"], process_batch, schema)
    hour_start = period_from_no("period_no", HOUR).alias("hour_start")
    return indicators.select("symbol", hour_start, "close", *output_cols)
