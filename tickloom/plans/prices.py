"""Per-asset price bars and technical indicators."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import backtest, bars, indicators, risk, swings
from tickloom.analytics.layers import with_upsert_outcome
from tickloom.functions.times import parse_duration
from tickloom.jobs.daily_bars import DailyBarStore
from tickloom.sources.tables import Tables, read_table
from tickloom.storage import materialize, new_scratch_path


def ohlc_bars(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute OHLC bars per asset by minute, hour and day for candlestick charts.

    `bar_size` is '1m', '1h' or '1d'. A period without prices has no bar.
    """
    return bars.ohlc_bars(read_table(spark, tables, "quote_archive"))


def daily_bars_merge(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write the archive's daily bars, merge in the messages and return each bar with its outcome.

    Only days affected by the messages are recomputed, regardless of age. A bar's `outcome` is
    'inserted', 'updated' or 'unchanged'.
    """
    archive = read_table(spark, tables, "quote_archive")
    store = DailyBarStore(spark, new_scratch_path(spark, "daily-bars"))
    store.build(archive)
    before = materialize(store.read(), "bars-before")
    store.merge(read_table(spark, tables, "quote_messages"), archive)
    return with_upsert_outcome(store.read(), before, ["symbol", "day"])


def hourly_price_grid(
    spark: SparkSession, tables: Tables, *, carry_hours: int = 24
) -> DataFrame:
    """Resample prices to an hourly grid, forward-filling gaps.

    Assets are quoted at different times, so comparing them requires a common grid. Each hour
    boundary gets the latest price as of that time, flagged as `carried` if at least an hour old.
    """
    return bars.hourly_grid(read_table(spark, tables, "quote_archive"), carry_hours)


def time_weighted_price(
    spark: SparkSession, tables: Tables, *, max_hold: str = "1h"
) -> DataFrame:
    """Compute each asset's daily time-weighted average price (TWAP).

    A simple mean is biased towards the hours with the most polls, so each price is weighted by how
    long it was in effect. `covered_micros` is how much of the day had a price in effect.
    """
    archive = read_table(spark, tables, "quote_archive")
    return bars.time_weighted_prices(archive, parse_duration(max_hold))


def trailing_24h_stats(
    spark: SparkSession, tables: Tables, *, window: str = "24h"
) -> DataFrame:
    """Return every price with its asset's rolling 24-hour mean, low and high.

    The window ends at the current price, inclusive, and excludes prices exactly `window` older.
    """
    archive = read_table(spark, tables, "quote_archive")
    return indicators.trailing_price_stats(archive, parse_duration(window))


def realized_volatility(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each asset's daily return and realized volatility.

    `volatility` is the square root of the day's sum of squared hourly returns, not annualised.
    """
    return risk.realized_volatility(read_table(spark, tables, "quote_archive"))


def max_drawdown(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each asset's maximum drawdown and recovery time.

    This is the largest peak-to-trough loss as a fraction of the peak. `recovery_time` is null until
    the price regains that peak. Outliers are not filtered out; see `price_spikes`.
    """
    return risk.max_drawdown(read_table(spark, tables, "quote_archive"))


def value_at_risk(
    spark: SparkSession, tables: Tables, *, tail_percent: int = 5
) -> DataFrame:
    """Compute each asset's historical value at risk from its worst 5% of hourly returns.

    `value_at_risk` is the smallest of these tail losses and `expected_shortfall` is their mean.
    When `hours` is small, both are based on only one or two returns.
    """
    return risk.value_at_risk(read_table(spark, tables, "quote_archive"), tail_percent)


def bollinger_bands(
    spark: SparkSession, tables: Tables, *, periods: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute bands two standard deviations above and below the mean of the last 20 hourly closes.

    A close outside the bands is far from the asset's recent mean. One row per asset and hour.
    """
    archive = read_table(spark, tables, "quote_archive")
    return indicators.bollinger_bands(archive, periods, deviations)


def macd_signals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute exponential moving averages (EMAs), MACD and its signal line over hourly closes.

    `macd` is the 12-hour EMA minus the 26-hour EMA, and `signal` is the 9-hour EMA of `macd`.
    A crossover suggests a change in momentum. Hours without prices are skipped.
    """
    return indicators.macd(read_table(spark, tables, "quote_archive"))


def relative_strength(
    spark: SparkSession, tables: Tables, *, periods: int = 14
) -> DataFrame:
    """Compute the 14-period relative strength index over hourly closes.

    `rsi` is recent gains as a percentage of gains plus losses, or 50 if both are zero.
    """
    return indicators.relative_strength(
        read_table(spark, tables, "quote_archive"), periods
    )


def price_swings(
    spark: SparkSession, tables: Tables, *, fall: float = 0.95, rise: float = 1.05
) -> DataFrame:
    """Find the turning points of each asset's 5% price swings, ignoring smaller moves as noise.

    Peaks and troughs alternate. Each is confirmed only when the price has reversed by the
    threshold, at `confirmed_at`.
    """
    return swings.price_swings(read_table(spark, tables, "quote_archive"), fall, rise)


def breakout_backtest_job(
    spark: SparkSession,
    tables: Tables,
    *,
    lookbacks: str = "6,24,72",
    fee: float = 0.001
) -> DataFrame:
    """Backtest a breakout strategy on hourly closes against buy-and-hold, with initial equity of 1.

    A close above all of the previous `lookback` closes is a buy signal, and one below all of them
    is a sell signal. Orders fill at the next close and pay a proportional `fee`. Returns one row
    per asset and value in the comma-separated `lookbacks`, counting completed `trades` and `wins`.
    """
    archive = read_table(spark, tables, "quote_archive")
    return backtest.breakout_backtest(
        archive, list(map(int, lookbacks.split(","))), fee
    )
