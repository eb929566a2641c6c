"""Per-asset risk metrics: volatility, drawdown and value at risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.projection import alias_columns
from tickloom.operators.running import Running, with_running_aggregates
from tickloom.transforms.prices import deduplicate_prices, compute_hourly_returns
from tickloom.transforms.series import Slices, order_by_quote_time, apply_per_asset


def realized_volatility(quotes: DataFrame) -> DataFrame:
    """Return the sum, root sum of squares and minimum of hourly log returns per asset and day."""
    return (
        compute_hourly_returns(quotes)
        .groupBy("symbol", *alias_columns(day="cast(hour_start AS date)"))
        .agg(
            *alias_columns(
                hours="int(count(*))",
                log_return="sum(log_return)",
                volatility="sqrt(sum(log_return * log_return))",
                worst_return="min(log_return)",
            )
        )
    )


def max_drawdown(quotes: DataFrame) -> DataFrame:
    """Return each asset's maximum drawdown with its peak, trough and recovery time."""
    detail_columns = (
        "peak_time",
        "peak_price",
        "trough_time",
        "trough_price",
        "recovery_time",
    )
    return apply_per_asset(quotes, _deepest_drawdowns).selectExpr(
        "symbol",
        "abs(negated_depth) AS drawdown",
        *[
            f"CASE WHEN negated_depth < 0 THEN {name} END AS {name}"
            for name in detail_columns
        ],
    )


def value_at_risk(quotes: DataFrame, tail_percent: int = 5) -> DataFrame:
    """Compute each asset's historical value at risk and expected shortfall.

    Losses are negated hourly log returns, and the tail is the worst `tail_percent` of an asset's
    hours, rounded up. `value_at_risk` is the smallest loss in the tail and `expected_shortfall` is
    the mean. Every asset with at least one return is included, with its sample size in `hours`.
    """
    asset_window = Window.partitionBy("symbol")
    loss_rank = F.row_number().over(asset_window.orderBy("log_return"))
    return (
        compute_hourly_returns(quotes)
        .select(
            "*", *alias_columns(hours=F.count("*").over(asset_window), place=loss_rank)
        )
        .filter(f"100 * (place - 1) < {tail_percent} * hours")
        .groupBy("symbol", "hours")
        .agg(
            *alias_columns(
                value_at_risk="-max(log_return)", expected_shortfall="-avg(log_return)"
            )
        )
    )


def _deepest_drawdowns(timed: DataFrame, slices: Slices) -> DataFrame:
    """Find each asset's largest drawdown from its running peak, taking the earliest on ties.

    A drawdown recovers at the next quote whose price equals the running peak. A single pass
    searches for that quote in the rest of the trough's slice, then in later slices' aggregates.
    """
    ordering = order_by_quote_time(slices)
    peak_sort_key = F.expr("struct(-priceUsd AS negated_price, quote_time)")
    time_at_peak = F.expr(
        "CASE WHEN priceUsd = -peak.negated_price THEN quote_time END"
    )
    later_rows, later_slices = (
        window(backwards=True).rowsBetween(Window.unboundedPreceding, -1)
        for window in (ordering.in_slice, ordering.across_slices)
    )
    drawdown = """struct(
        -(1 - priceUsd / -peak.negated_price) AS negated_depth, quote_time AS trough_time,
        priceUsd AS trough_price, peak.quote_time AS peak_time, -peak.negated_price AS peak_price,
        next_at_peak)"""
    recovery_time = F.coalesce(
        "fall.next_at_peak", F.min("first_at_peak").over(later_slices)
    )
    return (
        with_running_aggregates(
            deduplicate_prices(timed), ordering, peak=Running.min(peak_sort_key)
        )
        .withColumn("next_at_peak", F.min(time_at_peak).over(later_rows))
        .groupBy(*ordering.slice_keys)
        .agg(*alias_columns(fall=f"min({drawdown})", first_at_peak=F.min(time_at_peak)))
        .withColumn("recovery_time", recovery_time)
        .groupBy("symbol")
        .agg(*alias_columns(worst="min(struct(fall, recovery_time))"))
        .select("symbol", "worst.fall.*", "worst.recovery_time")
    )
