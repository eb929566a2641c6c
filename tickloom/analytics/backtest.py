"""Backtest a trading strategy on each asset's hourly closes.

The position depends only on the latest signal, and each trade scales equity by an independent
factor. The backtest therefore needs no loop, and all lookbacks share one shuffle by asset.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.projection import alias_columns
from tickloom.transforms.prices import compute_hourly_closes


def breakout_backtest(
    quotes: DataFrame, lookbacks: Collection[int], fee: float
) -> DataFrame:
    """Return `trades`, `wins`, final `equity` and `buy_and_hold` equity per asset and lookback.

    Equity starts at 1. A buy invests all cash and a sell closes the position, each paying the
    proportional `fee`. An open position is marked to market at the last close, with no exit fee.
    """
    if min(lookbacks, default=0) < 1 or not 0 <= fee < 1:
        raise ValueError("lookbacks must be at least 1, and the fee a share below 1")
    hourly_window = Window.partitionBy("symbol", "lookback").orderBy("period_no")
    preceding_window = hourly_window.rowsBetween(Window.unboundedPreceding, -1)
    is_invested = F.coalesce(
        F.last("buy", ignorenulls=True).over(preceding_window), F.lit(False)
    )
    fee_multiplier = F.when(F.col("invested"), 1 - fee).otherwise((1 - fee) ** 2)
    entry_price = F.last(
        F.expr("if(invested AND NOT was_invested, close, NULL)"), ignorenulls=True
    )
    return (
        compute_hourly_closes(quotes)
        .withColumn("signals", F.array(*map(_breakout_signal, sorted(set(lookbacks)))))
        .select("symbol", "period_no", "close", F.inline("signals"))
        .withColumns(
            {
                "invested": is_invested,
                "is_last": F.lead("period_no").over(hourly_window).isNull(),
            }
        )
        .withColumn("was_invested", F.lag("invested", 1, False).over(hourly_window))
        .withColumn("sold", F.expr("was_invested AND NOT invested"))
        .withColumn(
            "growth", F.col("close") / entry_price.over(hourly_window) * fee_multiplier
        )
        .groupBy("symbol", "lookback")
        .agg(
            *alias_columns(
                trades="count_if(sold)",
                wins="count_if(sold AND growth > 1)",
                equity=F.product(
                    F.expr("if(sold OR invested AND is_last, growth, 1D)")
                ),
                buy_and_hold="max_by(close, period_no) / min_by(close, period_no)",
            )
        )
    )


def _breakout_signal(lookback: int) -> Column:
    """Build a (`lookback`, `buy`) struct: true above the lookback range, false below, else null."""
    lookback_window = (
        Window.partitionBy("symbol").orderBy("period_no").rowsBetween(-lookback, -1)
    )
    is_above_high = F.col("close") > F.max("close").over(lookback_window)
    is_below_low = F.col("close") < F.min("close").over(lookback_window)
    is_breakout = (F.count("close").over(lookback_window) == lookback) & (
        is_above_high | is_below_low
    )
    return F.struct(
        *alias_columns(lookback=F.lit(lookback), buy=F.when(is_breakout, is_above_high))
    )
