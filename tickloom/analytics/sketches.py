"""Approximate aggregates from mergeable sketches, using one scan and a bounded-size shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.json_text import decode_utf8_lossy
from tickloom.functions.numbers import is_finite
from tickloom.operators.projection import alias_columns
from tickloom.transforms.quotes import filter_timestamped_quotes

CHANGE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# 2^14 registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14
# At this sketch capacity, the count error is at most 3.5 / 4096 of the total message count.
_KEYS_TRACKED = 3000
_MERGE_GROUPS = 256


def daily_distincts(quotes: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Return exact daily row counts and approximate distinct counts of quotes and assets.

    Distinct assets are also estimated over a trailing window of `trailing_days`.
    """
    daily_sketches = (
        filter_timestamped_quotes(quotes)
        .groupBy(*alias_columns(day="cast(quote_time AS date)"))
        .agg(
            *alias_columns(
                archived_rows="count(*)",
                quotes=f"hll_sketch_agg(xxhash64(symbol, quote_time), {_LOG2_REGISTERS})",
                symbols=f"hll_sketch_agg(symbol, {_LOG2_REGISTERS})",
            )
        )
    )
    same_day_filter = "FILTER (WHERE age = 0)"
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {trailing_days - 1})) AS age"
        )
        .groupBy(*alias_columns(day="day + age"))
        .agg(
            *alias_columns(
                archived_rows=f"sum(archived_rows) {same_day_filter}",
                quotes=_estimate_cardinality(
                    f"hll_union_agg(quotes) {same_day_filter}"
                ),
                symbols=_estimate_cardinality(
                    f"hll_union_agg(symbols) {same_day_filter}"
                ),
                **{
                    f"symbols_{trailing_days}d": _estimate_cardinality(
                        "hll_union_agg(symbols)"
                    )
                },
            )
        )
        .filter("archived_rows IS NOT NULL")
    )


def change_quantiles(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate daily quantiles of the 24-hour change, with rank error at most `1 / accuracy`."""
    estimates = F.percentile_approx(
        "changePercent24Hr", list(CHANGE_QUANTILES.values()), accuracy
    )
    quantile_exprs = [
        f"estimates[{index}] AS {name}" for index, name in enumerate(CHANGE_QUANTILES)
    ]
    return (
        filter_timestamped_quotes(quotes.filter(is_finite("changePercent24Hr")))
        .groupBy(*alias_columns(day="cast(quote_time AS date)"))
        .agg(*alias_columns(quotes="count(*)", estimates=estimates))
        .selectExpr("day", "quotes", *quantile_exprs)
    )


def heavy_keys(messages: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find heavy hitters: keys estimated to account for at least `min_share` of keyed messages.

    The per-task frequent-item sketches are merged in two stages, so no single task merges them all.
    """
    sketches = (
        messages.filter("key IS NOT NULL")
        .select(decode_utf8_lossy("key").alias("message_key"))
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            *alias_columns(
                sketch=f"approx_top_k_accumulate(message_key, {_KEYS_TRACKED})",
                total="count(*)",
            )
        )
    )
    merged_sketch = f"approx_top_k_combine(sketch, {_KEYS_TRACKED})"
    top_keys = f"approx_top_k_estimate({merged_sketch}, {math.ceil(1 / min_share)})"
    # Merging zero sketches is an error, so group by a constant to return no rows for empty input.
    return (
        sketches.groupBy(F.lit("all"))
        .agg(*alias_columns(top=top_keys, total="sum(total)"))
        .selectExpr("total", "inline(top) AS (message_key, messages)")
        .filter(f"messages >= {min_share}D * total")
        .drop("total")
    )


def _estimate_cardinality(sketch: str) -> str:
    """Build SQL for a HyperLogLog estimate that is unaffected by row order or duplicates.

    An unmerged sketch uses a running estimator, so it is unioned with itself to force an estimate
    from the registers alone.
    """
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
