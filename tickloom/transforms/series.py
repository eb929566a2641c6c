"""Run per-asset time series analyses with handling for data skew."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import parse_timestamp
from tickloom.operators.ordering import Ordering, TimeSlices, shuffled
from tickloom.operators.skew import Skew
from tickloom.transforms.quotes import filter_timestamped_quotes

Slices = TimeSlices | None
Analysis = Callable[[DataFrame, Slices], DataFrame]


def estimate_asset_skew(quotes: DataFrame) -> Skew:
    """Estimate the distribution of quotes across assets and time."""
    return Skew.of(quotes, parse_timestamp("timestamp"), "symbol")


def apply_per_asset(
    quotes: DataFrame, analyse: Analysis, skew: Skew | None = None
) -> DataFrame:
    """Apply `analyse(timestamped, slices)`, which must process each asset independently.

    Skew is estimated first unless `skew` is provided. Each non-skewed asset fits in one task, so
    those quotes are repartitioned once by symbol, with the partition count sized to the data, and
    analysed without time slices. Quotes for the few hot keys are passed unshuffled with time
    slices, so that they can be pre-aggregated and then distributed across all tasks.
    """
    timestamped = filter_timestamped_quotes(quotes)
    skew = skew or estimate_asset_skew(quotes)
    is_hot_key = F.col("symbol").isin(skew.busy_keys)
    non_skewed = analyse(
        shuffled(timestamped.filter(~is_hot_key), ["symbol"], skew.tasks), None
    )
    if not skew.busy_keys:
        return non_skewed
    return non_skewed.unionByName(analyse(timestamped.filter(is_hot_key), skew.slices))


def order_by_quote_time(slices: Slices) -> Ordering:
    """Return an ordering partitioned by `symbol` and sorted by `quote_time`."""
    return Ordering.by_time(["symbol"], "quote_time", slices)
