"""A table of daily OHLC bars, updated incrementally from new and late-arriving messages."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.bars import daily_bars
from tickloom.schemas import PRICE_SCHEMA
from tickloom.sinks.tables import PartitionedTable, Partitioning
from tickloom.storage import cached
from tickloom.transforms.prices import deduplicate_prices
from tickloom.transforms.quotes import (
    QUOTE_KEY,
    priced_messages,
    filter_quotes_on_dates,
    filter_timestamped_quotes,
)

_BAR_SCHEMA = "symbol string, day date, open double, high double, low double, close double, quotes bigint"


class DailyBarStore:
    """Stores one bar per asset and day, partitioned by day.

    A message may duplicate an archived quote or raise its price, which cannot be detected from the
    bar alone. Affected days are therefore recomputed from the archive plus the prices of all
    messages merged so far, which are stored alongside the bars.
    """

    def __init__(self, spark: SparkSession, path: str):
        by_day = Partitioning.by_date("day")
        by_quote_date = Partitioning.by_date("quote_time")
        self.bars = PartitionedTable(spark, f"{path}/bars", _BAR_SCHEMA, by_day)
        self.merged_prices = PartitionedTable(
            spark, f"{path}/prices", PRICE_SCHEMA, by_quote_date
        )

    def read(self) -> DataFrame:
        return self.bars.read()

    def build(self, archive: DataFrame) -> None:
        """Compute and write the bars for all days."""
        self._restate(filter_timestamped_quotes(archive), self.merged_prices.read())

    def merge(self, messages: DataFrame, archive: DataFrame) -> None:
        """Merge messages regardless of lateness, recomputing only the affected days."""
        table = self.merged_prices
        with cached(priced_messages(messages).select(*QUOTE_KEY, "priceUsd")) as prices:
            table.merge(prices, _merge_highest_prices)
            days = table.partitions_of(prices)
        self._restate(
            filter_quotes_on_dates(archive, days), table.read_partitions(days)
        )

    def _restate(self, archived: DataFrame, merged_prices: DataFrame) -> None:
        prices = _merge_highest_prices(
            merged_prices, archived.select(*merged_prices.columns)
        )
        self.bars.replace_partitions(daily_bars(prices))


def _merge_highest_prices(some: DataFrame, others: DataFrame) -> DataFrame:
    return deduplicate_prices(some.unionByName(others))
