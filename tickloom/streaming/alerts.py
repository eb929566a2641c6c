"""Streaming price alerts for sudden jumps and for breakouts from an asset's recent range."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.numbers import is_positive
from tickloom.functions.times import WEEK, epoch_micros, time_literal
from tickloom.operators.lookup import lookup_join
from tickloom.operators.ordering import Ordering
from tickloom.operators.projection import alias_columns
from tickloom.operators.running import Running, WindowFrame, with_running_aggregates
from tickloom.operators.skew import Skew
from tickloom.schemas import (
    ARRIVAL_FIELDS,
    ARRIVAL_SCHEMA,
    MESSAGE_ID_FIELDS,
    MESSAGE_ID_SCHEMA,
    PRICE_SCHEMA,
)
from tickloom.sinks.summaries import SummaryTable
from tickloom.sinks.tables import BatchTable, Partitioning
from tickloom.storage import materialize
from tickloom.streaming.job import StreamJob, for_each_batch
from tickloom.transforms.quotes import (
    QUOTE_KEY,
    TIME_FIRST_KEY,
    priced_messages,
    filter_quotes_between,
)


@dataclass(frozen=True)
class PriceJumps(StreamJob):
    """Alerts when a price moves by `percent` or more from the asset's previous accepted quote.

    A quote is accepted if its event time is later than that of all earlier arrivals, so its
    predecessor is the latest of those. This is a running maximum, which can be parallelised across
    tasks, unlike a per-symbol stateful function. State is persisted in a table between batches.
    """

    percent: float = 3.0

    name = "price-jumps"

    @property
    def alerts(self) -> BatchTable:
        change_schema = (
            "previous_time timestamp_ntz, previous_price double, change_percent double"
        )
        return BatchTable(
            self.spark, self.folder(self.name), f"{PRICE_SCHEMA}, {change_schema}"
        )

    @property
    def last_accepted(self) -> SummaryTable:
        path = self.folder(f"{self.name}-state")
        partitioning = Partitioning.by_hash("symbol")
        schema = f"{PRICE_SCHEMA}, {ARRIVAL_SCHEMA}"
        return SummaryTable(
            self.spark,
            path,
            schema,
            partitioning,
            _get_latest_quotes,
            self.compact_every,
        )

    def numbered_outputs(self) -> list[str]:
        return [self.alerts.path, self.last_accepted.path]

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        quotes = priced_messages(messages).select(
            *QUOTE_KEY, "priceUsd", *ARRIVAL_FIELDS
        )
        return for_each_batch(quotes, self._handle)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _handle(self, quotes: DataFrame, batch_id: int) -> None:
        """Write the alerts before updating the state, so that a replay can retry either step."""
        if not self.alerts.has_batch(batch_id):
            self.alerts.append(self._jumps(quotes), batch_id)
        self.last_accepted.append(quotes, batch_id)

    def _jumps(self, quotes: DataFrame) -> DataFrame:
        """Detect price jumps after deduplicating, as only a quote's first arrival can be accepted."""
        first_arrival = F.min(F.struct(*ARRIVAL_FIELDS, "priceUsd")).alias("first")
        deduplicated = (
            quotes.groupBy(*TIME_FIRST_KEY)
            .agg(first_arrival)
            .select(*QUOTE_KEY, "first.*")
        )
        previous_state = self.last_accepted.read().drop(*ARRIVAL_FIELDS)
        history = previous_state.unionByName(deduplicated, allowMissingColumns=True)
        slices = Skew.of(quotes, F.col("logged_at")).slices
        ordering = Ordering.by_time(
            ["symbol"], "logged_at", slices, ties=MESSAGE_ID_FIELDS
        )
        return (
            with_running_aggregates(
                history,
                ordering,
                previous=Running.min(_latest_first_sort_key(), WindowFrame.BEFORE),
            )
            .filter("quote_time > previous.quote_time")
            .selectExpr(
                *QUOTE_KEY,
                "priceUsd",
                "previous.quote_time AS previous_time",
                "previous.priceUsd AS previous_price",
                "100 * (priceUsd / previous.priceUsd - 1) AS change_percent",
            )
            .filter(F.abs("change_percent") >= self.percent)
        )


@dataclass(frozen=True)
class RangeBreakouts(StreamJob):
    """Reports quotes at or after `since` that fall outside their asset's historical price range.

    The ranges cover the `lookback` period before `since`. They are computed from the archive once
    at startup, not in every batch.
    """

    archive: DataFrame
    since: datetime
    lookback: timedelta = WEEK

    name = "breakouts"

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        valid_quotes = self.archive.filter(is_positive("priceUsd"))
        history = filter_quotes_between(
            valid_quotes, self.since - self.lookback, self.since
        )
        ranges = history.groupBy("symbol").agg(
            *alias_columns(low="min(priceUsd)", high="max(priceUsd)")
        )
        ranges = materialize(ranges, "price-ranges")
        live_quotes = priced_messages(messages).filter(
            F.col("quote_time") >= time_literal(self.since)
        )
        breakouts = (
            lookup_join(
                live_quotes, ranges, ["symbol"], MESSAGE_ID_FIELDS, keyed_like=history
            )
            .filter("priceUsd NOT BETWEEN low AND high")
            .selectExpr(
                *MESSAGE_ID_FIELDS,
                *QUOTE_KEY,
                "priceUsd",
                "if(priceUsd > high, 'above', 'below') AS side",
                "if(priceUsd > high, high, low) AS bound",
            )
        )
        return breakouts.writeStream.format("parquet").option(
            "path", self.folder(self.name)
        )

    def read(self) -> DataFrame:
        schema = f"{MESSAGE_ID_SCHEMA}, {PRICE_SCHEMA}, side string, bound double"
        return self.spark.read.schema(schema).parquet(self.folder(self.name))


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    latest = quotes.groupBy("symbol").agg(
        F.min(_latest_first_sort_key()).alias("newest")
    )
    return latest.select("symbol", "newest.*").drop("age")


def _latest_first_sort_key() -> Column:
    """Build a sort key that puts the latest quote first, breaking ties by earliest arrival."""
    return F.struct(
        (-epoch_micros("quote_time")).alias("age"),
        *ARRIVAL_FIELDS,
        "quote_time",
        "priceUsd",
    )
