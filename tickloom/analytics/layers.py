"""Cross-layer queries that merge the archive with the topic or reconcile it with the point store."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import or_zero
from tickloom.functions.times import in_range
from tickloom.operators.projection import alias_columns
from tickloom.schemas import ARRIVAL_FIELDS, MEASUREMENT
from tickloom.transforms.quotes import (
    QUOTE_KEY,
    TIME_FIRST_KEY,
    priced_messages,
    filter_priced_quotes,
    filter_quotes_between,
)


def merged_prices(archive: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge the archive and topic into one price per asset and time, with its source in `found_in`.

    The latest message takes precedence. Archived rows have null arrival fields, so they sort before
    every message.
    """
    live = priced_messages(messages).select(*QUOTE_KEY, *ARRIVAL_FIELDS, "priceUsd")
    archived = filter_priced_quotes(archive).select(*QUOTE_KEY, "priceUsd")
    found_in = """CASE WHEN count(logged_at) = 0 THEN 'archive'
                       WHEN count(logged_at) = count(*) THEN 'topic' ELSE 'both' END"""
    return (
        live.unionByName(archived, allowMissingColumns=True)
        .groupBy(*TIME_FIRST_KEY)
        .agg(
            *alias_columns(
                last=F.max(F.struct(*ARRIVAL_FIELDS, "priceUsd")), found_in=found_in
            )
        )
        .select(*QUOTE_KEY, "last.priceUsd", "found_in")
    )


def reconcile(
    archive: DataFrame,
    points: DataFrame,
    start: datetime,
    stop: datetime,
    measurement: str = MEASUREMENT,
) -> DataFrame:
    """Count quotes that match, differ in price or exist in only one store, per asset and day.

    Uses a union and aggregation instead of a join, so heavily duplicated rows are combined map-side.
    """
    archived = filter_quotes_between(archive, start, stop).select(
        *QUOTE_KEY,
        *alias_columns(price=or_zero("priceUsd"), archived="true", stored="false")
    )
    stored = (
        points.filter(
            (F.col("measurement") == measurement) & in_range("point_time", start, stop)
        )
        .filter("symbol <> ''")
        .select("symbol", "point_time", "priceUsd", F.lit(False), F.lit(True))
    )
    source_flags = {"archived": "bool_or(archived)", "stored": "bool_or(stored)"}
    return (
        archived.union(stored)
        .groupBy(*QUOTE_KEY, "price")
        .agg(*alias_columns(**source_flags))
        .groupBy(*QUOTE_KEY)
        .agg(*alias_columns(agree="bool_or(archived AND stored)", **source_flags))
        .groupBy("symbol", *alias_columns(day="cast(quote_time AS date)"))
        .agg(
            *alias_columns(
                matched="count_if(agree)",
                price_differs="count_if(archived AND stored AND NOT agree)",
                only_archive="count_if(NOT stored)",
                only_points="count_if(NOT archived)",
            )
        )
    )


def with_upsert_outcome(
    after: DataFrame, before: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Label each row of `after` as 'inserted', 'updated' or 'unchanged' relative to `before`."""
    values = F.struct(*[name for name in after.columns if name not in key_cols])
    outcome = (
        F.when(F.isnull("former"), "inserted")
        .when(F.col("former") == values, "unchanged")
        .otherwise("updated")
    )
    previous = before.select(*key_cols, values.alias("former"))
    return after.join(previous, list(key_cols), "left").select(
        *after.columns, outcome.alias("outcome")
    )
