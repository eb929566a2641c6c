"""Serialize and deserialize quote messages, and filter quotes for analysis."""

from collections.abc import Collection, Sequence
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.json_text import (
    decode_utf8_lossy,
    string_struct_type,
    decode_utf8_strict,
)
from tickloom.functions.numbers import is_positive, parse_double, parse_int
from tickloom.functions.times import SECOND, date_spans, in_range, parse_timestamp
from tickloom.operators.projection import (
    alias_columns,
    with_columns_once,
    with_json_object,
)
from tickloom.schemas import (
    ARRIVAL_FIELDS,
    DOUBLE_FIELDS,
    MESSAGE_ID_FIELDS,
    NUMERIC_FIELDS,
    PRICE_FIELDS,
    QUOTE_FIELDS,
)

QUOTE_KEY = ("symbol", "quote_time")
# The same key reordered for struct aggregates, where Spark uses sort-based aggregation. Timestamps
# resolve nearly every comparison on the first column, whereas a hot symbol covers a third of rows.
TIME_FIRST_KEY = ("quote_time", "symbol")


def to_messages(quotes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize quotes with arrival metadata to JSON messages keyed by symbol.

    All ten fields are written as strings in schema order, including nulls. The arrival columns and
    the columns in `keep` are passed through.
    """
    payload = F.struct(
        *alias_columns(**{name: f"string(`{name}`)" for name in QUOTE_FIELDS})
    )
    value = F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary")
    return quotes.select(
        *alias_columns(key="binary(symbol)", value=value), *ARRIVAL_FIELDS, *keep
    )


def with_json_fields(
    messages: DataFrame, fields: Sequence[str] = QUOTE_FIELDS
) -> DataFrame:
    """Extract `fields` from each JSON payload as string columns and add a `well_formed` flag.

    A payload that is not a single well-formed UTF-8 JSON object yields nulls instead of an error.
    """
    parsed = with_json_object(
        messages, "members", decode_utf8_strict("value"), string_struct_type(fields)
    )
    field_paths = [f"members.{name}" for name in fields]
    return parsed.selectExpr(
        *messages.columns, "members IS NOT NULL AS well_formed", *field_paths
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return each message's log position, decoded key and ten quote fields as raw strings."""
    symbol_key = decode_utf8_lossy("key").alias("symbol_key")
    return with_json_fields(messages).select(
        *MESSAGE_ID_FIELDS, symbol_key, *QUOTE_FIELDS
    )


def with_parsed_quote(
    messages: DataFrame, fields: Sequence[str] = QUOTE_FIELDS
) -> DataFrame:
    """Apply `with_json_fields` and cast the numeric fields. Unparseable numbers become null."""
    parsed = with_json_fields(messages, fields)
    numeric_columns = cast_numeric_fields(fields)
    return with_columns_once(parsed, numeric_columns) if numeric_columns else parsed


def cast_numeric_fields(fields: Sequence[str]) -> dict[str, Column]:
    """Map each numeric field in `fields` to an expression that parses its string column."""
    return {
        name: parse_int(name) if name == "rank" else parse_double(name)
        for name in fields
        if name in NUMERIC_FIELDS
    }


def typed_quotes(messages: DataFrame) -> DataFrame:
    """Return the archive rows: exactly one typed quote per message, including invalid messages."""
    return with_parsed_quote(messages).select(*QUOTE_FIELDS)


def with_quote_time(quotes: DataFrame) -> DataFrame:
    """Add `quote_time` parsed from `timestamp`, or null if the timestamp is invalid."""
    return with_columns_once(quotes, {"quote_time": parse_timestamp("timestamp")})


def filter_timestamped_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a non-empty symbol and a valid timestamp, and add `quote_time`."""
    return with_quote_time(quotes.filter("symbol <> ''")).filter(
        "quote_time IS NOT NULL"
    )


def filter_invalid_key_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes that `filter_timestamped_quotes` drops."""
    return quotes.filter(
        F.expr("coalesce(symbol, '') = ''") | parse_timestamp("timestamp").isNull()
    )


def filter_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Return timestamped quotes with a finite, positive price."""
    return filter_timestamped_quotes(quotes.filter(is_positive("priceUsd")))


def priced_messages(messages: DataFrame) -> DataFrame:
    """Return messages with a valid symbol, timestamp and price, parsing only those fields."""
    return filter_priced_quotes(with_parsed_quote(messages, PRICE_FIELDS))


def filter_quotes_between(
    quotes: DataFrame, start: datetime, stop: datetime
) -> DataFrame:
    """Return timestamped quotes from `start` (inclusive) to `stop` (exclusive).

    Valid timestamp strings sort chronologically, so a coarse string filter enables file skipping.
    """
    lower, upper = (
        bound.isoformat(timespec="seconds") for bound in (start, stop + SECOND)
    )
    candidates = quotes.filter(F.col("timestamp").between(lower, upper))
    return filter_timestamped_quotes(candidates).filter(
        in_range("quote_time", start, stop)
    )


def filter_quotes_on_dates(quotes: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return timestamped quotes on the given dates, which may be years apart.

    Like `filter_quotes_between`, this pre-filters on string ranges to enable file skipping.
    """
    range_filters = [
        F.col("timestamp").between(first.isoformat(), f"{last.isoformat()}T24")
        for first, last in date_spans(dates)
    ]
    candidates = quotes.filter(reduce(or_, range_filters, F.lit(False)))
    return filter_timestamped_quotes(candidates).filter(
        F.to_date("quote_time").isin(list(dates))
    )


def preferred_version() -> Column:
    """Return an aggregate that resolves conflicting versions of a quote to a single struct.

    It takes the maximum by price, then by the other double fields, then by rank, so the result is
    independent of row order and all fields come from the same row.
    """
    return F.max(F.struct(*DOUBLE_FIELDS, "rank"))
