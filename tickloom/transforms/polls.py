"""Parsing of quote service responses into listings and keyed messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.json_text import (
    STRING_MARKER,
    parse_json_object,
    mark_strings,
    string_struct_type,
)
from tickloom.functions.times import format_timestamp
from tickloom.operators.projection import alias_columns
from tickloom.schemas import NUMERIC_FIELDS
from tickloom.transforms.quotes import to_messages

POLL_FAILED = "status IS DISTINCT FROM 200"
# Columns that identify a send and its producer.
SENDER_COLUMNS = ("poll_id", "list_position", "producer_id")


def parse_assets(fields: Sequence[str]) -> Column:
    """Parse a poll's `data` array into structs of `fields`, with null for non-object elements.

    The result is null if the poll failed or its body is not a JSON object with a `data` array.
    """
    body = F.col("body")
    asset_schema = string_struct_type(fields)
    typed_assets = parse_json_object(body, f"struct<data: array<{asset_schema}>>")[
        "data"
    ]

    # A number or string in the array fails the typed parse, so fall back to parsing each element.
    marked_key = f"{STRING_MARKER}data"
    fallback_assets = F.zip_with(
        parse_json_object(body, "struct<data: array<string>>")["data"],
        parse_json_object(mark_strings(body), f"struct<{marked_key}: array<string>>")[
            marked_key
        ],
        lambda element, marked_element: F.when(
            marked_element.startswith("{"), F.from_json(element, asset_schema)
        ),
    )
    return F.when(~F.expr(POLL_FAILED), F.coalesce(typed_assets, fallback_assets))


def explode_listings(polls: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode valid polls to one row per asset object, replacing `body` with `position` and `asset`."""
    exploded_assets = F.posexplode(parse_assets(fields)).alias("position", "asset")
    return polls.select("*", exploded_assets).drop("body").filter("asset IS NOT NULL")


def quote_messages(polls: DataFrame) -> DataFrame:
    """Build one message per listing, keyed by asset ID and timestamped with the poll time.

    Numbers pass through as strings. The poll ID serves as the source partition and the list
    position as the offset. The columns in `SENDER_COLUMNS` are preserved.
    """
    quotes = explode_listings(polls, ["id", *NUMERIC_FIELDS]).select(
        *alias_columns(symbol="asset.id", timestamp=format_timestamp("polled_at")),
        *[f"asset.{name}" for name in NUMERIC_FIELDS],
        *alias_columns(
            logged_at="polled_at", partition_no="poll_id", offset_no="bigint(position)"
        ),
        *alias_columns(
            poll_id="poll_id", list_position="position", producer_id="producer_id"
        ),
    )
    return to_messages(quotes, keep=SENDER_COLUMNS)
