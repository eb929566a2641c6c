"""Assign rejection reasons to invalid messages and recover quotes from them where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.json_text import (
    repair_truncated_json,
    get_member_ignore_case,
    decode_utf8_lossy,
    decode_utf8_strict,
)
from tickloom.functions.numbers import is_positive
from tickloom.functions.times import from_epoch_micros, parse_timestamp
from tickloom.operators.projection import with_columns_once, with_json_object
from tickloom.schemas import MESSAGE_ID_FIELDS, NUMERIC_FIELDS, QUOTE_FIELDS
from tickloom.transforms.quotes import QUOTE_KEY, cast_numeric_fields

_EPOCH_MILLIS_PATTERN = r"^\d{13}\z"
# Leading whitespace, byte order marks or opening array brackets before the JSON object.
_PREAMBLE_PATTERN = r"^[\s\uFEFF\[]+"


def with_rejection_reason(quotes: DataFrame) -> DataFrame:
    """Add the first matching rejection `reason` to `with_parsed_quote` rows, or null if valid."""
    reason = (
        F.when(F.expr("coalesce(octet_length(value), 0) = 0"), "empty")
        .when(~F.col("well_formed"), "malformed")
        .when(F.expr("coalesce(symbol, '') = ''"), "no_symbol")
        .when(F.isnull(parse_timestamp("timestamp")), "bad_time")
        .when(~is_positive("priceUsd").eqNullSafe(True), "bad_price")
    )
    return with_columns_once(quotes, {"reason": reason})


def recover_quotes(rejected: DataFrame) -> DataFrame:
    """Reparse rejected messages leniently and return quotes with a valid symbol, time and price.

    Truncated JSON is parsed up to its last complete field, so truncated numbers are never accepted.
    Field names match case-insensitively, at the top level only. A missing symbol falls back to the
    message key, and timestamps may be in epoch milliseconds. No values are imputed.
    """
    text = F.regexp_replace(decode_utf8_lossy("value"), _PREAMBLE_PATTERN, "")
    parsed = with_json_object(
        rejected, "members", repair_truncated_json(text), "map<string, string>"
    )
    raw_columns = {
        name: get_member_ignore_case("members", name) for name in QUOTE_FIELDS
    }
    extracted = with_columns_once(parsed, raw_columns)
    time_from_millis = F.when(
        F.col("timestamp").rlike(_EPOCH_MILLIS_PATTERN),
        from_epoch_micros("1000 * bigint(timestamp)"),
    )
    quote_columns = {
        "symbol": F.coalesce(F.expr("nullif(symbol, '')"), decode_utf8_strict("key")),
        "quote_time": F.coalesce(parse_timestamp("timestamp"), time_from_millis),
        **cast_numeric_fields(NUMERIC_FIELDS),
    }
    return (
        with_columns_once(extracted, quote_columns)
        .filter(
            F.expr("symbol <> '' AND quote_time IS NOT NULL") & is_positive("priceUsd")
        )
        .select(*MESSAGE_ID_FIELDS, "reason", *QUOTE_KEY, *NUMERIC_FIELDS)
    )
