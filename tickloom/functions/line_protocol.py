"""Formatting and parsing of line protocol, a text ingestion format for time-series databases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite
from tickloom.functions.times import epoch_micros
from tickloom.schemas import NUMERIC_FIELDS

# Escaping rules: the characters to backslash-escape in each part, and whitespace escape sequences.
_MEASUREMENT_SPECIALS = "[, ]"
_TAG_SPECIALS = "[,= ]"
_WHITESPACE_ESCAPES = {"\n": r"\n", "\t": r"\t", "\r": r"\r"}
_SERIES_PATTERN = r"^(?!#)((?:\\[, ]|[^, ])++),symbol=((?:\\[,= ]|[^,= ])++)\z"


def fits_line_protocol(timestamp: str) -> Column:
    """Check that the timestamp's year is representable as 64-bit nanoseconds since 1970."""
    return F.expr(f"year({timestamp}) BETWEEN 1970 AND 2261")


def point_line() -> Column:
    """Format a point as a line: series key, fields sorted by name, and nanosecond timestamp.

    The protocol cannot represent NaN or infinity, so fields with those values are omitted.
    """
    return F.concat(
        _escape("measurement", _MEASUREMENT_SPECIALS),
        F.lit(",symbol="),
        _escape("symbol", _TAG_SPECIALS),
        F.lit(" "),
        F.concat_ws(",", *[_field(name) for name in sorted(NUMERIC_FIELDS)]),
        F.lit(" "),
        (epoch_micros("point_time") * 1000).cast("string"),
    )


def series_measurement(series: str) -> Column:
    """Extract the measurement from a series key whose only tag is `symbol`, or '' otherwise."""
    return _unescape(
        F.regexp_extract(series, _SERIES_PATTERN, 1), _MEASUREMENT_SPECIALS
    )


def series_symbol(series: str) -> Column:
    """Extract the symbol from a series key whose only tag is `symbol`, or '' otherwise."""
    return _unescape(F.regexp_extract(series, _SERIES_PATTERN, 2), _TAG_SPECIALS)


def field_text(fields: str, name: str) -> Column:
    """Extract the last raw value of field `name` without its `i` integer suffix, or '' if absent."""
    raw_value = (
        f"substring_index(substring_index(',' || {fields}, ',{name}=', -1), ',', 1)"
    )
    return F.expr(f"trim(TRAILING 'i' FROM {raw_value})")


def _field(name: str) -> Column:
    if name == "rank":
        return F.expr("concat('rank=', cast(rank AS string), 'i')")
    return F.when(is_finite(name), F.expr(f"concat('{name}=', cast({name} AS string))"))


def _escape(column: str, special_chars: str) -> Column:
    text = F.regexp_replace(column, special_chars, r"\\$0")
    for character, escape_sequence in _WHITESPACE_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape_sequence))
    return text


def _unescape(text: Column, special_chars: str) -> Column:
    for character, escape_sequence in _WHITESPACE_ESCAPES.items():
        text = F.replace(text, F.lit(escape_sequence), F.lit(character))
    return F.regexp_replace(text, rf"\\({special_chars})", "$1")
