"""Lenient parsing of numeric strings and validation of numeric fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_PATTERN = (
    r"(?i)^\s*([+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?[df]?|inf(inity)?)|nan)\s*\z"
)
_DECIMAL_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*\z"
_BARE_FRACTION_PATTERN = r"^\s*[+-]?\.\d*\s*\z"
_INFINITY = "double('Infinity')"


def parse_double(text: str) -> Column:
    """Parse decimal or scientific notation, NaN or infinity as a double; otherwise return null.

    A plain cast would also accept hexadecimal floats, signed NaN and surrounding control characters.
    The regex rejects those, and a fast path skips it for typical input that cannot be any of them.
    """
    is_fast_path = (
        f"{text} > '+' AND substring(binary({text}), -1) BETWEEN binary('0') AND binary('9') "
        f"AND NOT contains({text}, 'x') AND NOT contains({text}, 'X')"
    )
    is_castable = f"({is_fast_path}) OR {text} RLIKE r'{_DOUBLE_PATTERN}'"
    return F.expr(f"CASE WHEN {is_castable} THEN try_cast({text} AS double) END")


def parse_int(text: str) -> Column:
    """Parse a decimal string, truncating to an int; null for exponents, overflow or invalid input."""
    return F.expr(f"""coalesce(
            try_cast(regexp_extract({text}, r'{_DECIMAL_PATTERN}', 1) AS int),
            CASE WHEN {text} RLIKE r'{_BARE_FRACTION_PATTERN}' THEN 0 END)""")


def is_finite(number: str) -> Column:
    """Check that the number is neither NaN nor infinite, returning null for null input.

    Written as a range comparison to allow predicate pushdown.
    """
    return F.expr(f"{number} > -{_INFINITY} AND {number} < {_INFINITY}")


def is_positive(number: str) -> Column:
    """Check that the number is finite and greater than zero, returning null for null input."""
    return F.expr(f"{number} > 0 AND {number} < {_INFINITY}")


def finite_or_null(number: str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(number), F.expr(number))


def or_zero(number: str) -> Column:
    """Replace null and negative zero with zero, preserving the numeric type."""
    return F.expr(f"coalesce({number}, 0) + 0")
