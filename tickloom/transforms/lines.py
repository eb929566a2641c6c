"""Parsing of stored line protocol into its three components or into points."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.line_protocol import (
    field_text,
    series_measurement,
    series_symbol,
)
from tickloom.functions.numbers import or_zero
from tickloom.functions.times import floor_div, from_epoch_micros
from tickloom.operators.projection import alias_columns, with_columns_once
from tickloom.schemas import NUMERIC_FIELDS
from tickloom.transforms.quotes import cast_numeric_fields


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each `line` into `series`, `fields` and `time_ns` columns.

    When all fields are numeric, only the series can contain spaces, so lines are split from the right.
    """
    series_length_expr = "octet_length(line) - octet_length(tail) - 1"
    return lines.selectExpr("line", "substring_index(line, ' ', -2) AS tail").select(
        "line",
        *alias_columns(
            series=f"string(substring(binary(line), 1, {series_length_expr}))",
            fields="substring_index(tail, ' ', 1)",
            time_ns="try_cast(substring_index(tail, ' ', -1) AS bigint)",
        ),
    )


def describe_lines(lines: DataFrame) -> DataFrame:
    """Summarize each line's series, timestamp and fields for inspection before a bulk load."""
    return split_lines(lines).select(
        "series",
        "time_ns",
        *alias_columns(
            rank_field=F.concat(
                F.lit("rank="), field_text("fields", "rank"), F.lit("i")
            ),
            field_count="octet_length(fields) - octet_length(replace(fields, '='))",
        ),
        "line",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into point columns and an `is_point` validity flag.

    A valid line has `symbol` as its only tag, parseable numbers and a timestamp. Missing fields
    default to zero, unknown fields are ignored, and the timestamp is floored to microseconds.
    """
    extract_exprs = {
        "measurement": series_measurement("series"),
        "symbol": series_symbol("series"),
        "micros": floor_div("time_ns", 1000),
        **{name: field_text("fields", name) for name in NUMERIC_FIELDS},
    }
    extracted = with_columns_once(split_lines(lines), extract_exprs)
    presence_flags = {f"{name}_given": F.col(name) != "" for name in NUMERIC_FIELDS}
    typed = with_columns_once(
        extracted, {**presence_flags, **cast_numeric_fields(NUMERIC_FIELDS)}
    )

    conditions = [
        F.expr("symbol <> '' AND micros IS NOT NULL"),
        F.expr(" OR ".join(presence_flags)),
        *[F.isnotnull(name) | ~F.col(f"{name}_given") for name in NUMERIC_FIELDS],
    ]
    return typed.select(
        "line",
        reduce(and_, conditions).alias("is_point"),
        "measurement",
        "symbol",
        from_epoch_micros("micros").alias("point_time"),
        *alias_columns(**{name: or_zero(name) for name in NUMERIC_FIELDS}),
    )
