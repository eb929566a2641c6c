"""Conversion of quotes to time-series points, and of points to long format for dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import or_zero
from tickloom.operators.projection import alias_columns
from tickloom.schemas import ARRIVAL_FIELDS, MEASUREMENT, NUMERIC_FIELDS
from tickloom.transforms.quotes import with_quote_time


def to_points(
    quotes: DataFrame, measurement: str = MEASUREMENT, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert timestamped quotes to points. Point fields are non-nullable, so nulls become zero."""
    return quotes.select(
        *alias_columns(
            measurement=F.lit(measurement), symbol="symbol", point_time="quote_time"
        ),
        *alias_columns(**{name: or_zero(name) for name in NUMERIC_FIELDS}),
        *keep,
    )


def to_points_with_arrival(
    quotes: DataFrame, measurement: str = MEASUREMENT
) -> DataFrame:
    """Convert parsed messages to points, keeping the arrival columns that resolve upsert conflicts.

    A missing timestamp falls back to `logged_at`. Quotes with an unparseable timestamp or no symbol
    are dropped.
    """
    timestamped_quotes = (
        with_quote_time(quotes.filter("symbol <> ''"))
        .withColumn(
            "quote_time", F.expr("if(timestamp IS NULL, logged_at, quote_time)")
        )
        .filter("quote_time IS NOT NULL")
    )
    return to_points(timestamped_quotes, measurement, keep=ARRIVAL_FIELDS)


def unpivot_points(
    points: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Unpivot to one row per point and field: `_time`, `_measurement`, `symbol`, `_field`, `_value`.

    Pass the required `fields` instead of filtering on `_field`, so unused columns are pruned.
    """
    wide = points.selectExpr(
        "point_time AS _time",
        "measurement AS _measurement",
        "symbol",
        *[f"double({name}) AS {name}" for name in fields],
    )
    return wide.unpivot(
        ["_time", "_measurement", "symbol"], list(fields), "_field", "_value"
    )
