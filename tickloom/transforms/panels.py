"""Transformations that parse saved dashboard panel settings and join panels to their points."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MICROSECOND, duration_micros
from tickloom.operators.lookup import lookup_join
from tickloom.operators.projection import alias_columns
from tickloom.schemas import NUMERIC_FIELDS

SERIES_KEY = ("measurement", "symbol")

_MAX_PUSHDOWN_SYMBOLS = 1000


@dataclass(frozen=True)
class PanelReach:
    """Scan bounds for a set of panels: the `longest` lookback and a `symbols` predicate."""

    longest: timedelta
    symbols: Column

    @classmethod
    def of(cls, panels: DataFrame) -> "PanelReach":
        """Compute the scan bounds, omitting the symbol filter if the list is too long to prune data."""
        lookbacks = (
            filter_valid_panels(panels)
            .groupBy("symbol")
            .agg(*alias_columns(longest="max(lookback)"))
        )
        rows = lookbacks.orderBy(F.desc("longest")).take(_MAX_PUSHDOWN_SYMBOLS + 1)
        symbol_filter = F.col("symbol").isin(
            [row.symbol for row in rows if row.symbol is not None]
        )
        max_lookback = rows[0].longest * MICROSECOND if rows else timedelta()
        return cls(
            max_lookback,
            symbol_filter if len(rows) <= _MAX_PUSHDOWN_SYMBOLS else F.lit(True),
        )

    def start(self, viewed_at: datetime) -> datetime:
        """Return the earliest timestamp that any panel displays at `viewed_at`."""
        return viewed_at - min(self.longest, viewed_at - datetime.min)


def with_durations(panels: DataFrame) -> DataFrame:
    """Add `lookback` (time range) and `every` (window size) in microseconds, or null if invalid."""
    return panels.withColumns(
        {
            "lookback": duration_micros("range_start", prefix="-"),
            "every": duration_micros("window_every"),
        }
    )


def has_known_field() -> Column:
    """Return a case-sensitive predicate that checks whether `field_name` is a numeric field."""
    return F.col("field_name").isin(*NUMERIC_FIELDS)


def filter_valid_panels(panels: DataFrame) -> DataFrame:
    """Return the panels with a valid range and a known numeric field, adding duration columns."""
    return with_durations(panels).filter(F.isnotnull("lookback") & has_known_field())


def field_value() -> Column:
    """Return the value of the column named by `field_name`, cast to double."""
    cases = " ".join(f"WHEN '{name}' THEN double({name})" for name in NUMERIC_FIELDS)
    return F.expr(f"CASE field_name {cases} END")


def join_panel_values(panels: DataFrame, points: DataFrame) -> DataFrame:
    """Join each panel to the points in its series, adding `_time` and `_value`."""
    joined = lookup_join(points, panels, SERIES_KEY, spread_by=["point_time"])
    return joined.select(
        *panels.columns, *alias_columns(_time="point_time", _value=field_value())
    )
