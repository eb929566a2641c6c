"""Helpers for quote timestamps, time buckets and durations.

Timestamps are `timestamp_ntz` values in UTC. These helpers use interval arithmetic because
`date_trunc` and `date_format` convert through the session time zone and would shift timestamps
that fall in a daylight-saving gap.
"""

import re
from collections.abc import Collection
from datetime import date, datetime, timedelta
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY, "w": WEEK}
_DURATION_PATTERN = r"([0-9]{1,5})([smhdw])"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ONE_MICRO = "INTERVAL '0.000001' SECOND"


def micros(span: timedelta) -> int:
    return span // MICROSECOND


def format_interval(span: timedelta) -> str:
    """Format a duration as a whole-second interval for triggers, watermarks and windows."""
    return f"{span // SECOND} seconds"


def parse_duration(text: str) -> timedelta:
    """Parse a positive duration like `90m` or `7d`: up to five digits, then s, m, h, d or w."""
    match = re.fullmatch(_DURATION_PATTERN, text)
    if not match or not int(match[1]):
        raise ValueError(f"not a duration: {text!r}")
    return int(match[1]) * _UNITS[match[2]]


def parse_lookback(text: str) -> timedelta:
    """Parse a relative range start such as `-1h` into a lookback duration."""
    if not text.startswith("-"):
        raise ValueError(f"a range start is '-' and a duration, not {text!r}")
    return parse_duration(text[1:])


def date_spans(dates: Collection[date], max_spans: int = 32) -> list[tuple[date, date]]:
    """Cover `dates` with at most `max_spans` inclusive ranges, split at the largest gaps.

    With a single range, one outlier date could stretch it over years and defeat data skipping.
    """
    sorted_dates = sorted(dates)
    gaps = [
        (before, after)
        for before, after in pairwise(sorted_dates)
        if after - before > DAY
    ]
    largest_gaps = sorted(
        nlargest(max_spans - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    starts = sorted_dates[:1] + [after for _, after in largest_gaps]
    ends = [before for before, _ in largest_gaps] + sorted_dates[-1:]
    return list(zip(starts, ends))


def duration_micros(text: str, prefix: str = "") -> Column:
    """Parse `prefix` followed by a duration into microseconds, or null if it does not match."""
    amount = f"try_cast(regexp_extract({text}, r'^{prefix}{_DURATION_PATTERN}\\z', 1) AS bigint)"
    unit_cases = " ".join(
        f"WHEN '{unit}' THEN {micros(span)}L" for unit, span in _UNITS.items()
    )
    return F.expr(f"nullif({amount}, 0) * CASE right({text}, 1) {unit_cases} END")


def parse_timestamp(text: str) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.ffffff]`, returning null for other formats or invalid values."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({text} AS timestamp_ntz) END"
    )


def format_timestamp(time_col: str) -> Column:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SS.ffffff`, omitting a zero fraction."""
    text = f"replace(cast({time_col} AS string), ' ', 'T')"
    return F.expr(
        f"CASE WHEN contains({text}, '.') THEN rpad({text}, 26, '0') ELSE {text} END"
    )


def time_literal(moment: datetime) -> Column:
    """Convert a naive `datetime` to a literal; `lit` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def in_range(time_col: str, start: datetime, stop: datetime) -> Column:
    """Check whether `time_col` is in the half-open range `[start, stop)`."""
    return (F.expr(time_col) >= time_literal(start)) & (
        F.expr(time_col) < time_literal(stop)
    )


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the signed difference `end_col - start_col` in microseconds."""
    return F.expr(_elapsed_micros_sql(start_col, end_col))


def epoch_micros(time_col: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.expr(_elapsed_micros_sql(_EPOCH_SQL, time_col))


def from_epoch_micros(micros_expr: str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(f"{_EPOCH_SQL} + ({micros_expr}) * {_ONE_MICRO}")


def from_instant(instant: str) -> Column:
    """Convert a time-zone-aware `timestamp` to a `timestamp_ntz` in UTC."""
    return from_epoch_micros(f"unix_micros({instant})")


def floor_div(dividend: str, divisor: int | str) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.expr(f"{_floor_to_multiple_sql(dividend, divisor)} div {divisor}")


def period_no(time_col: str, width: timedelta) -> Column:
    """Return the index of the `width` period containing `time_col`, counted from the Unix epoch."""
    return floor_div(_elapsed_micros_sql(_EPOCH_SQL, time_col), micros(width))


def period_from_no(period_index: str, width: timedelta) -> Column:
    """Convert an index from `period_no` back to the period's start time."""
    return from_epoch_micros(f"{period_index} * {micros(width)}")


def period_start(time_col: str, width: timedelta) -> Column:
    """Truncate `time_col` to the start of its minute, hour or other period of length `width`."""
    return from_epoch_micros(
        _floor_to_multiple_sql(_elapsed_micros_sql(_EPOCH_SQL, time_col), micros(width))
    )


def _elapsed_micros_sql(start: str, end: str) -> str:
    return f"((({end}) - ({start})) div {_ONE_MICRO})"


def _floor_to_multiple_sql(value: str, step: int | str) -> str:
    return f"(({value}) - pmod({value}, {step}))"
