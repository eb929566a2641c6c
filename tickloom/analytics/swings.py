"""Exact, parallel detection of price swing turning points (the zigzag indicator).

Swing detection is sequential: whether a quote confirms a reversal depends on all earlier quotes.
Most assets are scanned in a single pass. Skewed assets are split into time slices, which works
because only a new high or low within a slice can extend or reverse the incoming trend, and from
that quote onward the earlier state no longer matters:

1. For each slice, list its successive highs and lows, each with the trend the slice would end in if
   that quote were the first to change the incoming trend.
2. For each asset, scan these short lists to determine the starting trend of every slice.
3. Replay the slices that contain reversals from their known starting trend.

Each scan loops over reversals and uses numpy to search the quotes in between.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import epoch_micros, from_epoch_micros
from tickloom.operators.ordering import SLICE_COLUMN
from tickloom.operators.projection import alias_columns
from tickloom.operators.scan import scan_groups
from tickloom.transforms.prices import deduplicate_prices
from tickloom.transforms.series import (
    Slices,
    estimate_asset_skew,
    order_by_quote_time,
    apply_per_asset,
)

_TREND_SCHEMA = "rising boolean, extreme_at bigint, extreme double, turns bigint"
_SLICE_SCHEMA = f"symbol string, {SLICE_COLUMN} bigint"
_INITIAL_SEARCH_SIZE = 64


class _Trend(NamedTuple):
    """Zigzag state: direction, candidate turning point and number of confirmed reversals."""

    rising: bool
    extreme_at: int
    extreme: float
    turns: int


class _Quotes(NamedTuple):
    moments: np.ndarray
    prices: np.ndarray

    def trend(self, index: int, rising: bool, turns: int) -> _Trend:
        return _Trend(rising, self.moments[index], self.prices[index], turns)


# Each asset starts in an uptrend from zero, so its first quote becomes the candidate peak.
_INITIAL_TREND = _Trend(True, 0, 0.0, 0)


@dataclass(frozen=True)
class _Zigzag:
    fall: float
    rise: float

    def slice_endings(self, rows: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        """Step 1: list each slice's new highs and lows with the end trend each one leads to.

        Of consecutive extremes that share an end trend, only the last is kept.
        """
        end_trends, extremes = [], []
        for start, quotes in _iter_quote_groups(rows, bounds):
            cache = {}
            by_kind = [
                self._records(quotes, is_high, cache, end_trends)
                for is_high in (True, False)
            ]
            merged = np.concatenate(by_kind)
            merged = merged[np.argsort(merged[:, 0], kind="stable")]
            extremes.append(
                merged[np.diff(merged[:, 2], append=-1) != 0] + [start, 0, 0]
            )
        indices, is_high, trend_ids = np.concatenate(extremes).T
        result = rows.loc[indices, ["symbol", SLICE_COLUMN, "priceUsd"]].reset_index(
            drop=True
        )
        result = result.assign(
            step=np.arange(len(indices)), is_high=is_high.astype(bool)
        )
        return result.join(
            pd.DataFrame(end_trends).take(trend_ids).reset_index(drop=True)
        )

    def slice_starts(self, rows: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        """Step 2: return the starting trend of each slice that contains a reversal."""
        columns = "symbol", SLICE_COLUMN, "priceUsd", "is_high", *_Trend._fields
        symbols, slices, prices, is_high, *end_fields = (
            rows[name].to_numpy() for name in columns
        )
        start_trends, trend = [], _INITIAL_TREND
        for start, end in pairwise(
            np.union1d(bounds, np.flatnonzero(np.diff(slices)) + 1)
        ):
            if start and symbols[start] != symbols[start - 1]:
                trend = _INITIAL_TREND
            extremes = prices[start:end]
            with_trend = is_high[start:end] == trend.rising
            extends = (
                extremes > trend.extreme if trend.rising else extremes < trend.extreme
            )
            changes = np.where(
                with_trend,
                extends,
                self._confirms(extremes, trend.extreme, trend.rising),
            )
            if changes[first_change := changes.argmax()]:
                *end_state, later_turns = (
                    field[start + first_change] for field in end_fields
                )
                if turns := later_turns + (not with_trend[first_change]):
                    start_trends.append((symbols[start], slices[start], *trend))
                trend = _Trend(*end_state, trend.turns + turns)
        return pd.DataFrame(
            start_trends, columns=["symbol", SLICE_COLUMN, *_Trend._fields]
        )

    def turns(self, rows: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        """Step 3: return each completed trend with the time its reversal was confirmed.

        Also used for unsliced series. The rows of each group carry its starting trend.
        """
        first_rows = rows.take(bounds[:-1]).itertuples()
        reversals = []
        for (_, quotes), first_row in zip(_iter_quote_groups(rows, bounds), first_rows):
            start_trend = _Trend(*(getattr(first_row, name) for name in _Trend._fields))
            trend, index = self._leg(quotes, start_trend, 0)
            while index is not None:
                reversals.append((first_row.symbol, *trend, quotes.moments[index]))
                next_trend = quotes.trend(index, not trend.rising, trend.turns + 1)
                trend, index = self._leg(quotes, next_trend, index + 1)
        return pd.DataFrame(reversals, columns=["symbol", *_Trend._fields, "confirmed"])

    def _confirms(self, prices: np.ndarray, extremes, rising: bool) -> np.ndarray:
        return (
            prices <= self.fall * extremes if rising else prices >= self.rise * extremes
        )

    def _leg(
        self, quotes: _Quotes, trend: _Trend, start: int
    ) -> tuple[_Trend, int | None]:
        """Scan from `start` for the quote that reverses `trend`, doubling the chunk size each time.

        Returns the updated trend and that quote's index, which is None if there is no reversal.
        """
        extreme_fn = np.maximum if trend.rising else np.minimum
        chunk_size = _INITIAL_SEARCH_SIZE
        while len(prices := quotes.prices[start : start + chunk_size]):
            extremes = extreme_fn(extreme_fn.accumulate(prices), trend.extreme)
            reversal_offsets = np.flatnonzero(
                self._confirms(prices, extremes, trend.rising)
            )
            extreme = extremes[reversal_offsets[0] if len(reversal_offsets) else -1]
            if extreme != trend.extreme:
                index = start + np.argmax(prices == extreme)
                trend = quotes.trend(index, trend.rising, trend.turns)
            if len(reversal_offsets):
                return trend, start + reversal_offsets[0]
            start = start + chunk_size
            chunk_size = 2 * chunk_size
        return trend, None

    def _records(
        self, quotes: _Quotes, is_high: bool, cache: dict, end_trends: list
    ) -> np.ndarray:
        """Return (quote index, `is_high`, index into `end_trends`) for every new high or low.

        The first quote counts as both. All extremes in a leg lead to the same end trend, so it is
        computed and appended to `end_trends` only once per leg.
        """
        extremes = (np.maximum if is_high else np.minimum).accumulate(quotes.prices)
        indices = np.flatnonzero(np.diff(extremes, prepend=np.nan))
        timestamps = quotes.moments[indices]
        trend_ids = np.empty_like(indices)
        cursor = 0
        while cursor < len(indices):
            leg = self._leg(
                quotes, quotes.trend(indices[cursor], is_high, 0), indices[cursor] + 1
            )
            leg_end = np.searchsorted(timestamps, leg[0].extreme_at, "right")
            trend_ids[cursor:leg_end], cursor = len(end_trends), leg_end
            end_trends.append(self._ending(quotes, *leg, cache))
        return np.stack([indices, np.full_like(indices, is_high), trend_ids], axis=1)

    def _ending(
        self, quotes: _Quotes, trend: _Trend, index: int | None, cache: dict
    ) -> _Trend:
        """Return the slice's end trend after a leg, counting reversals from that leg onward.

        Scans from different quotes converge quickly, so `cache` memoizes the result per reversal.
        """
        path = []
        while index is not None and (index, trend.rising) not in cache:
            path.append((index, trend.rising))
            trend, index = self._leg(
                quotes, quotes.trend(index, not trend.rising, 0), index + 1
            )
        end_trend = cache.get((index, trend.rising), trend)
        for reversal in reversed(path):
            cache[reversal] = end_trend = end_trend._replace(turns=end_trend.turns + 1)
        return end_trend


def price_swings(
    quotes: DataFrame, fall: float = 0.95, rise: float = 1.05
) -> DataFrame:
    """Return each asset's alternating peaks and troughs.

    A peak is confirmed by a price of at most `fall` times the peak, and a trough by a price of at
    least `rise` times the trough.
    """
    if not 0 < fall < 1 < rise:
        raise ValueError("a fall must be a factor below 1, and a rise one above 1")
    zigzag = _Zigzag(fall, rise)
    skew = estimate_asset_skew(quotes)

    def find_turning_points(timestamped_quotes: DataFrame, slices: Slices) -> DataFrame:
        ordering = order_by_quote_time(slices)
        prices = ordering.sliced(deduplicate_prices(timestamped_quotes))
        prices = prices.withColumn("moment", epoch_micros("quote_time")).drop(
            "quote_time"
        )
        if ordering.is_whole:
            initial_state = dict(zip(_Trend._fields, map(F.lit, _INITIAL_TREND)))
            keys = ordering.keys
            seeded = prices.withColumns(initial_state)
        else:
            keys = ordering.slice_keys
            seeded = ordering.spread(prices).join(
                _slice_start_trends(prices, zigzag, skew.tasks), keys
            )
        schema = f"symbol string, {_TREND_SCHEMA}, confirmed bigint"
        return scan_groups(seeded, keys, ["moment"], zigzag.turns, schema, skew.tasks)

    return apply_per_asset(quotes, find_turning_points, skew).select(
        "symbol",
        *alias_columns(
            turn_no="int(turns + 1)",
            kind="if(rising, 'peak', 'trough')",
            turn_time=from_epoch_micros("extreme_at"),
            priceUsd="extreme",
            confirmed_at=from_epoch_micros("confirmed"),
        ),
    )


def _iter_quote_groups(
    rows: pd.DataFrame, bounds: np.ndarray
) -> Iterator[tuple[int, _Quotes]]:
    timestamps = rows["moment"].to_numpy()
    prices = rows["priceUsd"].to_numpy()
    for start, end in pairwise(bounds):
        yield start, _Quotes(timestamps[start:end], prices[start:end])


def _slice_start_trends(
    prices: DataFrame, zigzag: _Zigzag, num_tasks: int | None
) -> DataFrame:
    """Return the starting trend of every slice in which a reversal is confirmed."""
    end_schema = f"{_SLICE_SCHEMA}, priceUsd double, step bigint, is_high boolean, {_TREND_SCHEMA}"
    keys = ["symbol", SLICE_COLUMN]
    end_trends = scan_groups(
        prices, keys, ["moment"], zigzag.slice_endings, end_schema, num_tasks
    )
    start_schema = f"{_SLICE_SCHEMA}, {_TREND_SCHEMA}"
    return scan_groups(
        end_trends,
        ["symbol"],
        [SLICE_COLUMN, "step"],
        zigzag.slice_starts,
        start_schema,
    )
