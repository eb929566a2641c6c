"""Tests for analytics logic that the SQL comparison does not fully cover: parameters, estimates and swings."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from math import exp, log, nan
from random import Random

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.rows import START, time_at, create_df, make_message, make_quote
from tickloom.analytics.archive_quality import feed_coverage
from tickloom.analytics.backtest import breakout_backtest
from tickloom.analytics.dashboards import field_series, panel_window_means
from tickloom.analytics.market import cap_leaderboard
from tickloom.analytics.risk import max_drawdown, value_at_risk
from tickloom.analytics.sketches import (
    CHANGE_QUANTILES,
    change_quantiles,
    daily_distincts,
    heavy_keys,
)
from tickloom.analytics.swings import price_swings
from tickloom.schemas import MESSAGE_SCHEMA, PANEL_SCHEMA, POINT_SCHEMA, QUOTE_SCHEMA

INVALID_QUOTES = [
    {},
    make_quote("", START),
    make_quote(None, START),
    make_quote("a", "soon"),
]


def sequential_swings(symbol, quotes):
    kind, candidate, turn_no = "peak", quotes[0], 0
    for time, price in quotes:
        if (
            price <= 0.95 * candidate[1]
            if kind == "peak"
            else price >= 1.05 * candidate[1]
        ):
            turn_no += 1
            yield symbol, turn_no, kind, *candidate, time
            kind = "trough" if kind == "peak" else "peak"
            candidate = (time, price)
        elif price > candidate[1] if kind == "peak" else price < candidate[1]:
            candidate = time, price


@pytest.mark.parametrize("width", [None, "1m", "4m", "50m", "1w"])
def test_swings_match_sequential_reference_for_any_slice_width(
    spark, slice_assets, width
):
    if width:
        slice_assets(width)
    rng, series = Random(1), {}
    for i in range(60):
        log_return, volatility, quotes = 0.0, rng.choice([0.003, 0.02, 0.06]), []
        for minute in range(200):
            log_return += rng.gauss(0, volatility)
            boundary_price = rng.choice(
                [94.9, 95.0, 95.1, 97.0, 99.75, 99.9, 100.0, 100.1]
            )
            quotes.append(
                (
                    time_at(minute),
                    boundary_price if i % 3 == 0 else round(100 * exp(log_return), 1),
                )
            )
        series[f"s{i}"] = quotes
    rows = [
        make_quote(symbol, *row) for symbol, quotes in series.items() for row in quotes
    ]
    assert_rows_equal(
        price_swings(create_df(spark, rows + INVALID_QUOTES, QUOTE_SCHEMA)),
        [
            swing
            for symbol, quotes in series.items()
            for swing in sequential_swings(symbol, quotes)
        ],
    )


@pytest.mark.parametrize("width", [None, "1m", "3m", "1w"])
def test_drawdown_uses_earliest_peak_and_trough(spark, slice_assets, width):
    if width:
        slice_assets(width)
    series = {
        "tied": [8, 10, 9, 10, 5, 7, 5, 10, 20, 10],
        "rising": [1, 1, 2],
        "sunk": [4, 1, 3],
    }
    rows = [
        make_quote(s, time_at(i), float(p))
        for s, prices in series.items()
        for i, p in enumerate(prices)
    ]
    assert_rows_equal(
        max_drawdown(create_df(spark, rows, QUOTE_SCHEMA)),
        [
            ("tied", 0.5, time_at(1), 10.0, time_at(4), 5.0, time_at(7)),
            ("rising", 0.0, None, None, None, None, None),
            ("sunk", 0.75, time_at(0), 4.0, time_at(1), 1.0, None),
        ],
    )


def test_value_at_risk_requires_only_one_return(spark):
    rows = [
        make_quote("a", time_at(0), 100.0),
        make_quote("a", time_at(60), 98.0),
        make_quote("no return", time_at(0)),
    ]
    loss = log(100 / 98)
    assert_rows_equal(
        value_at_risk(create_df(spark, rows, QUOTE_SCHEMA)), [("a", 1, loss, loss)]
    )


def test_missing_day_has_zero_coverage_except_during_full_feed_outage(spark):
    days = {"steady": [0, 1, 2, 4, 5], "patchy": [1, 4]}
    rows = [
        make_quote(symbol, time_at(days=day)) for symbol in days for day in days[symbol]
    ]
    coverage_df = feed_coverage(
        create_df(
            spark, [*rows, make_quote("steady", time_at(1, days=4))], QUOTE_SCHEMA
        )
    )
    assert_rows_equal(
        coverage_df.filter("symbol = 'patchy'").selectExpr(
            "day(day)", "minutes", "coverage"
        ),
        [(11, 1, 1.0), (12, 0, 0.0), (14, 1, 0.5)],
    )


def test_backtest_trades_at_next_close_after_each_signal(spark):
    closes = [10, 10, 11, 20, 40, 19, 30, 50, 25, 100]
    rows = [
        make_quote("a", time_at(hours=3 * i), float(close))
        for i, close in enumerate(closes)
    ]
    result_df = breakout_backtest(
        create_df(spark, rows + INVALID_QUOTES, QUOTE_SCHEMA), [2, 7, 9], fee=0.1
    )
    assert_rows_equal(
        result_df,
        [
            ("a", 2, 2, 2, 30 / 20 * 100 / 25 * 0.9**4, 10.0),
            ("a", 7, 0, 0, 100 / 25 * 0.9, 10.0),
            ("a", 9, 0, 0, 1.0, 10.0),
        ],
    )


def test_leaderboard_reports_previous_rank_outside_top_n(spark):
    caps = [
        ("a", 0, 5),
        ("b", 0, 3),
        ("c", 0, 1),
        ("d", 0, 1),
        ("d", 60, 6),
        ("new", 60, 2),
    ]
    rows = [
        make_quote(symbol, time_at(minute), marketCapUsd=float(cap))
        for symbol, minute, cap in caps
    ]
    assert_rows_equal(
        cap_leaderboard(create_df(spark, rows, QUOTE_SCHEMA), count=2),
        [
            (time_at(0), 1, "a", 5.0, 0.5, None),
            (time_at(0), 2, "b", 3.0, 0.3, None),
            (time_at(60), 1, "d", 6.0, 0.75, 4),
            (time_at(60), 2, "new", 2.0, 0.25, None),
        ],
    )


def test_field_series_applies_filter_parameters(spark):
    rows = [
        {
            "measurement": measurement,
            "symbol": symbol,
            "point_time": time_at(minute),
            "rank": 4,
        }
        for measurement in ("m", "other")
        for symbol in ("it's", "IT'S")
        for minute in (-16, -15, -1, 0)
    ]
    points_df = create_df(spark, rows, POINT_SCHEMA)
    assert_rows_equal(
        field_series(points_df, "it's", START, "-15m", "rank", "m"),
        [(time_at(minute), "m", "it's", "rank", 4.0) for minute in (-15, -1)],
    )
    assert_rows_equal(field_series(points_df, "it's", START, "-15m", "RANK", "m"), [])


def test_panel_with_many_windows_emits_each_window_once(spark):
    panels_df = create_df(spark, [(1, "m", "rank", "a", "-7h", "1s")], PANEL_SCHEMA)
    windows_df = panel_window_means(
        panels_df, create_df(spark, [], POINT_SCHEMA), START
    )
    assert_rows_equal(
        windows_df, [(1, time_at(seconds=-n), 0, None) for n in range(1, 7 * 3600 + 1)]
    )


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    rng = Random(2)
    rows = [
        make_quote(f"s{rng.randrange(size)}", time_at(rng.randrange(3), days=day))
        for day, size in [(0, 30_000), (1, 1), (6, 40), (7, 3000), (20, 5)]
        for _ in range(size)
    ]
    estimates = collect_rows(
        daily_distincts(
            create_df(spark, rows + INVALID_QUOTES, QUOTE_SCHEMA).coalesce(1)
        )
    )
    assert len(estimates) == 5
    for day, archived_rows, *counts in estimates:
        start_date, end_date = str(day - timedelta(days=6)), str(day)
        week_keys = [
            (r["symbol"], r["timestamp"])
            for r in rows
            if start_date <= r["timestamp"][:10] <= end_date
        ]
        day_keys = [key for key in week_keys if key[1].startswith(end_date)]
        assert archived_rows == len(day_keys)
        exact_counts = [len(set(day_keys)), len(dict(day_keys)), len(dict(week_keys))]
        assert counts == pytest.approx(exact_counts, rel=0.05, abs=2)

    duplicated_df = create_df(
        spark, rng.sample(rows * 2, 2 * len(rows)), QUOTE_SCHEMA
    ).repartition(5)
    assert_rows_equal(
        daily_distincts(duplicated_df),
        [(day, 2 * count, *rest) for day, count, *rest in estimates],
    )


def test_quantile_estimates_are_input_values_within_rank_tolerance(spark):
    rng = Random(3)
    days = {
        0: [rng.expovariate(1) for _ in range(30_000)],
        1: [1.0, 1.0, 7.0],
        2: [-3.0],
    }
    rows = [
        make_quote("a", time_at(days=d), changePercent24Hr=x)
        for d, xs in days.items()
        for x in xs
    ]
    rows += [
        *INVALID_QUOTES,
        make_quote("a", START, changePercent24Hr=nan),
        make_quote("a", time_at(days=3)),
    ]
    result = sorted(
        collect_rows(
            change_quantiles(create_df(spark, rows, QUOTE_SCHEMA).repartition(7))
        )
    )
    for (_, count, *estimates), values in zip(
        result, map(sorted, days.values()), strict=True
    ):
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(CHANGE_QUANTILES.values(), estimates):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_detects_heavy_hitters_in_long_tail_distribution(spark):
    keys = (
        [b"big"] * 10_000
        + [b""] * 1000
        + [b"\xff"] * 500
        + [b"\xfe"] * 500
        + [b"small"] * 499
    )
    keys += [b"tail %d" % i for i in range(50_000 - len(keys))]
    Random(4).shuffle(keys)
    messages_df = create_df(
        spark,
        [make_message(0, None, key=key) for key in keys + [None] * 9000],
        MESSAGE_SCHEMA,
    )
    exact_counts = Counter(key.decode(errors="replace") for key in keys)
    estimates = dict(collect_rows(heavy_keys(messages_df.repartition(3))))
    assert estimates == pytest.approx(
        {key: exact_counts[key] for key in ("big", "", "�")}, abs=250
    )
