"""Tests for OHLC bar shuffle volume and for identical results with and without skew handling."""

from collections import defaultdict
from datetime import timedelta

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.executions import recorded_stages
from tests.rows import time_at, create_df, make_quote, write_tables
from tickloom.analytics.bars import BAR_SIZES, ohlc_bars
from tickloom.functions.times import DAY, EPOCH, HOUR, MICROSECOND, from_epoch_micros
from tickloom.operators.skew import TASK_ROWS_SETTING, estimate_period_skew
from tickloom.plans import prices, prices_sql
from tickloom.schemas import QUOTE_SCHEMA


@pytest.fixture
def task_rows(spark):
    """Yield a setter for the rows-per-task config and unset it after the test."""
    yield lambda num_rows: spark.conf.set(TASK_ROWS_SETTING, num_rows)
    spark.conf.unset(TASK_ROWS_SETTING)


def shuffle_row_counts(spark, data_dir: str) -> list[int]:
    """Assert that the bars match the reference SQL and return the sorted row counts of their shuffles."""
    bars_df = prices.ohlc_bars(spark, data_dir)
    with recorded_stages(spark) as stages:
        assert_matches_sql(bars_df, prices_sql.OHLC_BARS, data_dir)
    return sorted(stage.shuffled for stage in stages if stage.shuffled)


def test_prices_are_not_reshuffled_per_bar_size(spark, tmp_path):
    rows = [
        make_quote(symbol, time_at(days=day)) for symbol in "ab" for day in range(50)
    ]
    assert shuffle_row_counts(
        spark, write_tables(tmp_path, quote_archive=3 * rows)
    ) == [100, 100]


def test_hot_key_is_partially_aggregated_before_final_merge(spark, tmp_path, task_rows):
    task_rows(200)
    hot_rows = [
        make_quote("a", time_at(microseconds=i), 1.0 + i % 7) for i in range(2000)
    ]
    other_rows = [make_quote("b", time_at(days=day)) for day in range(100)]
    partial_bar_count, *rest = shuffle_row_counts(
        spark, write_tables(tmp_path, quote_archive=hot_rows + other_rows)
    )
    assert partial_bar_count < 100 and rest == [100, 100, 2000]


def test_task_count_scales_with_rows_and_only_keys_with_dense_periods_are_hot(spark):
    def estimate_skew(num_rows: int) -> tuple:
        df = spark.range(num_rows).selectExpr(
            "id", "if(id % 5 = 0, 'burst', 'steady') AS key"
        )
        event_time = from_epoch_micros("if(id % 5 = 0, id, id * 9000000)")
        return estimate_period_skew(df, "key", event_time, DAY)

    assert estimate_skew(20_000) == ([], None)
    hot_keys, num_tasks = estimate_skew(12_000_000)
    assert hot_keys == ["burst"] and num_tasks >= 100


@pytest.mark.parametrize(
    "most_rows", [1, 8, 1000], ids=["all busy", "one busy", "none busy"]
)
@pytest.mark.parametrize(
    "sizes", [BAR_SIZES, {"7m": timedelta(minutes=7), "5h": 5 * HOUR}]
)
def test_skew_handling_preserves_bars_for_edge_case_and_duplicate_quotes(
    spark, task_rows, sizes, most_rows
):
    task_rows(most_rows)
    valid = [("a", time_at(2 * i), 2.0 + i % 11) for i in range(-200, 200)]
    valid += [(" ", EPOCH - MICROSECOND, 3.0), (" ", EPOCH, 4.0)]
    lower_priced_duplicates = [(symbol, time, 1.0) for symbol, time, _ in valid]
    invalid = [
        (None, time_at(), 9.0),
        ("", time_at(), 9.0),
        ("a", None, 99.0),
        ("a", "2025-02-10", 99.0),
    ]
    invalid += [
        ("a", time_at(1), price)
        for price in (None, 0.0, -1.0, float("nan"), float("inf"))
    ]

    prices_by_bar = defaultdict(list)
    for symbol, time, price in valid:
        for label, width in sizes.items():
            prices_by_bar[symbol, label, time - (time - EPOCH) % width].append(price)
    rows = [
        make_quote(*row) for row in valid + lower_priced_duplicates + invalid + valid
    ]
    assert_rows_equal(
        ohlc_bars(create_df(spark, rows, QUOTE_SCHEMA), sizes),
        [
            (*bar, values[0], max(values), min(values), values[-1], len(values))
            for bar, values in prices_by_bar.items()
        ],
    )


@pytest.mark.parametrize("rows", [[], [{}, {}]], ids=["no rows", "rows of nulls"])
def test_returns_no_bars_without_valid_quotes(spark, rows):
    assert_rows_equal(ohlc_bars(create_df(spark, rows, QUOTE_SCHEMA)), [])
