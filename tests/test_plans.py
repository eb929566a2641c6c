"""Test scans and shuffles in physical plans, since results alone do not reveal inefficiency."""

import re
from datetime import date, timedelta
from itertools import pairwise

import pytest

from tests.compare import assert_rows_equal, physical_plan
from tests.rows import START, time_at, create_df, make_quote
from tickloom.analytics.bars import daily_documents, ohlc_bars
from tickloom.analytics.history import clean_history
from tickloom.plans.catalog import QUERIES
from tickloom.schemas import QUOTE_SCHEMA
from tickloom.sinks.point_store import PointStore
from tickloom.sources.tables import read_table
from tickloom.transforms.quotes import (
    priced_messages,
    filter_quotes_on_dates,
    typed_quotes,
)


def scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def pushed_filters(plan: str) -> str:
    return " ".join(re.findall(r"PushedFilters: (.*)", plan))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_dashboard_query_prunes_columns_and_pushes_down_filters_without_shuffle(
    spark, awkward_dir
):
    plan = physical_plan(QUERIES["dashboard_last_hour"](spark, awkward_dir))
    assert scanned_columns(plan) == {"measurement", "symbol", "point_time", "priceUsd"}
    for predicate in (
        "EqualTo(symbol",
        "EqualTo(measurement",
        "GreaterThanOrEqual(point_time",
    ):
        assert predicate in pushed_filters(plan)
    assert count_shuffles(plan) == 0


def test_panel_scan_is_bounded_by_longest_time_range(spark, sample_dir):
    plan = physical_plan(QUERIES["panel_series"](spark, sample_dir))
    assert "GreaterThanOrEqual(point_time,2025-02-03T00:00)" in pushed_filters(plan)
    assert count_shuffles(plan) == 0


def test_point_store_read_range_prunes_date_partitions(spark, awkward_dir, tmp_path):
    store = PointStore(spark, str(tmp_path / "points"))
    store.load(read_table(spark, awkward_dir, "quote_points"))
    plan = physical_plan(store.read_range(time_at(-60), START))
    assert re.search(r"PartitionFilters: .*on_date#\d+ >= 2025-02-09", plan)


@pytest.mark.parametrize("reader", [typed_quotes, priced_messages])
def test_messages_are_parsed_once_without_shuffle(spark, awkward_dir, reader):
    plan = physical_plan(reader(read_table(spark, awkward_dir, "quote_messages")))
    assert (plan.count("from_json("), count_shuffles(plan)) == (1, 0)


@pytest.mark.parametrize("name", ["panel_view_last_value", "panel_view_range_stats"])
def test_views_push_down_time_and_symbol_filters(spark, sample_dir, name):
    plan = physical_plan(QUERIES[name](spark, sample_dir))
    scans = re.findall(r"quote_points.parquet]\nPushedFilters: (.*)", plan)
    predicates = "GreaterThanOrEqual(point_time", "LessThan(point_time", "In(symbol"
    assert scans and all(
        predicate in scan for scan in scans for predicate in predicates
    )


@pytest.mark.parametrize("analysis", [ohlc_bars, clean_history, daily_documents])
def test_aggregations_scan_once_and_preaggregate_before_every_shuffle(
    spark, awkward_dir, slice_assets, analysis
):
    slice_assets("25m", busy_rows=240)
    plan = physical_plan(analysis(read_table(spark, awkward_dir, "quote_archive")))
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert nodes.count("Scan") == 1
    assert all(
        "Aggregate" in previous
        for previous, node in pairwise(nodes)
        if node == "Exchange"
    )


def test_burst_slice_boundaries_are_not_inlined_in_plan(
    spark, awkward_dir, slice_assets
):
    slice_assets("1w", busy_rows=16)
    plan = physical_plan(QUERIES["cross_rates"](spark, awkward_dir))
    assert "slice-cuts" in plan and not re.search(r"173\d{13}", plan)


@pytest.mark.parametrize(
    ("name", "columns", "most_shuffles"),
    [
        ("feed_gaps", "symbol timestamp", 2),
        ("ohlc_bars", "symbol timestamp priceUsd", 2),
        ("trailing_24h_stats", "symbol timestamp priceUsd", 1),
        ("max_drawdown", "symbol timestamp priceUsd", 1),
        ("rank_spells", "symbol timestamp rank", 1),
        ("realized_volatility", "symbol timestamp priceUsd", 2),
        ("heavy_keys", "key", 2),
    ],
)
def test_analyses_prune_columns_and_limit_shuffles(
    spark, awkward_dir, name, columns, most_shuffles
):
    plan = physical_plan(QUERIES[name](spark, awkward_dir))
    assert scanned_columns(plan) == set(columns.split())
    assert 0 < count_shuffles(plan) <= most_shuffles


def test_noncontiguous_dates_are_pushed_down_as_separate_ranges(spark, awkward_dir):
    archive_df = read_table(spark, awkward_dir, "quote_archive")
    dates = [date(2025, 2, 9), date(1970, 1, 1), date(2025, 2, 8)]
    filters = pushed_filters(physical_plan(filter_quotes_on_dates(archive_df, dates)))
    lower_bounds = re.findall(r"GreaterThanOrEqual\(timestamp,([^)]*)", filters)
    assert lower_bounds == ["1970-01-01", "2025-02-08"]


@pytest.mark.parametrize("days", [[], [5], [0, 1, 3], [i * i % 199 for i in range(90)]])
def test_date_filter_selects_matching_quotes_for_any_number_of_dates(spark, days):
    times = [
        time_at(days=day, microseconds=offset)
        for day in range(200)
        for offset in (-1, 0)
    ]
    rows = [make_quote("a", time) for time in [*times, None, "2025-02-15"]]
    dates = {START.date() + timedelta(days=day) for day in days}
    filtered_df = filter_quotes_on_dates(
        create_df(spark, rows, QUOTE_SCHEMA), dates
    ).select("quote_time")
    assert_rows_equal(filtered_df, [(time,) for time in times if time.date() in dates])
