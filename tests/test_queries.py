"""Test catalog queries against their reference SQL on sample, edge-case and empty tables."""

import re

import pytest

from tests.compare import assert_matches_sql, physical_plan
from tests.rows import START, make_message, make_poll, make_quote, write_tables
from tickloom.plans import (
    archive_sql,
    dashboards_sql,
    ingest_sql,
    layers_sql,
    live_sql,
    market_sql,
    points_sql,
    prices_sql,
)
from tickloom.plans.catalog import QUERIES

REFERENCE_SQL = {
    "publish_quotes_job": layers_sql.PUBLISHED_MESSAGES,
    "speed_layer_job": layers_sql.STREAMED_POINTS,
    "archive_job": layers_sql.TYPED_QUOTES,
    "collection_refresh_job": layers_sql.ARCHIVE_DOCUMENTS,
    "all_layers_job": layers_sql.LAYER_COUNTS,
    "archive_replay_job": layers_sql.REPLAYED_QUOTES,
    "parsed_messages": layers_sql.DECODED_MESSAGES,
    "message_quarantine": layers_sql.REJECTED_MESSAGES,
    "message_salvage": layers_sql.SALVAGED_QUOTES,
    "merged_serving_view": layers_sql.MERGED_PRICES,
    "daily_symbol_documents": layers_sql.DAILY_DOCUMENTS,
    "points_long": points_sql.POINTS_BY_FIELD,
    "points_upsert": points_sql.UPSERTED_POINTS,
    "points_retention": points_sql.RETAINED_POINTS,
    "points_backfill": points_sql.MISSING_POINTS,
    "points_hourly_rollup": points_sql.HOURLY_FIELD_SUMMARIES,
    "layer_reconciliation": points_sql.RECONCILIATION,
    "dashboard_last_hour": dashboards_sql.LAST_HOUR_PRICES,
    "panel_series": dashboards_sql.PANEL_SERIES,
    "panel_window_means": dashboards_sql.PANEL_WINDOW_MEANS,
    "panel_view_last_value": dashboards_sql.VIEW_LAST_VALUES,
    "panel_view_range_stats": dashboards_sql.VIEW_RANGE_STATS,
    "panel_audit": dashboards_sql.PANEL_PROBLEMS,
    "zero_fill_bias": dashboards_sql.ZERO_FILL_BIAS,
    "chart_downsample": dashboards_sql.DOWNSAMPLED_PRICES,
    "poll_health": ingest_sql.POLL_HEALTH,
    "delivery_counts": ingest_sql.DELIVERY_COUNTS,
    "topic_partition_audit": ingest_sql.PARTITION_AUDIT,
    "ingest_lag": ingest_sql.INGEST_LAG,
    "lateness_tradeoff": ingest_sql.LATENESS_COSTS,
    "message_resends": ingest_sql.MESSAGE_RESENDS,
    "producer_clocks": ingest_sql.PRODUCER_CLOCKS,
    "field_quality_profile": ingest_sql.FIELD_QUALITY,
    "message_schema_drift": ingest_sql.SCHEMA_DRIFT,
    "quote_rule_violations": archive_sql.RULE_VIOLATIONS,
    "symbol_variants": archive_sql.SYMBOL_VARIANTS,
    "feed_coverage": archive_sql.FEED_COVERAGE,
    "feed_gaps": archive_sql.FEED_GAPS,
    "frozen_prices": archive_sql.FROZEN_PRICES,
    "price_spikes": archive_sql.PRICE_SPIKES,
    "change_24h_check": archive_sql.CHANGE_24H_CHECK,
    "archive_compaction": archive_sql.DATED_ARCHIVE,
    "archive_dedup": archive_sql.CLEAN_HISTORY,
    "asset_directory": archive_sql.ASSET_DIRECTORY,
    "supply_history": archive_sql.SUPPLY_HISTORY,
    "rank_spells": archive_sql.RANK_SPELLS,
    "ohlc_bars": prices_sql.OHLC_BARS,
    "daily_bars_merge": prices_sql.MERGED_DAILY_BARS,
    "hourly_price_grid": prices_sql.HOURLY_GRID,
    "time_weighted_price": prices_sql.TIME_WEIGHTED_PRICES,
    "trailing_24h_stats": prices_sql.TRAILING_PRICE_STATS,
    "realized_volatility": prices_sql.REALIZED_VOLATILITY,
    "max_drawdown": prices_sql.MAX_DRAWDOWN,
    "value_at_risk": prices_sql.VALUE_AT_RISK,
    "bollinger_bands": prices_sql.BOLLINGER_BANDS,
    "macd_signals": prices_sql.MACD,
    "relative_strength": prices_sql.RELATIVE_STRENGTH,
    "price_swings": prices_sql.PRICE_SWINGS,
    "breakout_backtest_job": prices_sql.BREAKOUT_BACKTEST,
    "daily_top_movers": market_sql.TOP_MOVERS,
    "market_cap_leaderboard": market_sql.CAP_LEADERBOARD,
    "market_rollup": market_sql.MARKET_ROLLUP,
    "market_concentration": market_sql.MARKET_CONCENTRATION,
    "cap_weighted_index": market_sql.CAP_WEIGHTED_INDEX,
    "cross_rates": market_sql.CROSS_RATES,
    "beta_to_lead": market_sql.BETA_TO_LEAD,
    "correlated_pairs": market_sql.CORRELATED_PAIRS,
    "correlation_groups": market_sql.CORRELATION_GROUPS,
    "stream_dedup": live_sql.FIRST_ARRIVALS,
    "stream_hourly_bars": live_sql.HOURLY_BARS,
    "stream_sliding_stats": live_sql.SLIDING_STATS,
    "stream_latest_quotes": live_sql.LATEST_QUOTES,
    "stream_price_jumps": live_sql.PRICE_JUMPS,
    "stream_feed_sessions": live_sql.FEED_SESSIONS,
    "stream_range_breakouts": live_sql.RANGE_BREAKOUTS,
    "stream_delivery_match": live_sql.DELIVERY_OUTCOMES,
}

UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"

TIME_SKEW_QUERIES = [
    "cross_rates",
    "panel_view_last_value",
    "panel_view_range_stats",
    "poll_health",
    "stream_price_jumps",
]

ASSET_SKEW_QUERIES = [
    "change_24h_check",
    "frozen_prices",
    "max_drawdown",
    "price_spikes",
    "price_swings",
    "rank_spells",
    "supply_history",
    "time_weighted_price",
    "trailing_24h_stats",
]


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    result_df = QUERIES[name](spark, sample_dir)
    assert not re.findall(UNSCALABLE_OPERATORS, physical_plan(result_df))
    assert_matches_sql(result_df, REFERENCE_SQL[name], sample_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), REFERENCE_SQL[name], awkward_dir
    )


@pytest.mark.parametrize("name", ASSET_SKEW_QUERIES + TIME_SKEW_QUERIES)
def test_query_matches_sql_when_hot_assets_are_sliced(
    spark, awkward_dir, slice_assets, name
):
    slice_assets("25m", busy_rows=240)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), REFERENCE_SQL[name], awkward_dir
    )


@pytest.mark.parametrize(
    "name", ["change_24h_check", "price_swings", *TIME_SKEW_QUERIES]
)
def test_query_matches_sql_when_bursts_are_split(
    spark, awkward_dir, slice_assets, name
):
    slice_assets("1w", busy_rows=16)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), REFERENCE_SQL[name], awkward_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_topic_and_measurement_names_are_inferred_unless_specified(spark, tmp_path):
    rows = [make_message(0, make_quote("a", START)) | {"topic": "metals-data"}]
    data_dir = write_tables(
        tmp_path, quote_messages=rows, asset_polls=[make_poll(1, [{"id": "a"}])]
    )
    assert QUERIES["publish_quotes_job"](spark, data_dir).first().topic == "metals-data"
    assert (
        QUERIES["speed_layer_job"](spark, data_dir).first().measurement
        == "metals_measurements"
    )
    assert (
        QUERIES["speed_layer_job"](spark, data_dir, measurement="m").first().measurement
        == "m"
    )
