"""Tests that per-asset analytics scale by adding tasks while keeping task size bounded."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, physical_plan
from tests.rows import time_at, make_quote, write_tables
from tests.test_plans import count_shuffles
from tests.test_queries import REFERENCE_SQL
from tickloom.functions.times import from_epoch_micros
from tickloom.operators.skew import TASK_ROWS_SETTING, Skew
from tickloom.plans.catalog import QUERIES

QUOTES, TASK_ROWS = 6_000, 500


@pytest.fixture
def small_tasks(spark):
    spark.conf.set(TASK_ROWS_SETTING, TASK_ROWS)
    yield
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.fixture(params=[200, 1], ids=["ordinary assets", "a busy asset"])
def archive_dir(request, tmp_path, small_tasks, slice_assets):
    """Write an archive of half-hourly quotes in which each price appears three times in a row."""
    slice_assets("2d", busy_rows=TASK_ROWS)
    rows = [
        make_quote(
            f"a{asset}", time_at(30 * step), 1.0 + step // 3 % 7, changePercent24Hr=0.0
        )
        for asset in range(request.param)
        for step in range(QUOTES // request.param)
    ]
    return write_tables(tmp_path, quote_archive=rows)


def max_quotes_per_task(df: DataFrame, quote_count_expr: str = "1") -> int:
    """Return the largest quote count of any partition, weighting rows by `quote_count_expr`."""
    weighted_rows = df.withColumn("task", F.spark_partition_id()).withColumn(
        "size", F.expr(quote_count_expr)
    )
    return weighted_rows.toPandas().groupby("task")["size"].sum().max()


def test_skew_estimate_scales_task_count_and_detects_hot_keys(spark):
    def estimate_skew(num_rows: int) -> Skew:
        df = spark.range(num_rows).selectExpr(
            "id", "if(id % 40 = 0, 'hot', string(id)) AS key"
        )
        return Skew.of(df, from_epoch_micros("id * 6000000"), "key")

    assert estimate_skew(100_000).tasks is None
    skew = estimate_skew(12_000_000)
    assert skew.slices.tasks == skew.tasks >= 60
    assert skew.busy_keys == ["hot"]


@pytest.mark.parametrize("name", ["price_swings", "time_weighted_price"])
def test_task_sizing_uses_single_shuffle_without_skew(
    spark, awkward_dir, small_tasks, name
):
    plan = physical_plan(QUERIES[name](spark, awkward_dir))
    assert "REPARTITION_BY_NUM" in plan and count_shuffles(plan) == 1


@pytest.mark.parametrize("name", ["change_24h_check", "price_spikes", "price_swings"])
def test_task_sizing_preserves_results_for_bursty_input(
    spark, awkward_dir, small_tasks, slice_assets, name
):
    slice_assets("1w", busy_rows=16)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), REFERENCE_SQL[name], awkward_dir
    )


def test_change_24h_check_has_bounded_task_size(spark, archive_dir):
    changes = QUERIES["change_24h_check"](spark, archive_dir)
    assert max_quotes_per_task(changes) <= 3 * TASK_ROWS
    assert_matches_sql(changes, REFERENCE_SQL["change_24h_check"], archive_dir)


def test_trailing_24h_stats_has_bounded_task_size(spark, archive_dir):
    stats = QUERIES["trailing_24h_stats"](spark, archive_dir)
    assert max_quotes_per_task(stats) <= 3 * TASK_ROWS
    assert_matches_sql(stats, REFERENCE_SQL["trailing_24h_stats"], archive_dir)


def test_frozen_prices_has_bounded_task_size(spark, archive_dir):
    price_runs = QUERIES["frozen_prices"](spark, archive_dir)
    assert max_quotes_per_task(price_runs, "quotes") <= 3 * TASK_ROWS
    assert_matches_sql(price_runs, REFERENCE_SQL["frozen_prices"], archive_dir)
