"""Tests for table sinks and scratch directories, including recovery from mid-write failures."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.rows import time_at, create_df
from tickloom.schemas import POINT_SCHEMA
from tickloom.sinks.point_store import PointStore
from tickloom.sinks.summaries import SummaryTable
from tickloom.sinks.tables import BatchTable, PartitionedTable, Partitioning, overwrite
from tickloom.storage import new_scratch_path, get_shared_dir

SCHEMA = "time timestamp_ntz, n bigint"
MONDAY, TUESDAY = time_at(), time_at(days=1)


def add_up(stored, changes):
    return stored.unionByName(changes).groupBy("time").agg(F.sum("n").alias("n"))


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "t"), SCHEMA, Partitioning.by_date("time")
    )
    table.merge(
        create_df(spark, [(MONDAY, 1), (TUESDAY, 1)], SCHEMA), add_up, batch_id=0
    )
    return table


def test_upsert_does_not_rewrite_unaffected_partitions(spark, table, tmp_path):
    monday_partition = tmp_path / "t" / "on_date=2025-02-10"
    files_before = sorted(monday_partition.iterdir())
    table.upsert(
        create_df(spark, [(TUESDAY, 5), (time_at(days=2), 6)], SCHEMA), ["time"]
    )
    assert sorted(monday_partition.iterdir()) == files_before
    expected = [(MONDAY, 1), (TUESDAY, 5), (time_at(days=2), 6)]
    assert_rows_equal(spark.read.parquet(table.path).drop("on_date"), expected)


def test_merge_is_idempotent_for_replayed_batches(spark, table):
    for batch_id in (0, 1, 1):
        table.merge(create_df(spark, [(MONDAY, 10)], SCHEMA), add_up, batch_id)
    assert_rows_equal(table.read(), [(MONDAY, 11), (TUESDAY, 1)])


def test_merge_recovers_from_crash_during_partition_overwrite(
    spark, table, monkeypatch
):
    def truncate_partition_and_crash(self, df):
        overwrite(create_df(spark, [], SCHEMA), f"{self.path}/on_date=2025-02-10")
        raise OSError("crash")

    changes = create_df(spark, [(MONDAY, 10), (TUESDAY, 10)], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            PartitionedTable, "_overwrite_partitions", truncate_partition_and_crash
        )
        table.merge(changes, add_up, batch_id=1)
    table.merge(changes, add_up, batch_id=1)
    assert_rows_equal(table.read(), [(MONDAY, 11), (TUESDAY, 11)])


def test_failed_merge_computation_leaves_table_unchanged(spark, table):
    def merge_with_error(stored, changes):
        return stored.withColumn("n", F.expr("bigint(raise_error('crash'))"))

    changes = create_df(spark, [(MONDAY, 10)], SCHEMA)
    with pytest.raises(Exception, match="crash"):
        table.merge(changes, merge_with_error, batch_id=1)
    assert_rows_equal(table.read(), [(MONDAY, 1), (TUESDAY, 1)])
    table.merge(changes, add_up, batch_id=1)
    assert_rows_equal(table.read(), [(MONDAY, 11), (TUESDAY, 1)])


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_point_store_is_independent_of_session_partition_overwrite_mode(
    spark, tmp_path, mode
):
    (session := spark.newSession()).conf.set(
        "spark.sql.sources.partitionOverwriteMode", mode
    )
    store = PointStore(session, str(tmp_path / "points"))

    def make_point_df(symbol, time):
        return create_df(session, [("m", symbol, time)], POINT_SCHEMA)

    for symbol, time in [("a", MONDAY), ("b", MONDAY), ("a", TUESDAY), ("b", TUESDAY)]:
        store.merge(make_point_df(symbol, time))
    store.upsert(make_point_df("c", TUESDAY))
    store.expire(TUESDAY)
    assert_rows_equal(
        store.read().select("symbol", "point_time"), [(s, TUESDAY) for s in "abc"]
    )


def test_summary_table_counts_each_batch_once_across_directory_rotation(
    spark, tmp_path
):
    def sum_by_time(df):
        return df.groupBy("time").agg(F.sum("n").alias("n"))

    summary = SummaryTable(
        spark, str(tmp_path / "t"), SCHEMA, Partitioning.by_date("time"), sum_by_time
    )
    summary.append(create_df(spark, [(TUESDAY, 1)], SCHEMA), 0)
    for batch_id in (1, 1, 64, 65, 65, 129):
        summary.append(create_df(spark, [(MONDAY, batch_id)], SCHEMA), batch_id)
    assert_rows_equal(summary.read(), [(MONDAY, 1 + 64 + 65 + 129), (TUESDAY, 1)])
    assert len(list((tmp_path / "t/recent").iterdir())) == 2


def test_rewrite_can_truncate_partition(table):
    table.rewrite([date(2025, 2, 10)], table.read().limit(0))
    assert_rows_equal(table.read(), [(TUESDAY, 1)])


def test_batch_table_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"), SCHEMA)
    assert_rows_equal(table.read(), [])
    for batch_id in (0, 1, 1):
        table.append(create_df(spark, [(MONDAY, batch_id)], SCHEMA), batch_id)
    assert table.has_batch(1) and not table.has_batch(2)
    assert_rows_equal(table.read(with_batch_id=True), [(0, MONDAY, 0), (1, MONDAY, 1)])


def test_overwrite_rejects_directory_with_non_table_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="not a table"):
        overwrite(create_df(spark, [], SCHEMA), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_overwrite_rejects_streaming_sink_directory(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="a stream appends"):
        overwrite(create_df(spark, [], SCHEMA), str(tmp_path))


def cluster_session(conf: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_requires_shared_dir_on_cluster():
    session = cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_dir(session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session({}), "job")


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    assert new_scratch_path(spark, "job").startswith(f"{get_shared_dir(spark)}/")
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")
