"""Tests for the persisted output and idempotency of batch jobs."""

import re
from datetime import datetime, timedelta
from math import isfinite
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, collect_rows, run_sql
from tests.rows import (
    START,
    arrow_table,
    time_at,
    create_df,
    write_stream_file,
    make_message,
    make_quote,
)
from tickloom.jobs.archive import (
    compact_archive,
    read_with_compacted,
    write_clean_history,
)
from tickloom.jobs.daily_bars import DailyBarStore
from tickloom.jobs.line_protocol import import_points
from tickloom.jobs.points import (
    backfill_points,
    enforce_retention,
    merge_backlog,
    roll_up_hours,
)
from tickloom.jobs.serving import (
    IncrementalRefresh,
    publish_daily_documents,
    refresh_collection,
)
from tickloom.plans.points import line_protocol_export
from tickloom.plans.shared_sql import ARCHIVE_CTE
from tickloom.schemas import (
    MEASUREMENT,
    MESSAGE_SCHEMA,
    NUMERIC_FIELDS,
    POINT_SCHEMA,
    QUOTE_SCHEMA,
)
from tickloom.sinks.collection import FolderCollection
from tickloom.sinks.point_store import PointStore
from tickloom.sources.files import stream_files
from tickloom.sources.tables import read_table
from tickloom.streaming.archiver import Archiver
from tickloom.transforms.points import to_points_with_arrival
from tickloom.transforms.quotes import with_parsed_quote


def make_point(symbol, time, price):
    return MEASUREMENT, symbol, time, 1, price, *[0.0] * 6


@pytest.fixture
def store(spark, tmp_path, awkward_dir):
    store = PointStore(spark, str(tmp_path / "points"))
    store.load(read_table(spark, awkward_dir, "quote_points"))
    return store


def test_refresh_replaces_old_documents_and_ignores_uncommitted_files(spark, tmp_path):
    write_stream_file(
        tmp_path / "topic",
        [make_message(offset, make_quote("new", START)) for offset in range(2)],
        MESSAGE_SCHEMA,
    )
    archiver = Archiver(spark, str(tmp_path))
    archiver.catch_up(stream_files(spark, str(tmp_path / "topic"), MESSAGE_SCHEMA))
    uncommitted = arrow_table([make_quote("uncommitted", START)], QUOTE_SCHEMA)
    pq.write_table(uncommitted, f"{archiver.path}/part-stray.parquet")
    collection = FolderCollection(str(tmp_path / "collection"))
    collection.replace(create_df(spark, [make_quote("old", START)], QUOTE_SCHEMA))
    for _ in range(2):
        documents = refresh_collection(spark, archiver.path, collection)
        assert_rows_equal(documents.select("symbol"), [("new",), ("new",)])


def test_incremental_refresh_appends_new_rows_regardless_of_event_time(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    collection = FolderCollection(str(tmp_path / "collection"))

    def refresh(run_no):
        job = IncrementalRefresh(spark, str(tmp_path), collection, run_no)
        documents = job.catch_up(stream_files(spark, str(archive_dir), QUOTE_SCHEMA))
        return documents.select("symbol", "run_no")

    write_stream_file(archive_dir, [make_quote("a", START)], QUOTE_SCHEMA)
    refresh(1)
    write_stream_file(
        archive_dir,
        [make_quote("a", START), make_quote("older", time_at(days=-9)), {}],
        QUOTE_SCHEMA,
    )
    expected = [("a", 1), ("a", 2), ("older", 2), (None, 2)]
    assert_rows_equal(refresh(2), expected)
    for commit in (tmp_path / "checkpoints/incremental-refresh/commits").glob("*1*"):
        commit.unlink()
    assert_rows_equal(refresh(3), expected)


def test_daily_documents_are_upserted_by_id(spark, tmp_path):
    collection = FolderCollection(str(tmp_path / "daily"))
    for rows in (
        [make_quote("a", START, 1.0), make_quote("b", START, 2.0)],
        [make_quote("a", START, 3.0)],
    ):
        documents = publish_daily_documents(
            create_df(spark, rows, QUOTE_SCHEMA), collection
        )
    assert_rows_equal(
        documents.select("doc_id", "high"),
        [("a|2025-02-10", 3.0), ("b|2025-02-10", 2.0)],
    )


def test_merge_backlog_is_idempotent(spark, store, awkward_dir):
    backlog = read_table(spark, awkward_dir, "quote_messages")
    merge_backlog(store, backlog)
    first_result = collect_rows(store.read())
    merge_backlog(store, backlog)
    assert_rows_equal(store.read(), first_result)


def count_stored_rows(store):
    return sum(
        pq.read_metadata(f).num_rows
        for f in Path(store.table.path).glob("on_date=*/part*")
    )


def test_upserts_are_append_only_and_match_merge_result(
    spark, store, awkward_dir, tmp_path
):
    backlog = read_table(spark, awkward_dir, "quote_messages")
    merged_store = PointStore(spark, str(tmp_path / "merged"))
    merged_store.load(store.read())
    merge_backlog(merged_store, backlog)
    expected = collect_rows(merged_store.read())

    original_files = set(Path(store.table.path).rglob("*.parquet"))
    for partition_filter in (
        "partition_no > 0",
        "partition_no < 7",
        "partition_no > 0",
    ):
        store.upsert(
            to_points_with_arrival(with_parsed_quote(backlog.filter(partition_filter)))
        )
    assert original_files < set(Path(store.table.path).rglob("*.parquet"))
    assert_rows_equal(store.read(), expected)
    assert_rows_equal(
        store.read_range(START, time_at(90)),
        [r for r in expected if START <= r[2] < time_at(90)],
    )

    assert count_stored_rows(store) > len(expected)
    store.compact()
    assert count_stored_rows(store) == len(expected)
    assert_rows_equal(store.read(), expected)


def test_retention_removes_expired_points_from_all_files(spark, store, awkward_dir):
    merge_backlog(store, read_table(spark, awkward_dir, "quote_messages"))
    now, cutoff = time_at(30), time_at(30, days=-7)
    retained_rows = [row for row in collect_rows(store.read()) if row[2] >= cutoff]
    enforce_retention(store, now)
    assert_rows_equal(store.read(), retained_rows)

    files = sorted(Path(store.table.path).rglob("*.parquet"))
    assert (
        min(t for f in files for t in pq.read_table(f)["point_time"].to_pylist())
        >= cutoff
    )
    enforce_retention(store, now)
    assert sorted(Path(store.table.path).rglob("*.parquet")) == files


def test_backfill_is_insert_only_and_idempotent(spark, store, awkward_dir):
    archive = read_table(spark, awkward_dir, "quote_archive")
    existing_rows = collect_rows(store.read())
    inserted_rows = collect_rows(backfill_points(store, archive, START))
    assert inserted_rows and backfill_points(store, archive, START).isEmpty()
    assert_rows_equal(store.read(), existing_rows + inserted_rows)


def test_rollup_replaces_recomputed_hours_and_preserves_expired_hours(spark, tmp_path):
    initial_rows = [make_point("a", time_at(0), 1.0), make_point("a", time_at(60), 2.0)]
    for rows in (initial_rows, [initial_rows[1], make_point("a", time_at(61), 4.0)]):
        summaries = roll_up_hours(
            create_df(spark, rows, POINT_SCHEMA), str(tmp_path / "rollup")
        )
    prices = summaries.filter("field_name = 'priceUsd'").select(
        "hour_start", "points", "mean_value"
    )
    assert_rows_equal(prices, [(time_at(0), 1, 1.0), (time_at(60), 2, 3.0)])


def test_daily_bars_include_messages_from_previous_merges(spark, tmp_path):
    archive_rows = [
        make_quote("a", time_at(0), 1.0),
        make_quote("a", time_at(5), 4.0),
        make_quote("b", time_at(days=-1), 9.0),
    ]
    archive = create_df(spark, archive_rows, QUOTE_SCHEMA)
    store = DailyBarStore(spark, str(tmp_path))
    store.build(archive)
    for late_quote in (
        make_quote("a", time_at(0), 3.0),
        make_quote("a", time_at(9), 2.0),
        make_quote("a", time_at(9), 2.0),
    ):
        store.merge(
            create_df(spark, [make_message(0, late_quote)], MESSAGE_SCHEMA), archive
        )
    assert_rows_equal(
        store.read().drop("day"),
        [("a", 3.0, 4.0, 2.0, 2.0, 3), ("b", 9.0, 9.0, 9.0, 9.0, 1)],
    )


def test_compaction_splits_only_partitions_above_target_size(spark, tmp_path):
    source = tmp_path / "archive"
    target = tmp_path / "compacted"
    for _ in range(10):
        rows = [make_quote("copy", START)] * 96 + [
            make_quote("a", time) for time in (time_at(days=1), None)
        ]
        write_stream_file(
            source,
            rows + [make_quote("a", datetime.min), make_quote("a", datetime.max)],
            QUOTE_SCHEMA,
        )
    source_snapshot = {file: file.read_bytes() for file in source.iterdir()}

    for divisor, allowed_file_counts in ((4, {4, 5, 6, 7}), (1, {1})):
        file_bytes = sum(map(len, source_snapshot.values())) // divisor
        assert (
            compact_archive(spark, str(source), str(target), file_bytes).count() == 1000
        )
        file_counts = {
            d.name: len(list(d.glob("*.parquet"))) for d in target.glob("quote_date=*")
        }
        assert file_counts.pop("quote_date=2025-02-10") in allowed_file_counts
        assert list(file_counts.values()) == [1, 1, 1, 1]
    assert {file: file.read_bytes() for file in source.iterdir()} == source_snapshot


def test_read_with_compacted_adds_only_newly_committed_files(spark, tmp_path):
    archiver = Archiver(spark, str(tmp_path))
    target = str(tmp_path / "compacted")

    def archive_and_read(symbol):
        write_stream_file(
            tmp_path / "topic",
            [make_message(0, make_quote(symbol, START))],
            MESSAGE_SCHEMA,
        )
        archiver.catch_up(stream_files(spark, str(tmp_path / "topic"), MESSAGE_SCHEMA))
        return read_with_compacted(spark, archiver.path, target)

    small_files = archive_and_read("old").inputFiles()
    compact_archive(spark, archiver.path, target)
    write_stream_file(
        Path(archiver.path), [make_quote("uncommitted", START)], QUOTE_SCHEMA
    )
    quotes = archive_and_read("new")
    assert_rows_equal(quotes.select("symbol"), [("old",), ("new",)])
    assert small_files and not set(small_files) & set(quotes.inputFiles())


@pytest.mark.parametrize("target", ["archive", "archive/inside", "."])
def test_compaction_rejects_overlapping_source_and_target(spark, tmp_path, target):
    with pytest.raises(ValueError, match="apart"):
        compact_archive(spark, str(tmp_path / "archive"), str(tmp_path / target))


def test_every_archived_row_is_in_clean_history_or_quarantine(
    spark, tmp_path, awkward_dir
):
    archive = read_table(spark, awkward_dir, "quote_archive")
    quarantine_path = str(tmp_path / "aside")
    history = write_clean_history(archive, str(tmp_path / "history"), quarantine_path)
    (total_copies,) = history.selectExpr("sum(copies)").first()
    assert (
        0
        < spark.read.parquet(quarantine_path).count()
        == archive.count() - total_copies
    )


def test_line_protocol_export_round_trips_archived_quotes(spark, awkward_dir):
    expected = []
    for row in run_sql(f"WITH {ARCHIVE_CTE} FROM timed", awkward_dir).to_pylist():
        if 1970 <= row["quote_time"].year <= 2261:
            fields = [(name, row[name] or 0) for name in sorted(NUMERIC_FIELDS)]
            finite_fields = [(name, value) for name, value in fields if isfinite(value)]
            expected.append((row["symbol"], row["quote_time"], finite_fields))

    actual = []
    for series, nanos, rank_field, field_count, line in collect_rows(
        line_protocol_export(spark, awkward_dir)
    ):
        series_key, field_set, timestamp = line.rsplit(" ", 2)
        fields = [pair.split("=") for pair in field_set.split(",")]
        assert (series, nanos, field_count) == (series_key, int(timestamp), len(fields))
        assert rank_field in field_set.split(",") and re.fullmatch(
            r"rank=-?\d+i", rank_field
        )
        tag = series_key.removeprefix(f"{MEASUREMENT},symbol=")
        symbol = re.sub(r"\\([,= ])", r"\1", tag).replace(r"\t", "\t")
        quote_time = datetime(1970, 1, 1) + timedelta(microseconds=nanos // 1000)
        actual.append(
            (
                symbol,
                quote_time,
                [(name, float(text.rstrip("i"))) for name, text in fields],
            )
        )
    assert sorted(actual) == sorted(expected)


def test_import_preserves_live_points_and_quarantines_invalid_lines(spark, tmp_path):
    # All lines are synthetic, including the invalid ones.
    valid_lines = [
        r"m\ 1,symbol=a\ b\,c\=d\t rank=-7i,priceUsd=1.5,unknown=9 1739145600000000999",
        f"{MEASUREMENT},symbol=live priceUsd=9 1739145600000000000",
        "m,symbol=old supply=1,priceUsd=1,priceUsd=2E3 -1",
    ]
    invalid_lines = [
        "",
        "#m,symbol=a priceUsd=1 1",
        "m,symbol=a,host=b priceUsd=1 1",
        "m priceUsd=1 1",
        "m,symbol=a priceUsd=1",
        "m,symbol=a priceUsd=cheap 1",
        "m,symbol=a unknown=1 1",
        "m,symbol=a priceUsd=1 99999999999999999999",
    ]
    source = tmp_path / "export.txt"
    quarantine_path = str(tmp_path / "aside")
    source.write_text("\n".join(valid_lines + invalid_lines))
    store = PointStore(spark, str(tmp_path / "points"))
    merge_backlog(
        store,
        create_df(
            spark, [make_message(0, make_quote("live", START, 1.0))], MESSAGE_SCHEMA
        ),
    )
    for _ in range(2):
        import_points(spark, store, str(source), quarantine_path)
        assert_rows_equal(
            spark.read.text(quarantine_path), [(line,) for line in invalid_lines]
        )
        assert_rows_equal(
            store.read().select(
                "measurement", "symbol", "point_time", "rank", "priceUsd"
            ),
            [
                ("m 1", "a b,c=d\t", START, -7, 1.5),
                (MEASUREMENT, "live", START, 0, 1.0),
                ("m", "old", datetime(1969, 12, 31, 23, 59, 59, 999999), 0, 2000.0),
            ],
        )
