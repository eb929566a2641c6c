"""Tests for streaming jobs across micro-batches, restarts, replays and write failures."""

import json
import logging
import os
import re
from contextlib import nullcontext
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from operator import itemgetter
from pathlib import Path
from random import Random
from time import time_ns
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows, run_sql
from tests.rows import (
    START,
    time_at,
    create_df,
    write_stream_file,
    make_message,
    make_poll,
    make_quote,
    read_table_rows,
)
from tickloom.jobs.points import backfill_points
from tickloom.plans import layers_sql, live_sql
from tickloom.schemas import (
    ARRIVAL_FIELDS,
    MESSAGE_ID_FIELDS,
    MESSAGE_SCHEMA,
    POLL_SCHEMA,
    QUOTE_SCHEMA,
    REPORT_SCHEMA,
)
from tickloom.sinks.point_sender import PointSender
from tickloom.sinks.tables import PartitionedTable
from tickloom.sources.files import stream_files
from tickloom.sources.polls import PollSnapshots
from tickloom.sources.tables import read_table
from tickloom.sources.topic import FolderTopic, KafkaTopic
from tickloom.streaming.alerts import PriceJumps, RangeBreakouts
from tickloom.streaming.archiver import Archiver
from tickloom.streaming.boards import FeedSessions, LatestQuotes, SlidingStats
from tickloom.streaming.delivery import DeliveryReconciler
from tickloom.streaming.monitoring import BatchOffsetTracker, DebugView, Quarantine
from tickloom.streaming.publisher import Publisher
from tickloom.streaming.replay import ArchiveReplay
from tickloom.streaming.speed_layer import SpeedLayer
from tickloom.streaming.timely import Deduplicator, HourlyBars
from tickloom.transforms.quotes import typed_quotes


class FileStreamSource:
    """A streaming source backed by files written to a directory."""

    def __init__(self, spark, folder: Path, schema: str = MESSAGE_SCHEMA):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def after(self, rows):
        """Write `rows` to the directory and return a streaming DataFrame over it."""
        write_stream_file(self.folder, rows, self.schema)
        return stream_files(self.spark, str(self.folder), self.schema)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "topic")


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "home")


@pytest.fixture(scope="module")
def messages(awkward_dir):
    return sorted(
        read_table_rows(awkward_dir, "quote_messages"), key=itemgetter(*ARRIVAL_FIELDS)
    )


def split_into_thirds(rows):
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def crash_before_commit(job):
    """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
    for commits_dir in Path(job.home, "checkpoints").glob("*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


def run_in_thirds(job, *inputs):
    """Restart the job for each third of its inputs, forcing a replay of the second batch."""
    for i, chunks in enumerate(zip(*(split_into_thirds(rows) for _, rows in inputs))):
        result = job.catch_up(
            *(source.after(rows) for (source, _), rows in zip(inputs, chunks))
        )
        if i == 1:
            crash_before_commit(job)
    return result


class TestRestartsAndReplaysChangeNothing:
    @pytest.mark.parametrize(
        ("kind", "sql"),
        [
            pytest.param(Archiver, layers_sql.TYPED_QUOTES, id="archiver"),
            pytest.param(SpeedLayer, layers_sql.STREAMED_POINTS, id="speed layer"),
            pytest.param(LatestQuotes, live_sql.LATEST_QUOTES, id="latest quotes"),
            pytest.param(SlidingStats, live_sql.SLIDING_STATS, id="sliding stats"),
            pytest.param(FeedSessions, live_sql.FEED_SESSIONS, id="feed sessions"),
            pytest.param(HourlyBars, live_sql.HOURLY_BARS, id="bars"),
        ],
    )
    def test_out_of_order_input(
        self, spark, home, feed, messages, awkward_dir, kind, sql
    ):
        shuffled = Random(1).sample(messages, len(messages))
        result = run_in_thirds(kind(spark, home, compact_every=2), (feed, shuffled))
        assert_matches_sql(result, sql, awkward_dir)

    @pytest.mark.parametrize(
        ("kind", "sql"),
        [
            pytest.param(PriceJumps, live_sql.PRICE_JUMPS, id="price jumps"),
            pytest.param(Deduplicator, live_sql.FIRST_ARRIVALS, id="dedup"),
        ],
    )
    def test_input_in_arrival_order(
        self, spark, home, feed, messages, awkward_dir, kind, sql
    ):
        result = run_in_thirds(kind(spark, home, compact_every=1), (feed, messages))
        assert_matches_sql(result, sql, awkward_dir)

    def test_range_breakouts(self, spark, home, feed, sample_dir):
        job = RangeBreakouts(
            spark, home, read_table(spark, sample_dir, "quote_archive"), START
        )
        result = run_in_thirds(
            job, (feed, read_table_rows(sample_dir, "quote_messages"))
        )
        assert_matches_sql(result, live_sql.RANGE_BREAKOUTS, sample_dir)

    def test_delivery_reconciler(
        self, spark, home, feed, messages, awkward_dir, tmp_path
    ):
        reports = FileStreamSource(spark, tmp_path / "reports", REPORT_SCHEMA)
        inputs = (feed, messages), (
            reports,
            read_table_rows(awkward_dir, "delivery_reports"),
        )
        result = run_in_thirds(DeliveryReconciler(spark, home), *inputs)
        assert_matches_sql(result, live_sql.DELIVERY_OUTCOMES, awkward_dir)

    def test_quarantine(self, spark, home, feed, messages, awkward_dir):
        job = Quarantine(spark, home)
        rejected = run_in_thirds(job, (feed, messages))
        values_by_id = {
            itemgetter(*MESSAGE_ID_FIELDS)(row): row["value"] for row in messages
        }
        expected = collect_rows(run_sql(layers_sql.REJECTED_MESSAGES, awkward_dir))
        assert_rows_equal(
            rejected.select(*MESSAGE_ID_FIELDS, "reason", "value"),
            [(*row[:3], values_by_id[row[:2]]) for row in expected],
        )
        assert job.accepted.read().count() == len(messages) - len(expected)

    def test_batch_offset_tracker(self, spark, home, feed):
        rows = [
            make_message(i, make_quote(symbol, START))
            for i, symbol in enumerate(["a", "", None] * 2)
        ]
        assert_rows_equal(
            run_in_thirds(BatchOffsetTracker(spark, home), (feed, rows)),
            [(0, 0, 0, 1, 2, 1), (1, 0, 2, 3, 2, 1), (2, 0, 4, 5, 2, 0)],
        )

    @pytest.mark.parametrize("compact_every", [1, 60])
    def test_publisher(self, spark, home, tmp_path, compact_every):
        polls = [
            make_poll(i, [{"id": f"asset {i}"}], time_at(days=-9 * i))
            for i in (1, 1, 2, 1, 2, 3)
        ]
        job = Publisher(
            spark, home, FolderTopic(f"{home}/topic"), compact_every=compact_every
        )
        published = run_in_thirds(
            job, (FileStreamSource(spark, tmp_path / "polls", POLL_SCHEMA), polls)
        )
        assert_rows_equal(
            published.select("key"), [(b"asset 1",), (b"asset 2",), (b"asset 3",)]
        )


def test_poll_snapshots_are_published_once_with_file_mtime(spark, home, tmp_path):
    (snapshot_dir := tmp_path / "answers").mkdir()
    job = Publisher(spark, home, FolderTopic(f"{home}/topic"))
    polls = PollSnapshots(str(snapshot_dir))
    valid_body = json.dumps({"data": [{"id": "a", "priceUsd": "2"}]}, indent=2)
    for minute, body in enumerate([valid_body, "<html>", valid_body]):
        (file := snapshot_dir / f"{minute}.json").write_text(body)
        os.utime(file, (0, time_at(minute).replace(tzinfo=UTC).timestamp()))
        published = job.catch_up(polls.stream(spark))
    assert polls.read(spark).count() == 3
    assert_rows_equal(
        typed_quotes(published).select("symbol", "timestamp", "priceUsd"),
        [("a", time_at(minute).isoformat(), 2.0) for minute in (0, 2)],
    )


def test_archive_replay_publishes_time_range_once(spark, home, tmp_path):
    rows = [
        make_quote("a", time_at(minute), float(minute)) for minute in (-1, 0, 0, 5, 10)
    ] + [{}]
    archive = FileStreamSource(spark, tmp_path / "archive", QUOTE_SCHEMA).after(rows)
    job = ArchiveReplay(
        spark, home, FolderTopic(f"{home}/topic"), (time_at(0), time_at(10))
    )
    for _ in range(2):
        assert_rows_equal(
            typed_quotes(job.catch_up(archive)).select("priceUsd"), [(0,), (0,), (5,)]
        )


def test_publisher_logs_deliveries_and_failed_polls(spark, home, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tickloom")
    assets = [{"id": "a"}, {}]
    polls = [
        make_poll(1, assets),
        make_poll(2, assets, status=429),
        make_poll(3, None, status=None),
    ]
    stream = FileStreamSource(spark, tmp_path / "polls", POLL_SCHEMA).after(polls)
    Publisher(spark, home, FolderTopic(f"{home}/topic")).catch_up(stream)
    assert "'failed_polls': 2, 'failed_statuses': ['429', 'timeout']" in caplog.text
    assert "'delivered': 2, 'failed': 0" in caplog.text


def test_publisher_counts_failed_deliveries(spark, home, tmp_path, caplog):
    stream = FileStreamSource(spark, tmp_path / "polls", POLL_SCHEMA).after(
        [make_poll(1, [{"id": "a"}, {}])]
    )
    with pytest.raises(StreamingQueryException):
        Publisher(spark, home, KafkaTopic(servers="")).catch_up(stream)
    assert "'delivered': 0, 'failed': 2" in caplog.text


def test_console_view_prints_schema_without_persisting_rows(spark, home, feed, capsys):
    job = DebugView(spark, home, console=True)
    (query,) = job.start(feed.after([make_message(0, make_quote("a", START))]))
    query.processAllAvailable()
    query.stop()
    assert "symbol_key: string" in capsys.readouterr().out
    assert query.recentProgress[0].sink.numOutputRows == 1
    assert [path.name for path in Path(home).iterdir()] == ["checkpoints"]


def test_late_message_merges_sessions_across_midnight(spark, home, feed):
    job = FeedSessions(spark, home, compact_every=1)
    initial_sessions = job.catch_up(
        feed.after([make_message(i, make_quote("a", time_at(i))) for i in (-5, 5)])
    )
    assert_rows_equal(
        initial_sessions,
        [("a", time_at(-5), time_at(-5), 1), ("a", time_at(5), time_at(5), 1)],
    )
    merged_sessions = job.catch_up(
        feed.after([make_message(9, make_quote("a", time_at(0)), time_at(days=3))])
    )
    assert_rows_equal(merged_sessions, [("a", time_at(-5), time_at(5), 3)])


def test_late_quotes_update_multi_day_sessions_and_skip_unaffected_partitions(
    spark, home, feed
):
    job = FeedSessions(spark, home, compact_every=1)
    epoch = datetime(1970, 1, 1)
    session_times = [time_at(minute) for minute in range(0, 4000, 5)]
    initial_quotes = [
        make_quote("a", time) for time in [time_at(days=-30), *session_times]
    ] + [make_quote("b", time_at(1))]
    late_quotes = [make_quote("b", time) for time in session_times] + [
        make_quote("a", time_at(1)),
        make_quote("a", epoch),
    ]
    file_listings = []
    for quotes in (initial_quotes, late_quotes, [make_quote("c", epoch)]):
        sessions = job.catch_up(
            feed.after([make_message(0, quote) for quote in quotes])
        )
        file_listings.append(
            sorted(Path(home).glob("feed-sessions/compacted/on_date=2025-01-11/*"))
        )
    assert_rows_equal(
        sessions,
        [(symbol, epoch, epoch, 1) for symbol in "ac"]
        + [(symbol, time_at(0), time_at(3995), 801) for symbol in "ab"]
        + [("a", time_at(days=-30), time_at(days=-30), 1)],
    )
    assert file_listings[1] and file_listings[1] == file_listings[2]


@pytest.mark.parametrize(
    "kind", [LatestQuotes, SlidingStats, FeedSessions, HourlyBars, PriceJumps]
)
def test_single_message_batch_does_not_rewrite_files(spark, home, feed, kind):
    job, file_listings = kind(spark, home), []
    for i in range(2):
        job.catch_up(
            feed.after([make_message(i, make_quote("a", time_at(i), 1.0 + i))])
        )
        file_listings.append(
            {(f, f.stat().st_mtime_ns) for f in Path(home).rglob("*.parquet")}
        )
    assert file_listings[0] and file_listings[0] < file_listings[1]


@pytest.mark.parametrize("kind", [Archiver, BatchOffsetTracker, SlidingStats])
def test_rejects_new_checkpoint_for_existing_table(spark, home, feed, kind):
    job = kind(spark, home)
    existing_rows = collect_rows(
        job.catch_up(feed.after([make_message(0, make_quote("a", START))]))
    )
    stream = feed.after([make_message(1, make_quote("b", START))])
    with pytest.raises(ValueError, match="another checkpoint"):
        replace(job, checkpoints=f"{home}/new").catch_up(stream)
    assert_rows_equal(job.read(), existing_rows)


class TestOnePartitionPerBatch:
    """Sample topic partitions span days, so each batch lags far behind the last in event time."""

    @pytest.fixture
    def stream(self, spark, sample_dir, tmp_path):
        rows = read_table_rows(sample_dir, "quote_messages")
        for partition_no in {row["partition_no"] for row in rows}:
            partition_rows = [
                row for row in rows if row["partition_no"] == partition_no
            ]
            write_stream_file(tmp_path / "topic", partition_rows, MESSAGE_SCHEMA)
        return FolderTopic(str(tmp_path / "topic"), max_files_per_batch=1).stream(spark)

    def test_hourly_bars_include_all_on_time_messages(
        self, spark, home, stream, sample_dir
    ):
        bars = HourlyBars(spark, home).catch_up(stream)
        assert_matches_sql(bars, live_sql.HOURLY_BARS, sample_dir)

    def test_deduplicator_emits_each_quote_once(self, spark, home, stream, sample_dir):
        deduplicated = (
            Deduplicator(spark, home).catch_up(stream).select("symbol", "quote_time")
        )
        assert_rows_equal(
            deduplicated,
            collect_rows(run_sql(live_sql.FIRST_ARRIVALS, sample_dir).select([0, 1])),
        )


def test_deduplicator_quarantines_future_messages_and_does_not_scan_old_quotes(
    spark, home, feed
):
    job = Deduplicator(spark, home)
    rows = [
        make_message(i, make_quote("a", time_at(days=i)), time_at(days=i))
        for i in range(3)
    ]
    future_message = make_message(
        3, make_quote("a", time_at(days=400)), time_at(days=2)
    )
    assert job.catch_up(feed.after([*rows, future_message])).count() == 3
    assert_rows_equal(job.untimely.read().select("value"), [(future_message["value"],)])

    # Corrupt the oldest quote's file so that the next batch fails if it reads it.
    oldest_file = min(Path(job.table.path).rglob("*.parquet"))
    original_bytes = oldest_file.read_bytes()
    oldest_file.write_bytes(b"unreadable")
    job.catch_up(
        feed.after(
            [
                rows[2],
                make_message(4, make_quote("b", time_at(days=2)), time_at(days=2)),
            ]
        )
    )
    oldest_file.write_bytes(original_bytes)
    assert job.read().count() == 4
    assert not Path(home, "checkpoints", job.name, "state").exists()


class TestDeliveryMatch:
    @pytest.fixture
    def deliver(self, spark, home, feed, tmp_path):
        """Return a helper to reconcile (offset, minute) messages with (id, offset, minute) reports."""
        job = DeliveryReconciler(spark, home)
        reports = FileStreamSource(spark, tmp_path / "reports", REPORT_SCHEMA)

        def write_and_reconcile(message_specs, report_specs):
            outcomes = job.catch_up(
                feed.after(
                    [
                        make_message(offset, None, time_at(minute))
                        for offset, minute in message_specs
                    ]
                ),
                reports.after(
                    [
                        (report_id, 1, time_at(minute), None, 0, offset)
                        for report_id, offset, minute in report_specs
                    ]
                ),
            )
            return outcomes.select("offset_no", "report_id", "status")

        return write_and_reconcile

    def test_late_matches_update_outcomes_across_midnight(self, deliver):
        assert_rows_equal(
            deliver([(1, -5)], [(20, 2, 5)]),
            [(1, None, "unconfirmed"), (2, 20, "not_in_topic")],
        )
        assert_rows_equal(
            deliver([], [(10, 1, 5)]), [(1, 10, "confirmed"), (2, 20, "not_in_topic")]
        )
        assert_rows_equal(
            deliver([(2, -5)], []), [(1, 10, "confirmed"), (2, 20, "confirmed")]
        )

    def test_confirmations_are_append_only_and_deduplicated(self, deliver, home):
        deliver([(1, 30)], [(10, 1, 31)])
        files_before = set(Path(home, "deliveries/confirmed").rglob("*.parquet"))
        outcomes = deliver([], [(10, 1, 31), (11, 1, 40)])
        assert_rows_equal(outcomes, [(1, 10, "confirmed"), (1, 11, "confirmed")])
        assert files_before < set(Path(home, "deliveries/confirmed").rglob("*.parquet"))

    def test_recovers_from_crash_between_writes(self, deliver, monkeypatch):
        def crash(*_):
            raise OSError("crash")

        deliver([(1, 30)], [])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(PartitionedTable, "rewrite", crash)
            deliver([(2, 31)], [(10, 1, 31)])
        assert_rows_equal(
            deliver([], []), [(1, 10, "confirmed"), (2, None, "unconfirmed")]
        )


class TestSpeedLayer:
    @staticmethod
    def sender(outbox: Path, **options) -> PointSender:
        """Return a sender that writes one file per group and fails if `outbox` does not exist."""

        def send(lines: str) -> None:
            (outbox / f"{time_ns()}-{uuid4().hex}").write_text(lines)

        return PointSender(lambda: nullcontext(send), **options)

    @staticmethod
    def database(outbox: Path) -> list[tuple[str, float]]:
        """Return the symbol and price of each sent point, using last-write-wins semantics."""
        lines = [
            line
            for file in sorted(outbox.iterdir())
            for line in file.read_text().split("\n")
        ]
        matches = [
            re.fullmatch(r".*symbol=(\w+) .*priceUsd=([^,]+).* (\d+)", line)
            for line in lines
        ]
        return list(
            {
                (match[1], match[3]): (match[1], float(match[2])) for match in matches
            }.values()
        )

    @staticmethod
    def quotes(count: int):
        return [make_message(i, make_quote("a", time_at(i))) for i in range(count)]

    def test_sends_points_in_groups(self, spark, home, feed, tmp_path):
        (outbox := tmp_path / "outbox").mkdir()
        job = SpeedLayer(spark, home, sender=self.sender(outbox))
        job.catch_up(feed.after(self.quotes(45) * 2))
        groups = [file.read_text().split("\n") for file in outbox.iterdir()]
        assert sorted(map(len, groups)) == [5, 20, 20]
        assert len({line for group in groups for line in group}) == 45

    def test_failed_write_stops_job_and_is_retried_on_restart(
        self, spark, home, feed, tmp_path
    ):
        outbox = tmp_path / "outbox"
        job = SpeedLayer(spark, home, sender=self.sender(outbox, group_size=1))
        stream = feed.after(self.quotes(3))
        with pytest.raises(StreamingQueryException):
            job.catch_up(stream)
        outbox.mkdir()
        assert job.catch_up(stream).count() == len(list(outbox.iterdir())) == 3

    def test_skip_failed_writes_logs_instead_of_raising(
        self, spark, home, feed, tmp_path, caplog
    ):
        sender = self.sender(tmp_path / "missing")
        job = SpeedLayer(spark, home, sender=sender, skip_failed_writes=True)
        job.catch_up(feed.after(self.quotes(1)))
        assert "batch 0 could not be written" in caplog.text

    def test_database_keeps_latest_arrival_for_out_of_order_input(
        self, spark, home, feed, tmp_path
    ):
        (outbox := tmp_path / "outbox").mkdir()
        job = SpeedLayer(spark, home, sender=self.sender(outbox))
        for offset in (2, 1):
            job.catch_up(
                feed.after(
                    [make_message(offset, make_quote("a", START, float(offset)))]
                )
            )
        assert self.database(outbox) == [("a", 2.0)]

    def test_backfill_sends_skipped_points_once(self, spark, home, feed, tmp_path):
        outbox = tmp_path / "outbox"
        job = SpeedLayer(
            spark, home, sender=self.sender(outbox), skip_failed_writes=True
        )
        job.catch_up(feed.after([make_message(0, make_quote("skipped", START))]))
        outbox.mkdir()
        archive = create_df(
            spark,
            [make_quote("skipped", START), make_quote("lost", START, 2.0)],
            QUOTE_SCHEMA,
        )
        backfill_points(job.store, archive, time_at(1))
        assert_rows_equal(self.database(outbox), [("skipped", 1.0), ("lost", 2.0)])
        files_before = set(outbox.iterdir())
        backfill_points(job.store, archive, time_at(1))
        assert set(outbox.iterdir()) == files_before

    def test_logs_empty_batch_and_skips_write(self, spark, home, feed, caplog):
        caplog.set_level(logging.INFO, "tickloom")
        SpeedLayer(spark, home).catch_up(feed.after([]))
        assert "batch 0 has 0 records" in caplog.text
        assert not Path(home, "points").exists()

    def test_compacts_updated_points_between_batches(self, spark, home, feed):
        job = SpeedLayer(spark, home, compact_every=2)
        row_counts = []
        for i in range(3):
            points = job.catch_up(
                feed.after([make_message(i, make_quote("a", START, float(i)))])
            )
            assert_rows_equal(points.select("priceUsd"), [(float(i),)])
            row_counts.append(job.store.table.read().count())
        assert row_counts == [1, 2, 1]

    def test_drops_expired_dates_between_batches(self, spark, home, feed):
        now = datetime.now(UTC).replace(tzinfo=None)
        rows = [
            make_message(age, make_quote("a", now - timedelta(days=age)))
            for age in (6, 9)
        ]
        points = SpeedLayer(spark, home, retention=timedelta(days=7)).catch_up(
            feed.after(rows)
        )
        assert_rows_equal(points.select("point_time"), [(now - timedelta(days=6),)])
