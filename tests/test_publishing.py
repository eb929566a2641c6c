"""Test the publisher's trigger interval, poll deduplication and delivery reports."""

import logging
import re
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.compare import assert_rows_equal, collect_rows, run_sql
from tests.executions import cached_bytes, recorded_stages
from tests.rows import time_at, create_df, write_stream_file, make_message, make_poll
from tests.test_streaming import FileStreamSource, crash_before_commit, run_in_thirds
from tickloom.analytics.ingest_health import delivery_counts
from tickloom.plans.layers import delivery_report_job
from tickloom.plans.shared_sql import POLLS_CTE
from tickloom.schemas import MESSAGE_SCHEMA, POLL_SCHEMA
from tickloom.sinks.file_log import FileLog
from tickloom.sources.topic import FolderTopic, KeyPartitioner
from tickloom.storage import Location
from tickloom.streaming.archiver import Archiver
from tickloom.streaming.publisher import Publisher

ASSETS = [
    {"id": "a"},
    7,
    {"id": None},
    {"id": "\xe9" * 3},
    {"id": "a"},
    {"id": "b" * 5},
]


@pytest.fixture
def polls(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "polls", POLL_SCHEMA)


@pytest.fixture
def publisher(spark, tmp_path):
    partitioner = KeyPartitioner(3, max_key_bytes=5, keys_required=True)
    topic = FolderTopic(str(tmp_path / "topic"), keyed=partitioner)
    return Publisher(spark, str(tmp_path), topic, str(tmp_path / "reports"))


@pytest.fixture
def plain_publisher(spark, tmp_path):
    """Return a publisher with no delivery reports and a topic that accepts every message as is."""
    return Publisher(spark, str(tmp_path), FolderTopic(str(tmp_path / "topic")))


def assert_partitions_and_offsets(deliveries) -> None:
    """Assert that each key maps to one partition and each partition's offsets increment from 0.

    Expects (key, partition, offset) tuples in delivery order.
    """
    partition_by_key = {}
    offsets_by_partition = defaultdict(list)
    for key, partition, offset in deliveries:
        assert partition_by_key.setdefault(key, partition) == partition >= 0
        offsets_by_partition[partition].append(offset)
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_default_trigger_interval_is_sixty_seconds(publisher, polls, monkeypatch):
    triggers = []
    original_trigger = DataStreamWriter.trigger

    def record_trigger(writer, **kwargs):
        triggers.append(kwargs)
        return original_trigger(writer, **kwargs)

    monkeypatch.setattr(DataStreamWriter, "trigger", record_trigger)
    monkeypatch.setattr(DataStreamWriter, "start", lambda *_, **__: None)
    publisher.start(polls.after([]))
    assert triggers == [{"processingTime": "60 seconds"}]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_each_listed_asset_has_one_delivery_report(
    spark, request, slice_assets, tables
):
    slice_assets("25m", busy_rows=100)
    data_dir = request.getfixturevalue(tables)
    reports = collect_rows(delivery_report_job(spark, data_dir, max_key_bytes=9))
    expected_sql = f"""WITH {POLLS_CTE}
        SELECT poll_id, place - 1, producer_id, id, coalesce(strlen(id) <= 9, false)
        FROM listings JOIN polls USING (poll_id)"""
    assert_rows_equal(
        [report[:5] for report in reports],
        collect_rows(run_sql(expected_sql, data_dir)),
    )
    for *_, delivered, partition, offset, error in reports:
        assert (
            delivered == (partition is not None) == (offset is not None) == (not error)
        )
    delivered = [(report[3], *report[5:7]) for report in reports if report[4]]
    assert_partitions_and_offsets(sorted(delivered, key=lambda delivery: delivery[2]))


def test_restarts_do_not_lose_or_duplicate_reports(publisher, polls):
    poll_rows = [
        make_poll(poll_id, ASSETS, time_at(poll_id)) for poll_id in (1, 1, 2, 1, 2, 3)
    ]
    run_in_thirds(publisher, (polls, poll_rows))
    publisher.verify_reports()
    reports_df = publisher.read_reports()
    assert_rows_equal(
        delivery_counts(reports_df).select("delivered", "failed"), [(9, 6)]
    )
    delivered_df = reports_df.filter("error IS NULL").orderBy(
        "poll_id", "list_position"
    )
    assert_partitions_and_offsets(
        collect_rows(delivered_df.select("key", "partition_no", "offset_no"))
    )


def test_polls_are_deduplicated_across_any_number_of_batches(
    spark, publisher, polls, monkeypatch
):
    handlers = []
    monkeypatch.setattr(
        DataStreamWriter, "foreachBatch", lambda _, handler: handlers.append(handler)
    )
    publisher.writer(polls.after([]))
    for batch_id in (0, 64, 128, 10**6):
        handlers[0](
            create_df(
                spark, [make_poll(0, ASSETS), make_poll(batch_id, ASSETS)], POLL_SCHEMA
            ),
            batch_id,
        )
    assert publisher.read().count() == 4 * 3


@pytest.mark.parametrize("moves", [0, 1])
def test_messages_are_consumed_exactly_once_after_crash(spark, publisher, polls, moves):
    allowed_moves = iter(range(moves))
    original_move_to = Location.move_to

    def move_or_crash(location, path):
        if next(allowed_moves, None) is None:
            raise OSError("crash")
        original_move_to(location, path)

    archiver = Archiver(spark, publisher.home)
    stream = polls.after([make_poll(1, ASSETS)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "move_to", move_or_crash)
        publisher.catch_up(stream)
    archiver.catch_up(publisher.topic.stream(spark))
    publisher.catch_up(stream)
    publisher.verify_reports()
    assert archiver.catch_up(publisher.topic.stream(spark)).count() == 3


def test_batch_is_partitioned_once_for_topic_reports_and_log(
    spark, publisher, polls, tmp_path
):
    poll_rows = [
        make_poll(i, [{"id": f"a{asset}"} for asset in range(20)], time_at(i))
        for i in range(5)
    ]
    with recorded_stages(spark) as stages:
        publisher.catch_up(polls.after(poll_rows))
    assert [stage.shuffled for stage in stages].count(100) == 1
    assert [
        len(list(tmp_path.glob(f"{name}/part-*"))) for name in ("topic", "reports")
    ] == [1, 1]


def test_offset_assignment_eagerly_scans_small_batch_once(spark, tmp_path):
    write_stream_file(
        tmp_path / "sent",
        [make_message(0, None, key=b"a"), make_message(1, None)],
        MESSAGE_SCHEMA,
    )
    with recorded_stages(spark) as stages:
        messages_df = FolderTopic(str(tmp_path / "sent")).read(spark)
        _, totals = KeyPartitioner(1, keys_required=True).place(messages_df, [3, 4])
    assert totals == [4, 5] and sum(stage.scans for stage in stages) == 1


def test_send_result_replaces_polls_in_cache(spark, publisher, polls, monkeypatch):
    initial_caches = cached_bytes(spark)
    large_cache_counts = []
    original_append = FileLog.append

    def append_and_count_caches(*args):
        original_append(*args)
        sizes = [
            size
            for cache, size in cached_bytes(spark).items()
            if cache not in initial_caches
        ]
        large_cache_counts.append(sum(size > 100_000 for size in sizes))

    monkeypatch.setattr(FileLog, "append", append_and_count_caches)
    publisher.catch_up(
        polls.after([make_poll(1, [{"id": "a", "supply": "9" * 100_000}])])
    )
    assert large_cache_counts == [2, 2]
    assert cached_bytes(spark).keys() <= initial_caches.keys()


def test_batch_that_fails_before_send_is_retried_on_restart(publisher, polls):
    def crash(*_):
        raise OSError("crash")

    publisher.catch_up(polls.after([make_poll(1, ASSETS)]))
    stream = polls.after([make_poll(1, ASSETS), make_poll(2, ASSETS)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FolderTopic, "send", crash)
        publisher.catch_up(stream)
    publisher.catch_up(stream)
    publisher.verify_reports()
    assert_rows_equal(
        publisher.read_reports().groupBy("poll_id").count(), [(1, 5), (2, 5)]
    )


def test_reports_include_null_keys_but_skip_duplicate_and_invalid_polls(
    publisher, polls
):
    # The malformed response bodies are synthetic test data.
    invalid_polls = [
        make_poll(2, None),
        make_poll(3, []),
        make_poll(4, '{"data": ['),
        make_poll(5, ASSETS, status=None),
    ]
    valid_poll = make_poll(1, [{"id": ""}, None, {}, {"id": ""}])
    for poll_rows in (invalid_polls, [valid_poll, valid_poll], [valid_poll]):
        publisher.catch_up(polls.after(poll_rows))
    publisher.verify_reports()
    assert_rows_equal(
        publisher.read_reports().select("list_position", "key", "offset_no", "error"),
        [
            (0, b"", 0, None),
            (2, None, None, "the message has no key"),
            (3, b"", 1, None),
        ],
    )


def test_plain_topic_messages_are_scanned_only_on_write(spark, plain_publisher, polls):
    with recorded_stages(spark) as stages:
        plain_publisher.catch_up(
            polls.after([make_poll(1, ASSETS), make_poll(2, ASSETS)])
        )
    scan_stages = [stage for stage in stages if stage.scans]
    assert len(scan_stages) <= 6 and scan_stages[-1].stored == 10


@pytest.mark.parametrize(
    ("kind", "delivered", "failed"), [("plain_publisher", 5, 0), ("publisher", 3, 2)]
)
def test_replayed_batch_logs_same_counts(
    request, polls, caplog, kind, delivered, failed
):
    caplog.set_level(logging.INFO, "tickloom")
    job = request.getfixturevalue(kind)
    stream = polls.after([make_poll(1, ASSETS)])
    job.catch_up(stream)
    crash_before_commit(job)
    assert job.catch_up(stream).count() == delivered
    assert caplog.text.count(f"'delivered': {delivered}, 'failed': {failed}") == 2


def test_logs_counts_for_batches_without_new_messages_or_ids(
    plain_publisher, polls, caplog
):
    caplog.set_level(logging.INFO, "tickloom")
    first_poll = make_poll(1, [{"id": "a"}])
    keyless_poll = make_poll(None, [{}, {}])
    for poll_rows in (
        [first_poll, first_poll],
        [first_poll],
        [make_poll(2, None)],
        [keyless_poll],
    ):
        published_df = plain_publisher.catch_up(polls.after(poll_rows))
    assert_rows_equal(published_df.select("key"), [(b"a",), (None,), (None,)])
    assert re.findall(r"'delivered': (\d+)", caplog.text) == ["1", "0", "0", "2"]


def test_verification_fails_for_message_without_report(publisher, polls, tmp_path):
    publisher.catch_up(polls.after([make_poll(1, ASSETS)]))
    write_stream_file(tmp_path / "topic", [make_message(99, None)], MESSAGE_SCHEMA)
    with pytest.raises(RuntimeError, match="1 messages"):
        publisher.verify_reports()
