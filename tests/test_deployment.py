"""Tests for settings, connector options and the CLI.

All host names and credentials in this module are fake.
"""

import json
import os
import signal
from datetime import UTC
from pathlib import Path
from threading import Timer
from unittest.mock import Mock

import pytest

from tests.compare import assert_rows_equal
from tests.rows import START, time_at, make_poll
from tickloom.cli import build_parser, execute, session_options
from tickloom.deployment import BatchJobs, DeployedTables, Streams
from tickloom.schemas import TOPIC
from tickloom.settings import SettingError, Settings
from tickloom.sources.topic import from_kafka_records

SERVICE_ENV = {
    "KAFKA_SERVERS": "broker.example:9092",
    "BATCH_LIMIT": "1000",
    "S3_ENDPOINT": "http://objects.example:9000",
    "S3_BUCKET": "quotes",
    "S3_ACCESS_KEY": "made-up-secret-1",
    "S3_SECRET_KEY": "made-up-secret-2",
    "POINTS_URL": "https://points.example/",
    "POINTS_ORG": "the org",
    "POINTS_BUCKET": "live",
    "POINTS_TOKEN": "made-up-secret-3",
    "DOCS_HOST": "documents.example",
    "DOCS_USER": "writer",
    "DOCS_PASSWORD": "made-up-secret@4",
    "DOCS_DATABASE": "market",
}


def settings_from(**variables: str) -> Settings:
    return Settings.from_env(
        {f"TICKLOOM_{name}": value for name, value in variables.items()}
    )


def command(spark, command_line: str, settings: Settings | None = None) -> None:
    execute(spark, build_parser().parse_args(command_line.split()), settings)


def command_names(cls: type) -> list[str]:
    return [
        n.replace("_", "-") for n, m in vars(cls).items() if callable(m) and n[0] != "_"
    ]


def test_settings_configure_services_and_hide_secrets_in_repr():
    settings = settings_from(**SERVICE_ENV)
    assert "made-up-secret" not in repr(settings)
    assert settings.home == "s3a://quotes"

    hadoop_conf = settings.object_store.spark_settings()
    assert hadoop_conf["spark.hadoop.fs.s3a.secret.key"] == "made-up-secret-2"
    assert hadoop_conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"

    options = settings.topic.read_options()
    assert (options["subscribe"], options["startingOffsets"]) == (TOPIC, "latest")
    assert options["maxOffsetsPerTrigger"] == "1000"
    assert settings.topic.write_options()["topic"] == TOPIC
    assert (
        settings.sibling_topic("replay").write_options()["topic"] == f"{TOPIC}-replay"
    )

    daily_options = settings.sibling_collection("daily").options()
    assert daily_options["connection.uri"].startswith(
        "mongodb://writer:made-up-secret%404@documents."
    )
    assert (daily_options["database"], daily_options["collection"]) == (
        "market",
        "quotes_daily",
    )


def test_point_batches_reuse_one_connection(monkeypatch):
    monkeypatch.setattr("http.client.HTTPSConnection", connect := Mock())
    connection = connect.return_value
    sender = settings_from(**SERVICE_ENV).sender
    connection.getresponse.side_effect = [
        Mock(status=code, read=bytes) for code in (204, 204, 429)
    ]
    with pytest.raises(OSError, match="429"), sender.transport() as send:
        for _ in range(3):
            send("line one\nline two")
    assert (sender.group_size, connect.call_count, connection.close.call_count) == (
        20,
        1,
        1,
    )
    assert connect.call_args.args == ("points.example",)
    *request, headers = connection.request.call_args.args
    expected_path = "/api/v2/write?org=the+org&bucket=live&precision=ns"
    assert request == ["POST", expected_path, b"line one\nline two"]
    assert headers["Authorization"] == "Token made-up-secret-3"


def test_session_options_configure_object_store_without_home():
    s3_keys = ("S3_ENDPOINT", "S3_ACCESS_KEY", "S3_SECRET_KEY")
    options = session_options(
        {f"TICKLOOM_{name}": SERVICE_ENV[name] for name in s3_keys}
    )
    assert options["spark.hadoop.fs.s3a.endpoint"] == SERVICE_ENV["S3_ENDPOINT"]
    assert session_options({}) == {}


@pytest.mark.parametrize(
    ("variables", "culprit"),
    [
        ({"HOME": ""}, "HOME"),
        ({"INTERVAL": "soon"}, "INTERVAL"),
        ({"BATCH_LIMIT": "0"}, "BATCH_LIMIT"),
        ({"ON_WRITE_ERROR": "ignore"}, "ON_WRITE_ERROR"),
        ({"POINTS_URL": "https://points.example"}, "POINTS_ORG"),
    ],
)
def test_setting_error_names_invalid_variable(variables, culprit):
    with pytest.raises(SettingError, match=f"TICKLOOM_{culprit}"):
        settings_from(**{"HOME": "/data", **variables})


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    metadata_ddl = "partition int, offset long, timestamp timestamp"
    schema = f"key binary, value binary, topic string, {metadata_ddl}"
    records = spark.createDataFrame(
        [(b"k", b"v", "t", 2, 7, START.replace(tzinfo=UTC))], schema
    )
    assert_rows_equal(from_kafka_records(records), [(b"k", b"v", "t", START, 2, 7)])


@pytest.mark.parametrize("group", ["stream", "run", "query"])
def test_help_lists_commands(group, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([group, "--help"])
    assert "archive" in capsys.readouterr().out


def test_query_accepts_cli_parameters(spark, awkward_dir, tmp_path):
    options = "--now 2025-02-09T13:00+01:00 --range-start=-1d --field rank"
    command(
        spark,
        f"query dashboard_last_hour {awkward_dir} {options} --output {tmp_path}/out",
    )
    series = spark.read.parquet(f"{tmp_path}/out").toPandas()
    assert set(series["_field"]) == {"rank"}
    assert (
        series["_time"]
        .between(time_at(hours=-36), time_at(hours=-12), inclusive="left")
        .all()
    )


@pytest.fixture(scope="module")
def deployed(spark, tmp_path_factory):
    """Run all layers of a file-based deployment on two JSON polls and return its settings."""
    home = tmp_path_factory.mktemp("deployment")
    (home / "polls").mkdir()
    polls = [
        make_poll(i, [{"id": "a", "priceUsd": i, "supply": 1}], time_at(i))
        for i in (1, 2)
    ]
    (home / "polls/landed.json").write_text(
        "\n".join(json.dumps(p, default=str) for p in polls)
    )
    settings = settings_from(HOME=str(home), POLLS_FORMAT="json")
    command(spark, "run all-layers --now 2025-02-10T00:30", settings)
    return settings


def test_cli_runs_all_layers(spark, deployed):
    assert_rows_equal(
        spark.read.parquet(f"{deployed.home}/layer-counts"), [("a", 2, 2, 2, 2, 2, 2.0)]
    )
    checkpoints = {path.name for path in Path(deployed.home, "checkpoints").iterdir()}
    assert {"publisher", "archive", "speed-layer"} <= checkpoints


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        ("dashboard_last_hour --symbol a --now 2025-02-10T00:02", 1),
        ("dashboard_last_hour --symbol a", 0),
        ("dashboard_last_hour --symbol a --range-start=-9999w", 2),
        ("points_long", 16),
        ("poll_health", 1),
        ("delivery_counts", 1),
        ("producer_clocks", 1),
        ("stream_delivery_match", 2),
        ("merged_serving_view", 2),
        ("archive_compaction", 2),
        ("archive_replay_job", 2),
        ("stream_latest_quotes", 1),
    ],
)
def test_query_defaults_to_deployed_tables(spark, deployed, tmp_path, query, rows):
    command(spark, f"query {query} --output {tmp_path}/out", deployed)
    assert spark.read.parquet(f"{tmp_path}/out").count() == rows


def test_sql_joins_deployed_tables(spark, deployed, capsys):
    statement = (
        "SELECT sum(p.priceUsd) FROM quote_archive JOIN Quote_Points p USING (symbol)"
    )
    execute(spark, build_parser().parse_args(["sql", statement]), deployed)
    assert "|6.0 " in capsys.readouterr().out


@pytest.mark.parametrize("name", command_names(BatchJobs))
def test_batch_job_runs_and_preserves_points(spark, deployed, name):
    if name == "import-lines":
        command(spark, "run export-lines", deployed)
    command(spark, f"run {name} --now 2025-02-10T00:30", deployed)
    assert spark.read.parquet(f"{deployed.home}/points").count() == 2


def test_queries_read_compacted_archive(spark, deployed):
    command(spark, "run compaction", deployed)
    archive = DeployedTables(deployed).read(spark, "quote_archive")
    assert archive.count() == 2 and all(
        "/compacted/" in file for file in archive.inputFiles()
    )


def test_daily_replay_is_complete_and_idempotent(spark, deployed):
    for day, hour in ((11, 8), (11, 9), (12, 8)):
        command(spark, f"run replay --now 2025-02-{day}T{hour:02}:00", deployed)
        assert deployed.sibling_topic(f"replay-202502{day}").read(spark).count() == 2


@pytest.mark.parametrize("name", command_names(Streams))
def test_stream_terminates_with_once_flag(spark, deployed, name):
    command(spark, f"stream {name} --once", deployed)
    assert not spark.streams.active


def test_stream_runs_until_sigterm(spark, deployed):
    active_queries = []

    def send_sigterm():
        active_queries.extend(spark.streams.active)
        os.kill(os.getpid(), signal.SIGTERM)

    timer = Timer(3, send_sigterm)
    timer.start()
    try:
        command(spark, "stream archiver", deployed)
    finally:
        timer.cancel()
    assert active_queries and not spark.streams.active
