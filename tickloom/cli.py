"""Command-line interface: `stream` and `run` start jobs, `query` and `sql` run queries."""

import argparse
import inspect
import logging
import os
import re
import signal
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tickloom.deployment import BatchJobs, DeployedTables, Streams
from tickloom.functions.times import DAY
from tickloom.plans.catalog import QUERIES
from tickloom.settings import ObjectStore, SettingError, Settings
from tickloom.sources.tables import TABLE_SCHEMAS, Tables, read_table
from tickloom.streaming.job import (
    AVAILABLE_NOW_TRIGGER,
    processing_time_trigger,
    supervise_queries,
)

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session. Master and sizing are left to `spark-submit`."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        settings = None if arguments.data_dir else Settings.from_env(os.environ)
        options = session_options(os.environ)
    except SettingError as error:
        parser.error(str(error))

    builder = SparkSession.builder.appName(f"tickloom-{arguments.name}").config(
        map=options
    )
    with builder.getOrCreate() as spark:
        execute(spark, arguments, settings)


def session_options(environment: Mapping[str, str]) -> dict[str, str]:
    """Return the object store's Spark config, needed for both data directories and deployments."""
    store = ObjectStore.from_env(environment)
    return store.spark_settings() if store else {}


def execute(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings | None
) -> None:
    """Run the parsed command in an existing Spark session."""
    if arguments.command in ("query", "sql"):
        tables = arguments.data_dir or DeployedTables(settings)
        run_query = (
            _run_named_query if arguments.command == "query" else _run_sql_statement
        )
        _output_result(run_query(spark, tables, arguments), arguments)
        return
    log.info("starting %s with %s", arguments.name, settings)
    now = arguments.now or _utc_now()
    if arguments.command == "run":
        arguments.function(BatchJobs(spark, settings, now))
        return
    trigger = processing_time_trigger(settings.interval) if settings.interval else None
    streams = Streams(
        spark, settings, now, AVAILABLE_NOW_TRIGGER if arguments.once else trigger
    )
    with _shutdown_event() as stop_event:
        supervise_queries(arguments.function(streams), stop_event)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, taking help text from the job and query docstrings."""
    parser = argparse.ArgumentParser(
        "tickloom", description="Market-quote processing on Spark."
    )
    parser.set_defaults(data_dir=None)
    commands = parser.add_subparsers(dest="command", required=True)

    stream = commands.add_parser(
        "stream", help="run a streaming job until it is stopped"
    )
    for job, _ in _add_subcommands(stream, _public_methods(Streams)):
        job.add_argument(
            "--once", action="store_true", help="stop when the job has caught up"
        )
        job.add_argument(
            "--now", type=_parse_utc_time, help="the current time, for reruns"
        )

    run = commands.add_parser("run", help="run a batch job")
    for job, _ in _add_subcommands(run, _public_methods(BatchJobs)):
        job.add_argument(
            "--now", type=_parse_utc_time, help="the current time, for reruns"
        )

    query = commands.add_parser("query", help="answer a ready-made query")
    for subparser, function in _add_subcommands(query, QUERIES):
        _add_input_and_output(subparser)
        for name, default in _keyword_defaults(function).items():
            flag = f"--{name.replace('_', '-')}"
            arg_type = type(default)
            hint = f"default: {default}"
            if default == "":
                hint = "default: that of the tables"
            elif isinstance(default, datetime):
                live_default = "the present" if name == "now" else "a day ago"
                arg_type = _parse_utc_time
                hint = f"{hint} for a folder, {live_default} for the deployment"
            subparser.add_argument(flag, type=arg_type, help=hint)

    sql = commands.add_parser("sql", help="answer a SQL statement")
    sql.set_defaults(name="sql")
    sql.add_argument(
        "statement", help=f"Spark SQL over the tables {', '.join(TABLE_SCHEMAS)}"
    )
    _add_input_and_output(sql)
    return parser


def _add_input_and_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "data_dir", nargs="?", help="a folder of tables; default: the deployment"
    )
    parser.add_argument("--output", help="write all rows to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print instead"
    )


def _run_named_query(
    spark: SparkSession, tables: Tables, arguments: argparse.Namespace
) -> DataFrame:
    options = {}
    for name, default in _keyword_defaults(arguments.function).items():
        if (value := getattr(arguments, name)) is not None:
            options[name] = value
        elif isinstance(default, datetime) and not arguments.data_dir:
            options[name] = _utc_now() if name == "now" else _utc_now() - DAY
    return arguments.function(spark, tables, **options)


def _run_sql_statement(
    spark: SparkSession, tables: Tables, arguments: argparse.Namespace
) -> DataFrame:
    """Run a SQL statement, registering only the tables it names so the others need not exist."""
    for name in TABLE_SCHEMAS.keys() & re.findall(r"\w+", arguments.statement.lower()):
        read_table(spark, tables, name).createOrReplaceTempView(name)
    return spark.sql(arguments.statement)


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _add_subcommands(
    parent: argparse.ArgumentParser, functions: Mapping[str, Callable]
) -> Iterator[tuple[argparse.ArgumentParser, Callable]]:
    """Add a subcommand for each function, using its docstring as the help text."""
    subparsers = parent.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, function in functions.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=function)
        yield subparser, function


def _public_methods(cls: type) -> dict[str, Callable]:
    return {
        name.replace("_", "-"): member
        for name, member in vars(cls).items()
        if inspect.isfunction(member) and not name.startswith("_")
    }


def _keyword_defaults(function: Callable) -> dict:
    """Return a query's keyword-only parameters with their defaults."""
    return function.__kwdefaults__ or {}


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


@contextmanager
def _shutdown_event() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so streams can shut down gracefully."""
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
