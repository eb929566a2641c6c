"""Helpers for building small test rows and tables."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import TOPIC
from tickloom.sources.tables import TABLE_SCHEMAS

START = datetime(2025, 2, 10)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def time_at(minutes: float = 0, **kwargs: float) -> datetime:
    return START + timedelta(minutes=minutes, **kwargs)


def make_quote(
    symbol: str | None, time: datetime | str | None, price=1.0, **fields
) -> dict:
    timestamp = time.isoformat() if isinstance(time, datetime) else time
    return {"symbol": symbol, "timestamp": timestamp, "priceUsd": price, **fields}


def make_message(
    offset: int,
    value: dict | bytes | None,
    logged_at: datetime = START,
    partition: int = 0,
    key: bytes | None = None,
) -> dict:
    return {
        "key": key,
        "value": json.dumps(value).encode() if isinstance(value, dict) else value,
        "topic": TOPIC,
        "logged_at": logged_at,
        "partition_no": partition,
        "offset_no": offset,
    }


def make_poll(
    poll_id: int, data, polled_at: datetime = START, status=200, producer_id=1
) -> dict:
    """Build a poll row. `data` is either a list of assets to serialize as JSON or the raw body."""
    return {
        "poll_id": poll_id,
        "producer_id": producer_id,
        "polled_at": polled_at,
        "status": status,
        "body": json.dumps({"data": data}) if isinstance(data, list) else data,
    }


def arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows],
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields]),
    )


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_stream_file(source_dir: Path, rows: Iterable[dict], schema: str) -> None:
    """Write a new Parquet file to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    filename = f"landed-{len(list(source_dir.iterdir())):03}.parquet"
    pq.write_table(arrow_table(rows, schema), source_dir / filename)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every table to `data_dir` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
