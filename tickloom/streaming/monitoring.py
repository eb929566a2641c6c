"""Stream monitoring jobs: debug output, batch offset tracking and quarantine."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.operators.projection import alias_columns
from tickloom.schemas import ARRIVAL_FIELDS, MESSAGE_SCHEMA, QUOTE_FIELDS, QUOTE_SCHEMA
from tickloom.sinks.tables import BatchTable
from tickloom.streaming.job import StreamJob, for_each_batch
from tickloom.transforms.quotes import (
    decode_messages,
    typed_quotes,
    with_json_fields,
    with_parsed_quote,
)
from tickloom.transforms.rejects import with_rejection_reason


@dataclass(frozen=True)
class DebugView(StreamJob):
    """Stores each message's key and JSON fields as strings.

    With `console`, prints the schema and rows instead, using typed quotes if `typed` is also set.
    """

    console: bool = False
    typed: bool = False

    @property
    def name(self) -> str:
        if not self.console:
            return "decoded"
        return "console-typed" if self.typed else "console"

    def numbered_outputs(self) -> list[str]:
        return [] if self.console else [self.folder(self.name)]

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        decoded = decode_messages(messages)
        if not self.console:
            return decoded.writeStream.format("parquet").option(
                "path", self.folder(self.name)
            )
        output = typed_quotes(messages) if self.typed else decoded
        output.printSchema()
        return output.writeStream.format("console").option("truncate", False)

    def read(self) -> DataFrame:
        string_schema = ", ".join(
            f"{name} string" for name in ("symbol_key", *QUOTE_FIELDS)
        )
        reader = self.spark.read.schema(
            f"partition_no bigint, offset_no bigint, {string_schema}"
        )
        return reader.parquet(self.folder("decoded"))


@dataclass(frozen=True)
class BatchOffsetTracker(StreamJob):
    """Records the offset range of each batch per partition, and how many messages had a symbol."""

    name = "batch-ledger"

    @property
    def ledger(self) -> BatchTable:
        columns = (
            "partition_no",
            "first_offset",
            "last_offset",
            "records",
            "with_symbol",
        )
        schema = ", ".join(f"{name} bigint" for name in columns)
        return BatchTable(self.spark, self.folder(self.name), schema)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        offsets = with_json_fields(messages, ["symbol"]).selectExpr(
            "partition_no", "offset_no", "symbol <> '' AS has_symbol"
        )
        return for_each_batch(offsets, self._record)

    def read(self) -> DataFrame:
        return self.ledger.read(with_batch_id=True)

    def _record(self, offsets: DataFrame, batch_id: int) -> None:
        aggregations = alias_columns(
            first_offset="min(offset_no)",
            last_offset="max(offset_no)",
            records="count(*)",
            with_symbol="count_if(has_symbol)",
        )
        self.ledger.append(offsets.groupBy("partition_no").agg(*aggregations), batch_id)


@dataclass(frozen=True)
class Quarantine(StreamJob):
    """Splits the stream into valid typed quotes and rejected messages with raw bytes and a reason."""

    name = "quarantine"

    @property
    def accepted(self) -> BatchTable:
        return BatchTable(self.spark, self.folder("accepted"), QUOTE_SCHEMA)

    @property
    def rejected(self) -> BatchTable:
        return BatchTable(
            self.spark, self.folder(self.name), f"{MESSAGE_SCHEMA}, reason string"
        )

    def numbered_outputs(self) -> list[str]:
        return [self.accepted.path, self.rejected.path]

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        validated = with_rejection_reason(with_parsed_quote(messages))
        pruned = validated.withColumn("value", F.expr("nvl2(reason, value, NULL)"))
        return for_each_batch(pruned, self._split)

    def read(self) -> DataFrame:
        return self.rejected.read()

    def _split(self, validated: DataFrame, batch_id: int) -> None:
        self.accepted.append(
            validated.filter("reason IS NULL").select(*QUOTE_FIELDS), batch_id
        )
        rejected = validated.filter("reason IS NOT NULL")
        self.rejected.append(
            rejected.select("key", "value", "topic", *ARRIVAL_FIELDS, "reason"),
            batch_id,
        )
