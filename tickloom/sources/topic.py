"""The quote topic, backed by Kafka or by a directory that emulates it.

Both backends are read as `key`, `value`, `topic`, `logged_at`, `partition_no` and `offset_no`.
`send` takes batches with the same columns except `topic`, where the last three identify and order
the messages at their source. It returns a delivery report per message, with the assigned partition
and offset, a unique `report_id`, and an `error` if it was rejected. Extra columns pass through.

A topic that assigns partitions and offsets itself calls `on_assigned` with the delivery reports,
after reading all messages and before writing any. Callers that reuse the reports can cache them in
that callback.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import from_instant
from tickloom.operators.ordering import Ordering
from tickloom.operators.projection import alias_columns
from tickloom.operators.running import Running, with_running_aggregates
from tickloom.operators.skew import Skew
from tickloom.schemas import ARRIVAL_FIELDS, MESSAGE_ID_FIELDS, MESSAGE_SCHEMA, TOPIC
from tickloom.sinks.file_log import FileLog
from tickloom.sources.files import stream_files

log = logging.getLogger(__name__)

DeliveryCallback = Callable[[DataFrame], None] | None

_MAX_PARTITIONS = 100_000
_SEND_COUNTS = {"delivered": "count_if(error IS NULL)", "failed": "count(error)"}


@dataclass(frozen=True)
class SendResult:
    """Per-message delivery reports (`rows`) and any metrics observed during the write (`tally`)."""

    rows: DataFrame
    tally: Observation | None = None

    def counts(self) -> dict[str, int]:
        """Return the number of `delivered` and `failed` messages."""
        if self.tally:
            return self.tally.get
        return self.rows.agg(*alias_columns(**_SEND_COUNTS)).first().asDict()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    The Kafka sink is at-least-once: if a batch fails partway, all of its messages are reported as
    failed and resent on restart. The sink does not expose the assigned partitions and offsets, so
    they are null in the delivery reports.
    """

    servers: str
    name: str = TOPIC
    starting_offsets: str = "latest"
    max_messages_per_batch: int | None = None

    def read_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            # Split a hot partition across several tasks.
            "maxRecordsPerPartition": "500000",
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options

    def write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def from_beginning(self) -> "KafkaTopic":
        """Return a copy configured to consume from the earliest offset."""
        return replace(self, starting_offsets="earliest")

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.read_options())
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages that the brokers still retain."""
        options = self.from_beginning().read_options()
        return from_kafka_records(spark.read.load(format="kafka", **options))

    def send(
        self, messages: DataFrame, batch_id: int, on_assigned: DeliveryCallback = None
    ) -> SendResult:
        try:
            messages.select("key", "value").write.save(
                format="kafka", **self.write_options()
            )
        except Exception:
            log.error(
                "batch %d: %s", batch_id, {"delivered": 0, "failed": messages.count()}
            )
            raise
        null_id_cols = dict.fromkeys(MESSAGE_ID_FIELDS, F.expr("bigint(NULL)"))
        return SendResult(_mark_all_delivered(messages).withColumns(null_id_cols))

    def reads_once(self) -> bool:
        """Return False, because messages are counted in a second pass after the write."""
        return False

    def folders(self) -> list[str]:
        return []


@dataclass(frozen=True)
class KeyPartitioner:
    """Hashes messages by key into `count` partitions with contiguous offsets, as Kafka does.

    Keys longer than `max_key_bytes` are rejected, as are null keys if `keys_required` is set.
    """

    count: int = 8
    max_key_bytes: int | None = None
    keys_required: bool = False

    def __post_init__(self):
        if not 0 < self.count < _MAX_PARTITIONS:
            raise ValueError(
                f"a topic has at least 1 partition, and fewer than {_MAX_PARTITIONS}"
            )

    def place(
        self, messages: DataFrame, end_offsets: list[int]
    ) -> tuple[DataFrame, list[int]]:
        """Assign partitions and offsets, and return the delivery reports and new end offsets.

        `end_offsets` holds the cumulative message count per bucket (the `lane` column). Bucket 0
        holds rejected messages, and the others map to partitions. Offsets are computed in time
        slices, so that a hot key does not overload a single task.
        """
        null_key_error = F.when(
            F.isnull("key") & self.keys_required, "the message has no key"
        )
        error = null_key_error.when(
            F.octet_length("key") > self.max_key_bytes, "the key is too long"
        )
        partition = F.crc32(F.coalesce("key", "value")) % self.count
        bucket = F.when(F.isnull(error), 1 + partition).otherwise(0).cast("int")
        routed = messages.withColumns({"error": error, "lane": bucket})
        bucket_counts = dict(routed.groupBy("lane").count().collect())
        end_offsets = end_offsets + [0] * (1 + self.count - len(end_offsets))

        slices = Skew.of(
            routed, F.col("logged_at"), total=sum(bucket_counts.values())
        ).slices
        ordering = Ordering.by_time(
            ["lane"], "logged_at", slices, ties=MESSAGE_ID_FIELDS
        )
        offset = (
            F.lit(end_offsets).cast("array<bigint>")[F.col("lane")] + F.col("turn") - 1
        )
        report_cols = {
            "partition_no": F.expr("if(lane > 0, lane - 1L, NULL)"),
            "offset_no": F.when(F.col("lane") > 0, offset),
            "report_id": offset * _MAX_PARTITIONS + F.col("lane"),
        }
        assigned = with_running_aggregates(
            routed, ordering, turn=Running.sum(F.lit(1))
        ).withColumns(report_cols)
        reports = assigned.select(*messages.columns, "report_id", "error")
        return reports, [
            end + bucket_counts.get(i, 0) for i, end in enumerate(end_offsets)
        ]


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, with exactly-once writes.

    Messages keep their source timestamp. Unless the topic is `keyed`, they also keep their source
    partition and offset, which gives a total order without a shuffle. In both cases, a replayed
    batch returns the same delivery reports.
    """

    path: str
    name: str = TOPIC
    max_files_per_batch: int | None = None
    keyed: KeyPartitioner | None = None

    def from_beginning(self) -> "FolderTopic":
        """Return this topic unchanged, since its consumers always start at the oldest file."""
        return self

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(
            spark, self.path, MESSAGE_SCHEMA, max_files=self.max_files_per_batch
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def send(
        self, messages: DataFrame, batch_id: int, on_assigned: DeliveryCallback = None
    ) -> SendResult:
        file_log = FileLog(messages.sparkSession, self.path)
        reports = _mark_all_delivered(messages)
        end_offsets = None
        if self.keyed:
            reports, end_offsets = self.keyed.place(
                messages, file_log.note_before(batch_id) or []
            )
            if on_assigned:
                on_assigned(reports)
        observation = Observation()
        observed = reports.observe(observation, *alias_columns(**_SEND_COUNTS))
        accepted = observed.filter("error IS NULL").withColumn(
            "topic", F.lit(self.name)
        )
        is_new = file_log.append(
            accepted.select("key", "value", "topic", *ARRIVAL_FIELDS),
            batch_id,
            end_offsets,
        )
        return SendResult(reports, observation if is_new else None)

    def reads_once(self) -> bool:
        """Return whether messages are sent and counted in a single pass."""
        return not self.keyed

    def folders(self) -> list[str]:
        return [self.path]


Topic = KafkaTopic | FolderTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    arrival_cols = alias_columns(
        logged_at=from_instant("`timestamp`"),
        partition_no="bigint(`partition`)",
        offset_no="`offset`",
    )
    return records.select("key", "value", "topic", *arrival_cols)


def _mark_all_delivered(messages: DataFrame) -> DataFrame:
    return messages.select(
        "*",
        *alias_columns(report_id=F.xxhash64(*MESSAGE_ID_FIELDS), error="string(NULL)"),
    )
