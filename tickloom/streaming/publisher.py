"""Producer job that publishes ingested polls to the topic as keyed JSON messages."""

import logging
from contextlib import ExitStack
from dataclasses import dataclass
from operator import methodcaller

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.times import MINUTE
from tickloom.operators.projection import alias_columns
from tickloom.schemas import MESSAGE_ID_FIELDS, REPORT_SCHEMA
from tickloom.sinks.file_log import FileLog
from tickloom.sinks.summaries import SummaryTable
from tickloom.sinks.tables import Partitioning
from tickloom.sources.topic import Topic
from tickloom.storage import cached, cached_for_writing
from tickloom.streaming.job import StreamJob, processing_time_trigger, for_each_batch
from tickloom.transforms.polls import POLL_FAILED, SENDER_COLUMNS, quote_messages

log = logging.getLogger(__name__)

_STATUS_EXPR = "coalesce(cast(status AS string), 'timeout')"
_POLL_COUNTS = {
    "polls": "count_if(is_new)",
    "repeated_polls": "count_if(sightings > 1)",
    "failed_polls": f"count_if(is_new AND {POLL_FAILED})",
    "failed_statuses": f"sort_array(collect_set(if(is_new AND {POLL_FAILED}, {_STATUS_EXPR}, NULL)))",
}
_MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class Publisher(StreamJob):
    """Publishes each poll once, regardless of duplicates or late arrival.

    The IDs of all published polls are stored in a table. Each batch logs counts of delivered and
    rejected messages, and of failed polls along with their statuses. If `reports_path` is set, the
    result of every send is also stored there as the `delivery_reports` table.
    """

    topic: Topic
    reports_path: str | None = None

    name = "publisher"
    default_trigger = processing_time_trigger(MINUTE)

    @property
    def published_polls(self) -> SummaryTable:
        path = self.folder("published-polls")
        partitioning = Partitioning.by_hash("poll_id >> 16", 64)
        schema = "poll_id bigint"
        deduplicate = methodcaller("distinct")
        return SummaryTable(
            self.spark, path, schema, partitioning, deduplicate, self.compact_every
        )

    def numbered_outputs(self) -> list[str]:
        report_paths = [self.reports_path] if self.reports_path else []
        return [self.published_polls.path, *self.topic.folders(), *report_paths]

    def writer(self, polls: DataFrame) -> DataStreamWriter:
        return for_each_batch(polls, self._publish)

    def read(self) -> DataFrame:
        return self.topic.read(self.spark)

    def read_reports(self) -> DataFrame:
        """Read the delivery reports, including the `poll_id` and `list_position` of each send."""
        schema = f"{REPORT_SCHEMA}, poll_id bigint, list_position int"
        return self.spark.read.schema(schema).parquet(self.reports_path)

    def verify_reports(self) -> None:
        """Raise unless a file-based topic contains exactly the messages reported as delivered."""
        delivered = self.read_reports().filter("error IS NULL")
        combined = self.read().unionByName(delivered, allowMissingColumns=True)
        is_pair = alias_columns(is_pair="count(*) = 2 AND count(report_id) = 1")
        match_results = combined.groupBy(*MESSAGE_ID_FIELDS, "key").agg(*is_pair)
        if unmatched_count := match_results.filter("NOT is_pair").count():
            raise RuntimeError(
                f"the topic and its reports disagree about {unmatched_count} messages"
            )

    def _publish(self, polls: DataFrame, batch_id: int) -> None:
        """Publish a batch. Each step is idempotent, and a retry checks only earlier batches' IDs.

        The IDs can therefore be stored first, and the polls unpersisted once converted to messages.
        """
        cache_stack = ExitStack()

        def replace_polls_cache(send_results: DataFrame) -> None:
            polls.unpersist()
            cache_stack.enter_context(cached_for_writing(send_results))

        id_range = self._store_ids(polls, batch_id)
        with cached(
            self._landings(polls, id_range, batch_id)
        ) as poll_stats, cache_stack:
            counts = poll_stats.agg(*alias_columns(**_POLL_COUNTS)).first().asDict()
            messages = quote_messages(
                _deduplicate_polls(polls, poll_stats, counts["repeated_polls"])
            )
            if self.reports_path or not self.topic.reads_once():
                cache_stack.enter_context(cached(messages))
            response = self.topic.send(messages, batch_id, replace_polls_cache)
            self._store_reports(response.rows, batch_id)
            counts |= response.counts()
        log.info("batch %d: %s", batch_id, counts)

    def _store_ids(self, polls: DataFrame, batch_id: int) -> tuple:
        """Store the batch's poll IDs and return their min and max, computed in the same pass.

        The union moves the rows into the writing SparkSession, the only one that can observe them.
        """
        ids = self.spark.range(0).toDF("poll_id").union(polls.select("poll_id"))
        observation = Observation()
        metrics = alias_columns(lowest="min(poll_id)", highest="max(poll_id)")
        self.published_polls.append(ids.observe(observation, *metrics), batch_id)
        return observation.get["lowest"], observation.get["highest"]

    def _landings(self, polls: DataFrame, id_range: tuple, batch_id: int) -> DataFrame:
        """Return the `status`, row count (`copies`) and `is_new` flag of each poll in the batch."""
        published_ids = self.published_polls.unsettled(batch_id).filter(
            F.col("poll_id").between(*id_range)
        )
        incoming = polls.selectExpr("poll_id", "status", "true AS landed")
        return (
            published_ids.unionByName(incoming, allowMissingColumns=True)
            .groupBy("poll_id")
            .agg(
                *alias_columns(
                    status="max(status)", copies="count(landed)", sightings="count(*)"
                )
            )
            .filter("copies > 0")
            .withColumn("is_new", F.expr("copies = sightings"))
        )

    def _store_reports(self, send_results: DataFrame, batch_id: int) -> None:
        if self.reports_path:
            reported_at = F.col("logged_at").alias("reported_at")
            reports = send_results.select(
                "report_id",
                reported_at,
                "key",
                *MESSAGE_ID_FIELDS,
                "error",
                *SENDER_COLUMNS,
            )
            FileLog(self.spark, self.reports_path).append(reports, batch_id)


def _deduplicate_polls(
    polls: DataFrame, poll_stats: DataFrame, duplicate_count: int
) -> DataFrame:
    """Return one row per new poll. Within the broadcast limit, only duplicates are shuffled."""
    if not duplicate_count:
        return polls
    duplicate_ids = poll_stats.filter("sightings > 1").select("poll_id", "is_new")
    if duplicate_count <= _MAX_BROADCAST_IDS:
        duplicate_ids = F.broadcast(duplicate_ids)
    deduplicated = polls.join(
        duplicate_ids.filter("is_new"), "poll_id", "semi"
    ).dropDuplicates(["poll_id"])
    return polls.join(duplicate_ids, "poll_id", "anti").unionByName(deduplicated)
