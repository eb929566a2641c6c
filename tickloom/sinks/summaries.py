"""Incremental summaries whose per-batch cost depends on the batch size, not the table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sinks.tables import PartitionedTable, Partitioning, overwrite
from tickloom.sources.files import read_or_empty

COMPACTION_INTERVAL = 60

# Recent batches rotate through this many directories, so each one is compacted before it is reused.
_SLOTS = 64


@dataclass(frozen=True)
class SummaryTable:
    """A table that stores a partial aggregate per batch and merges the aggregates on read.

    `settle` aggregates rows of `schema` and must return the same result regardless of how they were
    pre-aggregated. Every `compact_every` batches, the recent aggregates are compacted into the
    affected partitions. If rows can merge across partitions, `neighbours` returns the additional
    stored partitions that the recent rows affect.
    """

    spark: SparkSession
    path: str
    schema: str
    partitioning: Partitioning
    settle: Callable[[DataFrame], DataFrame]
    compact_every: int = COMPACTION_INTERVAL
    neighbours: Callable[[PartitionedTable, DataFrame], list] | None = None

    def __post_init__(self):
        if not 1 <= self.compact_every <= _SLOTS:
            raise ValueError(f"a summary is compacted every 1 to {_SLOTS} batches")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's summary, overwriting the output of any previous attempt.

        `rows` must not be derived from this table, because its files may be replaced first.
        """
        if not self._compacted.has_batch(batch_id - self.compact_every):
            affected, merged = self._settled(self._recent(before=batch_id))
            self._compacted.rewrite(affected, merged, batch_id - 1)
        summary = self.settle(self._compacted.no_rows().unionByName(rows))
        batch_summary = summary.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        overwrite(batch_summary, f"{self.path}/recent/slot={batch_id % _SLOTS}")

    def read(self) -> DataFrame:
        """Read the full summary, re-aggregating only the partitions affected by recent batches."""
        compacted = self._compacted
        recent = self._recent()
        if not compacted.exists():
            return self.settle(recent)
        affected, merged = self._settled(recent)
        return compacted.read(~compacted.partition.isin(affected)).unionByName(merged)

    def unsettled(self, before: int) -> DataFrame:
        """Read the partial aggregates of batches earlier than `before`, without merging them."""
        return self._compacted.read().unionByName(self._recent(before))

    @property
    def _compacted(self) -> PartitionedTable:
        path = f"{self.path}/compacted"
        return PartitionedTable(self.spark, path, self.schema, self.partitioning)

    def _recent(self, before: int | None = None) -> DataFrame:
        rows = read_or_empty(
            self.spark, f"{self.path}/recent", f"{self.schema}, batch_id bigint"
        )
        rows = rows.filter(F.col("batch_id") > self._compacted.last_batch())
        rows = rows if before is None else rows.filter(F.col("batch_id") < before)
        return rows.drop("batch_id", "slot")

    def _settled(self, recent: DataFrame) -> tuple[list, DataFrame]:
        """Return the partitions affected by `recent` and their merged rows."""
        affected = self._compacted.partitions_of(recent)
        if affected and self.neighbours:
            affected = list({*affected, *self.neighbours(self._compacted, recent)})
        return affected, self.settle(
            self._compacted.read_partitions(affected).unionByName(recent)
        )
