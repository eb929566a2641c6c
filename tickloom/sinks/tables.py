"""Tables backed by plain Parquet directories, with overwrite, idempotent append and merge.

Any Parquet reader can read them. Each table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.files import read_or_empty
from tickloom.storage import Location, cached


def overwrite(
    rows: DataFrame, path: str, file_format: str = "parquet", **options
) -> None:
    """Overwrite a derived table.

    Rejects a directory that contains non-table files or is a streaming sink, such as the archive.
    All partitions are replaced, regardless of the session's partition overwrite mode.
    """
    for name in Location(rows.sparkSession, path).children():
        if name == "_spark_metadata":
            raise ValueError(f"will not overwrite {path}: a stream appends to it")
        if not (name.startswith(("part-", "_", ".")) or "=" in name):
            raise ValueError(
                f"will not overwrite {path}: it holds {name!r} and is not a table"
            )
    rows.write.save(
        path, file_format, "overwrite", partitionOverwriteMode="static", **options
    )


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    overwrite(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one directory per micro-batch, so that replays are idempotent."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, overwriting the output of any previous attempt."""
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        overwrite(rows, self._folder(batch_id), **write_options)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been fully written."""
        return Location(self.spark, f"{self._folder(batch_id)}/_SUCCESS").exists()

    def read(self, with_batch_id: bool = False) -> DataFrame:
        rows = read_or_empty(self.spark, self.path, f"{self.schema}, batch_id bigint")
        columns = rows.columns[:-1]
        return (
            rows.select("batch_id", *columns)
            if with_batch_id
            else rows.select(*columns)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


@dataclass(frozen=True)
class Partitioning:
    """A partition column and its SQL expression, which yields a non-null date or small integer."""

    name: str
    data_type: str
    expression: str

    @classmethod
    def by_date(cls, ts_col: str) -> "Partitioning":
        return cls("on_date", "date", f"cast({ts_col} AS date)")

    @classmethod
    def by_quarter_day(cls, ts_col: str) -> "Partitioning":
        return cls(
            "quarter_no",
            "int",
            f"int(4 * unix_date(date({ts_col})) + hour({ts_col}) div 6)",
        )

    @classmethod
    def by_hash(cls, expression: str, num_buckets: int = 8) -> "Partitioning":
        return cls("bucket", "int", f"pmod(hash({expression}), {num_buckets})")


@dataclass(frozen=True)
class PartitionedTable:
    """A table that is updated by rewriting only the affected partitions.

    Spark swaps overwritten partitions one at a time, so a crash during the commit could lose data.
    Each rewrite is therefore fully staged under `_rewrite` first. If publishing it is interrupted,
    the next writer publishes it again.

    Each file is sorted by the `sorted_by` columns, so that filters on them can skip Parquet pages.
    """

    spark: SparkSession
    path: str
    schema: str
    partitioning: Partitioning
    sorted_by: Sequence[str] = ()

    @classmethod
    def like(
        cls, rows: DataFrame, path: str, partitioning: Partitioning
    ) -> "PartitionedTable":
        """Return a table at `path` with the schema of `rows`."""
        return cls(
            rows.sparkSession, path, rows.schema.toNullable().toDDL(), partitioning
        )

    @property
    def partition(self) -> Column:
        """The partition column, for building filters to pass to `read`."""
        return F.col(self.partitioning.name)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the table, optionally filtered by a predicate on `partition`."""
        rows = read_or_empty(self.spark, self.path, self._stored_schema)
        return (rows if predicate is None else rows.filter(predicate)).drop(
            self.partitioning.name
        )

    def read_partitions(self, partitions: list) -> DataFrame:
        """Read `partitions` without listing the files of any other partition."""
        paths = [
            f"{self.path}/{folder}"
            for folder in sorted(self._stored_folders(partitions))
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self.no_rows()
        )

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct partition values of `rows`."""
        values = rows.selectExpr(self.partitioning.expression).distinct()
        return [value for (value,) in values.collect()]

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table schema. The optimiser prunes it from plans."""
        return self.spark.read.schema(self.schema).parquet().limit(0)

    def append(self, rows: DataFrame) -> None:
        """Append `rows`. Retrying after a failure may write duplicates."""
        self.recover()
        self._arranged(rows).write.parquet(self.path, "append", self.partitioning.name)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`. Safe to retry after a failure."""
        self.recover()
        self._overwrite_partitions(self._arranged(rows))

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the partitions affected by `changes` with `merge_fn(stored, changes)`.

        If `merge_fn` is not idempotent, pass the streaming `batch_id` so that replayed batches are
        skipped.
        """
        if self.has_batch(batch_id):
            return
        if batch_id is None and not self.exists():
            self.replace_partitions(merge_fn(self.no_rows(), changes))
            return
        with cached(changes):
            if affected := self.partitions_of(changes):
                self.rewrite(
                    affected,
                    merge_fn(self.read_partitions(affected), changes),
                    batch_id,
                )

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert `rows`, replacing stored rows that have the same key."""
        self.merge(
            rows,
            lambda stored, new: stored.join(new, list(key), "anti").unionByName(new),
        )

    def rewrite(
        self, partitions: list, rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace the contents of `partitions` with `rows`, which may leave some partitions empty.

        `rows` may be derived from this table if it was read after `recover` or `has_batch`.
        """
        existing_dirs = self._stored_folders(partitions)
        if not existing_dirs and batch_id is None:
            self.replace_partitions(rows)
            return
        staging_path = self._rewrite_path("rows")
        overwrite(
            self._arranged(rows), staging_path, partitionBy=self.partitioning.name
        )
        staged_dirs = Location(self.spark, staging_path).children()
        last_batch_id = self.last_batch()
        intent = {
            "id": uuid.uuid4().hex,
            "after_batch": last_batch_id,
            "batch_id": last_batch_id if batch_id is None else batch_id,
            "emptied": sorted(existing_dirs - set(staged_dirs)),
        }
        self._note("intent").write_text(json.dumps(intent))
        self.recover()

    def has_batch(self, batch_id: int | None) -> bool:
        """Recover any interrupted rewrite, then return whether the micro-batch has been applied."""
        self.recover()
        return batch_id is not None and batch_id <= self.last_batch()

    def last_batch(self) -> int:
        """Return the ID of the last micro-batch whose rewrite was published, or -1 if none was."""
        if not (intent := self._intent()):
            return -1
        return intent["batch_id" if self._is_published(intent) else "after_batch"]

    def recover(self) -> None:
        """Publish the staged rewrite if it has not been published yet."""
        intent = self._intent()
        if not intent or self._is_published(intent):
            return
        staging_path = self._rewrite_path("rows")
        self._overwrite_partitions(
            self.spark.read.schema(self._stored_schema).parquet(staging_path)
        )
        for folder in intent["emptied"]:
            overwrite(self.no_rows(), f"{self.path}/{folder}")
        self._note("published").write_text(intent["id"])

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, {self.partitioning.name} {self.partitioning.data_type}"

    def _stored_folders(self, partitions: list) -> set[str]:
        partition_dirs = {f"{self.partitioning.name}={value}" for value in partitions}
        return partition_dirs.intersection(Location(self.spark, self.path).children())

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Add the partition column, rebalance for large files and evenly sized tasks, and sort.

        The union validates the columns and moves micro-batch rows into this table's session, where
        adaptive query execution is available to split skewed partitions.
        """
        partition_col = self.partitioning.name
        return (
            self.no_rows()
            .unionByName(rows)
            .withColumn(partition_col, F.expr(self.partitioning.expression))
            .hint("rebalance", partition_col)
            .sortWithinPartitions(partition_col, *self.sorted_by)
        )

    def _overwrite_partitions(self, rows: DataFrame) -> None:
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", self.partitioning.name)

    def _intent(self) -> dict:
        return json.loads(self._note("intent").read_text() or "{}")

    def _is_published(self, intent: dict) -> bool:
        return self._note("published").read_text() == intent["id"]

    def _note(self, name: str) -> Location:
        return Location(self.spark, self._rewrite_path(name))

    def _rewrite_path(self, name: str) -> str:
        return f"{self.path}/_rewrite/{name}"
