"""Shared scratch space, and file system operations that the DataFrame API does not provide."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CACHED_PLAN_PARTITIONING_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session that names none gets a temporary folder instead.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory. It is deleted when the application exits."""
    root = get_shared_dir(spark)
    return f"{root}/{Location(spark, root).make_temporary_child()}/{label}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared scratch space and read them back, so that they survive executor loss.

    Upstream shuffle files are cleaned up immediately instead of at a later garbage collection.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the block. Lineage is preserved, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached_for_writing(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` like `cached`, but let Spark coalesce small partitions to avoid small files."""
    conf = rows.sparkSession.conf
    previous_setting = conf.get(_CACHED_PLAN_PARTITIONING_CONF)
    conf.set(_CACHED_PLAN_PARTITIONING_CONF, "true")
    try:
        with cached(rows):
            yield rows
    finally:
        conf.set(_CACHED_PLAN_PARTITIONING_CONF, previous_setting)


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it is missing."""
        if not self.exists():
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two locations are equal or one contains the other."""
        self_uri = self._qualified()
        other_uri = other._qualified()
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def read_text(self) -> str:
        """Read a small text file, or return an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, path: str) -> None:
        if not self._fs.rename(self._path, self._hadoop_path(path)):
            raise OSError(f"could not move {self._path} to {path}")

    def make_temporary_child(self) -> str:
        """Create a randomly named subdirectory and return its name.

        Only that subdirectory is deleted when the application exits.
        """
        name = f"tickloom-{uuid.uuid4().hex}"
        child = self._hadoop_path(self._path, name)
        self._fs.mkdirs(child)
        self._fs.deleteOnExit(child)
        return name

    def _qualified(self) -> str:
        return self._fs.makeQualified(self._path).toString().rstrip("/") + "/"
