"""Shared streaming job infrastructure: paths, triggers, batch handling and query supervision."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import timedelta
from threading import Event
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.times import format_interval
from tickloom.sinks.summaries import COMPACTION_INTERVAL
from tickloom.storage import Location, cached

log = logging.getLogger(__name__)

Trigger = Mapping[str, str | bool]


def processing_time_trigger(interval: timedelta) -> Trigger:
    """Return a trigger that starts a micro-batch every `interval`."""
    return {"processingTime": format_interval(interval)}


DEFAULT_TRIGGER: Trigger = processing_time_trigger(timedelta(0))
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs with tables under `home` and a checkpoint called `name`.

    The checkpoint is stored in `<home>/checkpoints` unless `checkpoints` specifies another durable
    directory. Tables track the batch IDs that the checkpoint assigns, so keep or delete both
    together. Merge-on-read tables are compacted every `compact_every` batches.
    """

    spark: SparkSession
    home: str
    _: KW_ONLY
    checkpoints: str | None = None
    compact_every: int = COMPACTION_INTERVAL

    name: ClassVar[str]
    default_trigger: ClassVar[Trigger] = DEFAULT_TRIGGER

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that processes the input streams."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the job's main output."""

    def numbered_outputs(self) -> list[str]:
        """Return the output paths that rely on batch IDs to detect replayed batches."""
        return [self.folder(self.name)]

    def start(
        self, *streams: DataFrame, trigger: Trigger | None = None
    ) -> list[StreamingQuery]:
        """Start the job or resume from its checkpoint. Pass the result to `supervise_queries`."""
        checkpoint = f"{self.checkpoints or self.folder('checkpoints')}/{self.name}"
        _bind_outputs_to_checkpoint(self.spark, checkpoint, self.numbered_outputs())
        writer = self.writer(*streams).queryName(f"{self.name} at {self.home}")
        writer = writer.trigger(**(trigger or self.default_trigger))
        return [writer.start(checkpointLocation=checkpoint)]

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all currently available data, stop, and return the main output."""
        supervise_queries(self.start(*streams, trigger=AVAILABLE_NOW_TRIGGER))
        return self.read()

    def folder(self, name: str) -> str:
        return f"{self.home.rstrip('/')}/{name}"


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that caches each batch, logs its size, and calls `handler` if it has rows."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            record_count = batch.count()
            log.info("batch %d has %d records", batch_id, record_count)
            if record_count:
                handler(batch, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def supervise_queries(
    queries: Sequence[StreamingQuery], stop_event: Event | None = None
) -> None:
    """Block until all queries terminate or `stop_event` is set.

    If a query fails, stop the others and raise its error.
    """
    running = list(queries)
    try:
        while running and not (stop_event and stop_event.is_set()):
            query = running.pop(0)
            if not query.awaitTermination(1):
                running.append(query)
    finally:
        for query in queries:
            query.stop()
            if query.exception():
                log.error(
                    "%s: its last batch failed, and is written again at restart",
                    query.name,
                )


def _bind_outputs_to_checkpoint(
    spark: SparkSession, checkpoint: str, output_paths: Sequence[str]
) -> None:
    """Mark `output_paths` with the checkpoint's stream ID, raising if any belongs to another stream.

    A new checkpoint restarts batch IDs at 0, which existing tables would mistake for replays.
    """
    checkpoint_marker, *output_markers = (
        Location(spark, f"{path}/_stream_id") for path in (checkpoint, *output_paths)
    )
    stream_id = checkpoint_marker.read_text() or uuid.uuid4().hex
    for path, marker in zip(output_paths, output_markers):
        if marker.read_text() not in ("", stream_id):
            raise ValueError(
                f"{path} was written under another checkpoint than {checkpoint}"
            )
    for marker in (checkpoint_marker, *output_markers):
        if not marker.read_text():
            marker.write_text(stream_id)
