"""Speed layer job that writes messages to the time-series store as points."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tickloom.schemas import ARRIVAL_FIELDS, MEASUREMENT, QUOTE_FIELDS
from tickloom.sinks.point_sender import PointSender
from tickloom.sinks.point_store import PointStore
from tickloom.streaming.job import StreamJob, for_each_batch
from tickloom.transforms.points import to_points_with_arrival
from tickloom.transforms.quotes import with_parsed_quote

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SpeedLayer(StreamJob):
    """Upserts each batch into the point store and, if `sender` is set, into a database as well.

    A failed write stops the job, and the batch is retried on restart. With `skip_failed_writes`,
    the failure is logged instead. Points missing from the database are then sent with the next
    batch, while points missing from the store must be restored with `backfill_points`.

    The cost of a batch depends only on its own size, not on store size or quote lateness.
    The store is compacted every `compact_every` batches. If `retention` is set, date partitions
    that have fully expired by wall-clock time are dropped on the same schedule.
    """

    measurement: str = MEASUREMENT
    sender: PointSender | None = None
    skip_failed_writes: bool = False
    retention: timedelta | None = None

    name = "speed-layer"

    @property
    def store(self) -> PointStore:
        return PointStore(self.spark, self.folder("points"), self.sender)

    def numbered_outputs(self) -> list[str]:
        """Return no paths: upserts are idempotent, so a lost checkpoint can be replaced."""
        return []

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        quotes = with_parsed_quote(messages).select(*QUOTE_FIELDS, *ARRIVAL_FIELDS)
        return for_each_batch(quotes, self._handle)

    def read(self) -> DataFrame:
        return self.store.read()

    def _handle(self, quotes: DataFrame, batch_id: int) -> None:
        try:
            self.store.upsert(to_points_with_arrival(quotes, self.measurement))
        except Exception:
            if not self.skip_failed_writes:
                raise
            log.exception("batch %d could not be written and is skipped", batch_id)
        if batch_id % self.compact_every == 0:
            self._tidy_up()

    def _tidy_up(self) -> None:
        if self.retention:
            self.store.expire(
                datetime.combine(datetime.now(UTC) - self.retention, time.min)
            )
        self.store.compact()
