"""Fault injection that simulates losing the worker that holds all shuffle files."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.005


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Report a lost worker once per job, as a cluster manager would, to force stage retries.

    One failure per job stays below the attempt limit at which Spark aborts a stage.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = jvm_context.env().blockManager().blockManagerId().host()
    affected_job_ids = set()
    stop_event = Event()

    def inject_worker_loss() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "an outage made up by a test"
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_job_ids
