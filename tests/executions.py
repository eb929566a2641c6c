"""Execution metrics for jobs that write intermediate results and so have no single query plan."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StageMetrics:
    """Whether a stage scans a file or cache, plus its shuffle write and output row counts."""

    scans: bool
    shuffled: int
    stored: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages in the block."""
    context, stages = spark.sparkContext._jsc.sc(), []
    first_job_id = context.dagScheduler().nextJobId()
    yield stages
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    next_job_id = context.dagScheduler().nextJobId()
    stage_ids = {
        stage_id
        for job_id in range(first_job_id, next_job_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for attempt in map(context.statusStore().lastStageAttempt, sorted(stage_ids)):
        stages.append(
            StageMetrics(
                attempt.inputRecords() > 0,
                attempt.shuffleWriteRecords(),
                attempt.outputRecords(),
            )
        )


def cached_bytes(spark: SparkSession) -> dict[int, int]:
    """Return the combined memory and disk size of each cached RDD, keyed by RDD id."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
    return {info.id(): info.memSize() + info.diskSize() for info in rdd_infos}
