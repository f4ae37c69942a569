"""Helpers for measuring how many rows Spark reads, shuffles and writes in a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    most_bytes_fetched: int = 0


@contextmanager
def collect_stage_metrics(spark: SparkSession) -> Iterator[StageMetrics]:
    """Collect total row counts and the maximum per-task shuffle read bytes for all stages run inside the block.

    The yielded metrics are populated when the block exits.
    """
    context = spark.sparkContext._jsc.sc()
    metrics = StageMetrics()
    first_job_id = context.dagScheduler().nextJobId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in range(first_job_id, context.dagScheduler().nextJobId())
        for stage_id in _get_known_stage_ids(spark, job_id)
    }
    for stage in map(context.statusStore().lastStageAttempt, stage_ids):
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.rows_written += stage.outputRecords()
        if stage.shuffleReadBytes() > metrics.most_bytes_fetched:
            tasks = context.statusStore().taskList(
                stage.stageId(), stage.attemptId(), stage.numTasks()
            )
            shuffle_reads = (
                tasks.apply(i).taskMetrics().get().shuffleReadMetrics()
                for i in range(tasks.size())
            )
            bytes_per_task = (
                read.localBytesRead() + read.remoteBytesRead() for read in shuffle_reads
            )
            metrics.most_bytes_fetched = max(
                [metrics.most_bytes_fetched, *bytes_per_task]
            )


def _get_known_stage_ids(spark: SparkSession, job_id: int) -> list[int]:
    """Return the IDs of the job's stages that are still in the status store.

    Long-running sessions evict skipped stages immediately. Those ran no tasks, but no other stage may be missing.
    """
    tracker = spark.sparkContext.statusTracker()
    if not (job := tracker.getJobInfo(job_id)):
        return []
    known_ids = [
        stage_id for stage_id in job.stageIds if tracker.getStageInfo(stage_id)
    ]
    assert (
        len(job.stageIds) - len(known_ids)
        <= spark.sparkContext._jsc.sc().statusStore().job(job_id).numSkippedStages()
    )
    return known_ids
