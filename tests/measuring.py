"""Helpers that track the Spark jobs run in a block and read their shuffle metrics from the status store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def spark_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of jobs started by any thread during the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    job_ids = []
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield job_ids
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids += range(first_job_id, jvm_context.dagScheduler().numTotalJobs())


def rows_shuffled(spark: SparkSession, job_ids: list[int]) -> int:
    return sum(stage.shuffleWriteRecords() for stage in _stages(spark, job_ids))


def bytes_shuffled(spark: SparkSession, job_ids: list[int]) -> int:
    return sum(stage.shuffleWriteBytes() for stage in _stages(spark, job_ids))


def _stages(spark: SparkSession, job_ids: list[int]) -> list:
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
