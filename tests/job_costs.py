"""Helpers for collecting Spark job metrics in tests."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    stages: int
    shuffled_rows: int
    shuffled_bytes: int
    working_bytes: int


def collect_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    """Run the action and return its metrics, summed over all executed stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    all_stages = map(
        store.lastStageAttempt, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [stage for stage in all_stages if stage.numCompleteTasks()]
    return JobMetrics(
        len(stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
        sum(stage.peakExecutionMemory() for stage in stages),
    )
