"""Collect Spark task metrics for a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Metrics for the tracked jobs. ``widest_stage`` is the highest task count of any stage."""

    widest_stage: int = 0


@contextmanager
def watched(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect metrics for the Spark jobs started inside the ``with`` block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    )
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    metrics.widest_stage = max(stage.numTasks for stage in stages if stage)
