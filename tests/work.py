"""Measure Spark workload in row counts, which are independent of machine speed."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class TaskRowMetrics:
    """Input and shuffle-write row counts, summed across all tasks."""

    read_rows: int = 0
    shuffled_rows: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskRowMetrics]:
    """Yield `TaskRowMetrics` for the stages run inside the block, populated on exit."""
    scala_context = spark.sparkContext._jsc.sc()
    metrics = TaskRowMetrics()
    tracker = spark.sparkContext.statusTracker()
    group_id = uuid4().hex
    spark.sparkContext.setJobGroup(group_id, "measured")
    try:
        yield metrics
    finally:
        scala_context.clearJobGroup()
    scala_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    # Long sessions evict skipped stages from the status store. They did no work, so ignore them.
    for stage_id in filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        stage = scala_context.statusStore().lastStageAttempt(stage_id)
        metrics.read_rows += stage.inputRecords()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
