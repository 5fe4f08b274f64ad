"""Collect task metrics for Spark actions from the application's status store."""

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class ExecutionMetrics(NamedTuple):
    bytes_collected: int
    bytes_shuffled: int
    most_rows_written_by_a_task: int
    most_rows_shuffled_to_a_task: int
    rows_read: int
    rows_shuffled: int


def measure_execution(
    spark: SparkSession, action: Callable[[], object]
) -> ExecutionMetrics:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    task_lists = [status_store.taskList(stage_id, 0, 10_000) for stage_id in stage_ids]
    optional_metrics = [
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    ]
    task_metrics = [option.get() for option in optional_metrics if option.isDefined()]
    return ExecutionMetrics(
        sum(task.resultSize() for task in task_metrics),
        sum(task.shuffleWriteMetrics().bytesWritten() for task in task_metrics),
        max(task.outputMetrics().recordsWritten() for task in task_metrics),
        max(task.shuffleReadMetrics().recordsRead() for task in task_metrics),
        sum(task.inputMetrics().recordsRead() for task in task_metrics),
        sum(task.shuffleWriteMetrics().recordsWritten() for task in task_metrics),
    )
