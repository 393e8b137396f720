"""Capture task, shuffle and result-size metrics for a block of code from Spark's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError


class StageMetrics(NamedTuple):
    n_tasks: int
    result_bytes: int
    rows_shuffled: int
    rows_received: int


@contextmanager
def recording_stages(spark) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for each stage executed inside the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids_by_job = {
        job_id: set(status_tracker.getJobInfo(job_id).stageIds)
        for job_id in status_tracker.getJobIdsForGroup(job_group_id)
    }
    evicted_stage_ids = set()
    for stage_id in set().union(*stage_ids_by_job.values()):
        try:
            attempt = status_store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "NoSuchElementException"
            ):
                raise
            evicted_stage_ids.add(stage_id)
            continue
        if n_tasks := attempt.numCompleteTasks():
            stage_metrics.append(
                StageMetrics(
                    n_tasks,
                    attempt.resultSize(),
                    attempt.shuffleWriteRecords(),
                    attempt.shuffleReadRecords(),
                )
            )
    # In long sessions the status store evicts skipped stages first, regardless of age.
    # Those are safe to ignore because they transferred no data.
    for job_id, stage_ids in stage_ids_by_job.items():
        assert (
            len(stage_ids & evicted_stage_ids)
            <= status_store.job(job_id).numSkippedStages()
        ), "A stage that ran has no record."
