"""Measure a job's cost using Spark's stage metrics."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfrank.session import session_settings
from tests.support import collect_rows


class JobMetrics(NamedTuple):
    """A job's result, with its shuffle write and output record counts.

    `per_task` is the maximum, across stages, of the mean shuffle records read per task.
    """

    result: list[tuple]
    shuffled: int
    written: int
    per_task: float


def measure_job(
    spark: SparkSession, job: Callable[[], DataFrame], broadcast: str = "-1"
) -> JobMetrics:
    """Run `job` with an auto-broadcast threshold of `broadcast` bytes and collect its metrics."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    tracker, stages = sc._jsc.sc().statusTracker(), {}
    sc.addJobTag(tag)
    try:
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}
        ):
            result = collect_rows(job())
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    for job_id in tracker.getJobIdsForTag(tag):
        for stage in tracker.getJobInfo(job_id).get().stageIds():
            # Spark evicts skipped stages from the status store first, so they may be missing.
            if tracker.getStageInfo(stage).isDefined():
                stages[stage] = sc._jsc.sc().statusStore().lastStageAttempt(stage)
    shuffled = sum(stage.shuffleWriteRecords() for stage in stages.values())
    assert shuffled
    per_task = max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1)
        for stage in stages.values()
    )
    return JobMetrics(
        result,
        shuffled,
        sum(stage.outputRecords() for stage in stages.values()),
        per_task,
    )
