"""Collect job metrics from Spark's status store."""

import uuid
from collections import Counter
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def collect_job_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run ``action`` and return the total ``rows_read`` and ``rows_shuffled`` across the jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage_id in stage_ids:
        try:
            stage = status_store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # Long-running sessions evict stages from the status store, starting with skipped stages, which processed no rows.
            if (
                error.java_exception.getClass().getSimpleName()
                != "NoSuchElementException"
            ):
                raise
        else:
            metrics.update(
                rows_read=stage.inputRecords(),
                rows_shuffled=stage.shuffleWriteRecords(),
            )
    return metrics
