"""Inspect the Spark jobs triggered by a function under test."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_JOB_GROUP_KEY = "spark.jobGroup.id"


def track_shuffles(
    spark: SparkSession, func: Callable, shuffle_flags: list[bool]
) -> Callable:
    """Wrap `func` so each call records in `shuffle_flags` whether any of its jobs read a shuffle."""
    sc = spark.sparkContext

    def wrapper(*args, **kwargs):
        group_id = uuid.uuid4().hex
        previous_group_id = sc.getLocalProperty(_JOB_GROUP_KEY)
        sc.setLocalProperty(_JOB_GROUP_KEY, group_id)
        try:
            result = func(*args, **kwargs)
        finally:
            sc.setLocalProperty(_JOB_GROUP_KEY, previous_group_id)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        shuffle_flags.append(any(len(job.stageIds) > 1 for job in jobs))
        return result

    return wrapper
