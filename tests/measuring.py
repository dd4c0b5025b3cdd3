"""Test helpers for measuring Spark shuffle volume."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def without_automatic_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.codegen.wholeStage", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def measure_shuffle_rows[T](
    spark: SparkSession, action: Callable[[], T]
) -> tuple[T, int]:
    """Run ``action`` and return its result and the number of shuffle records its jobs wrote."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    attempts = map(jvm_sc.statusStore().lastStageAttempt, stage_ids)
    return result, sum(attempt.shuffleWriteRecords() for attempt in attempts)
