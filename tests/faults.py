"""Simulate executor loss by telling the scheduler, while jobs run, that the host with all shuffle output is lost."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

# For each attempt, the number of jobs started between consecutive executor losses.
JOBS_PER_EXECUTOR_LOSS = (2, 1, 1, 1, 1)


def check_with_executor_loss(spark: SparkSession, check: Callable[[], None]) -> None:
    """Repeat the check under injected executor loss until a stage is retried. Skip the test if none is."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    for jobs_per_loss in JOBS_PER_EXECUTOR_LOSS:
        first_job_id = scheduler.numTotalJobs()
        with _inject_executor_loss(spark, jobs_per_loss):
            check()
        if _has_retried_stage(spark, range(first_job_id, scheduler.numTotalJobs())):
            return
    pytest.skip("the results were right, but no loss struck a running stage")


@contextmanager
def _inject_executor_loss(spark: SparkSession, jobs_per_loss: int) -> Iterator[None]:
    context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    scheduler = context.dagScheduler()
    host = context.env().blockManager().blockManagerId().host()

    def inject_failures() -> None:
        jobs_at_last_loss = scheduler.numTotalJobs()
        while not stop_event.wait(0.001):
            if (
                jobs_started := scheduler.numTotalJobs()
            ) >= jobs_at_last_loss + jobs_per_loss:
                scheduler.workerRemoved("worker", host, "lost on purpose")
                jobs_at_last_loss = jobs_started

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


def _has_retried_stage(spark: SparkSession, job_ids: range) -> bool:
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job in filter(None, map(tracker.getJobInfo, job_ids))
        for stage_id in job.stageIds
    }
    return any(
        stage.currentAttemptId
        for stage in filter(None, map(tracker.getStageInfo, stage_ids))
    )
