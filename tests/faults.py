"""Fault injection helpers that simulate the loss of shuffle output while a job runs."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest


@contextmanager
def _simulate_shuffle_loss(spark):
    """Report the only worker as lost whenever no active job has been affected yet. Yield the affected job IDs."""
    sc = spark.sparkContext
    affected_jobs = set()
    stop_event = Event()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.005):
            active_jobs = sc.statusTracker().getActiveJobsIds()
            if active_jobs and affected_jobs.isdisjoint(active_jobs):
                affected_jobs.update(active_jobs)
                scheduler.workerRemoved("worker", host, "lost on purpose")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
        future.result()


def _count_retried_stages(spark, job_ids: set[int]) -> int:
    tracker = spark.sparkContext.statusTracker()
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return sum(stage.currentAttemptId > 0 for stage in stages if stage)


def run_with_shuffle_loss(spark, compute: Callable) -> Iterator:
    """Run ``compute`` repeatedly, yielding each result, until shuffle loss forces a stage retry."""
    # A loss injected after the tasks have fetched their input tests nothing, so allow several attempts.
    for _ in range(10):
        with _simulate_shuffle_loss(spark) as affected_jobs:
            result = compute()
        yield result
        if _count_retried_stages(spark, affected_jobs):
            return
    pytest.fail("no loss forced a stage to run again")
