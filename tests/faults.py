"""Fault injection that simulates executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

POLL_SECONDS = 0.005


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once during each job, and yield the IDs of the affected jobs.

    Tasks that still need that output hit a fetch failure, which makes Spark recompute the upstream stages.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    affected_jobs = set()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(POLL_SECONDS):
            active_jobs = set(status_tracker.getActiveJobsIds())
            if active_jobs and not active_jobs & affected_jobs:
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_jobs.update(active_jobs)

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield affected_jobs
    finally:
        stop_event.set()
        thread.join()
