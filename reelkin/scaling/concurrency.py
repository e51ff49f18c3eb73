"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

CONCURRENT_JOBS = 3


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run jobs in a small thread pool to use idle cores, and return their results in order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Each job gets its own copy of the caller's job group, scheduler pool and context.
        targets = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
