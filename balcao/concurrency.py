"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Job = Callable[[], Any]


@contextmanager
def job_pool(spark: SparkSession, size: int) -> Iterator[Callable[[Job], Future]]:
    """Yield a function that submits jobs to a pool of `size` threads; wait for all jobs on exit.

    Each job inherits the caller's job group, scheduler pool, tags and scratch step context.
    """
    with ThreadPoolExecutor(max(size, 1)) as pool:
        yield lambda job: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(job)
        )


def run_concurrently(spark: SparkSession, *jobs: Job) -> list[Any]:
    """Run jobs concurrently and return results in order. All finish before any error is raised."""
    with job_pool(spark, len(jobs)) as submit:
        futures = [submit(job) for job in jobs]
    return [future.result() for future in futures]
