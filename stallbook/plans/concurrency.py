"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 9


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``job`` on each item in a thread pool, so straggler tasks do not leave executors idle.

    Results are returned in input order. An error is raised only after all jobs have finished. The
    threads inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_steps_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument callables with :func:`run_concurrently`."""
    return run_concurrently(spark, lambda step: step(), steps)
