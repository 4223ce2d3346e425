"""Run independent Spark jobs concurrently so that large jobs don't block small ones."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 8


def map_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``job`` over items, preserving order. Threads inherit the caller's job group and pool."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
