"""Run independent Spark jobs concurrently, so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_CONCURRENCY = 4


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Result],
    concurrency: int = DEFAULT_CONCURRENCY
) -> list[Result]:
    """Submit ``actions`` to a thread pool in order and return their results in the same order.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(concurrency) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
