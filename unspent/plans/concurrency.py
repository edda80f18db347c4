"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[..., Result], *iterables: Iterable
) -> list[Result]:
    """Like `map`, but submit all calls to a thread pool so that concurrent jobs can use otherwise idle executors.

    The calls inherit the caller's job group. All of them finish before this function returns or raises.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), *args)
            for args in zip(*iterables)
        ]
    return [future.result() for future in futures]
