"""Run independent Spark actions concurrently to make use of idle executor cores."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_ACTIONS = 8

Argument = TypeVar("Argument")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Argument], Result],
    arguments: Iterable[Argument],
) -> list[Result]:
    """Run ``action`` on each argument and return results in order. Threads inherit the job group and scheduler pool."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]
