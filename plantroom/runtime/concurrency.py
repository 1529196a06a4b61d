"""Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENCY = 16

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run actions concurrently, wait for all, and return their results or raise the first error.

    Each action inherits the caller's job group and tags, so cancelling the caller cancels it too.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(min(len(actions), MAX_CONCURRENCY)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> list[Result]:
    """Apply ``action`` to each item using `run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
