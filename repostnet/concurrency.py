"""Run independent Spark actions concurrently to improve cluster utilisation."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Action = Callable[[], Any]
ActionSubmitter = Callable[[Action], Future]


@contextmanager
def side_work(spark: SparkSession) -> Iterator[ActionSubmitter]:
    """Yield a function that submits actions to a thread pool, and wait for all of them on exit.

    Each action inherits the caller's job group and scratch scope. Its exceptions are re-raised.
    """
    futures = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Action) -> Future:
            thread_target = inheritable_thread_target(spark)(action)
            futures.append(pool.submit(copy_context().run, thread_target))
            return futures[-1]

        yield submit
        for future in futures:
            future.result()


def run_concurrently(spark: SparkSession, *actions: Action) -> list[Any]:
    """Run the actions concurrently and return their results in submission order."""
    with side_work(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
