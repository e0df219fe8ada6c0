"""Submit independent Spark actions concurrently so that small jobs share the cluster."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions concurrently and return their results in order.

    Exceptions are raised only after every action has finished, so no write is still in progress.
    """

    def run_in_session(action: Callable[[], T]) -> T:
        # A new thread has no active session. It would use the default configuration, so its query
        # plans would not match the cached ones.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return action()

    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_in_session),
                action,
            )
            for action in actions
        ]
    return [future.result() for future in futures]


def run_after_cache_warmup(
    spark: SparkSession, warmup: Callable[[], T], *actions: Callable[[], T]
) -> list[T]:
    """Run one action to populate a shared cache, then the rest with :func:`run_concurrently`.

    On a cold cache, concurrent actions would each try to populate it, reading and computing the
    same partitions on several executors.
    """
    return run_concurrently(spark, warmup) + run_concurrently(spark, *actions)
