"""Helpers for jobs that run more than one Spark action."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle task slots.

    Returns their results in order. If an action fails, its error is raised once all have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[int]:
    """Cache ``rows`` for the duration of the ``with`` block and yield the row count.

    Cached partitions are recomputed if their executor is lost.
    """
    try:
        yield rows.persist().count()
    finally:
        rows.unpersist()
