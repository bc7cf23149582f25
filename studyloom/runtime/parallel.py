"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from studyloom.runtime.lineage import get_shared_folder


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run `steps` concurrently and return their results in order.

    Many steps measure or write a small table and would leave most of the cluster idle if run alone.
    Each step inherits the caller's job group, scheduler pool and `Scratch` scope.
    """
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def memoize_step(step: Callable[[], Any]) -> Callable[[], Any]:
    """Memoize `step` under a lock: the first caller runs it while concurrent callers wait."""
    lock, cached_step = Lock(), cache(step)

    def wrapper() -> Any:
        with lock:
            return cached_step()

    return wrapper
