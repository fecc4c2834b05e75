"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits calls to a thread pool, and wait for all of them on exit.

    Each call inherits the caller's job group and scratch folder.
    """
    with ThreadPoolExecutor() as pool:

        def submit(func: Callable, *args) -> Future:
            thread_target = inheritable_thread_target(spark)(func)
            return pool.submit(copy_context().run, thread_target, *args)

        yield submit
