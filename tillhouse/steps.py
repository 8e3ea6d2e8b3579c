"""Submit Spark jobs concurrently so that small tables aren't blocked behind large ones."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

# Threads only submit jobs and wait. The pool is sized to cover every table in the daily job.
MAX_THREADS = 16


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a step to a thread pool and returns its future.

    A step may wait on the futures of earlier steps. On exit, the context waits for all steps to
    finish before raising the first failure in submission order.
    """
    futures = []
    with ThreadPoolExecutor(MAX_THREADS) as pool:

        def submit(step: Callable, *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(step), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, step: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run ``step`` concurrently on independent inputs and return the results in input order."""
    with side_by_side(spark) as submit:
        futures = [submit(step, item) for item in inputs]
    return [future.result() for future in futures]
