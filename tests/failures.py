"""Fault injection helpers that simulate cluster failures."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillhouse.steps import side_by_side


@contextmanager
def losing_executors(
    spark: SparkSession, times: int = 10, seconds: float = 1.5
) -> Iterator[None]:
    """Simulate repeated executor loss by removing shuffle outputs and cached RDD blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    done = threading.Event()

    def simulate_executor_loss() -> None:
        for _ in range(times):
            done.wait(seconds)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().removeRdd(rdd_id)

    with side_by_side(spark) as submit:
        submit(simulate_executor_loss)
        try:
            yield
        finally:
            done.set()
