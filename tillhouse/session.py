"""Spark session configuration, shared scratch storage, and caching and materialization helpers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache, wraps
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SCRATCH_SETTING = "spark.checkpoint.dir"

# Approximate on-disk input size that each task should process.
TARGET_BYTES_PER_TASK = 64 * 2**20

# Input size per core at which Spark's file splitting already uses every core.
SPLIT_BYTES = 8 * 2**20

# A cluster may still be scaling up, so never go below Spark's default shuffle partition count.
SHUFFLE_PARTITIONS_PER_CORE = 2
MIN_CLUSTER_SHUFFLE_PARTITIONS = 200
# Above this count, shuffle overhead outweighs the benefit of smaller tasks.
MAX_SHUFFLE_PARTITIONS = 200_000

# Spark's default size estimate for an input without statistics.
_UNKNOWN_BYTES = 2**63 - 1

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_CHOSEN_PARTITIONS_SETTING = "spark.tillhouse.chosenShuffleWidth"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = threading.Lock()

# Static settings that can only be applied at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The daily job generates several hundred classes; the default codegen cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults for any session passed to the library. Explicitly set values take precedence.
TUNING_DEFAULTS = {
    # Split skewed join partitions over twice the median size into typical-sized ones, even if that
    # adds a shuffle. The byte threshold is only a lower bound, and is low because rows are narrow.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce small partitions in cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # With isolation on, every stream start spawns new Python workers and recompiles its code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Limit Python worker memory regardless of the length of the pages or strings in a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # The default, INT96, has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and apply defaults for any unset tuning options."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    min_partitions = 0 if _is_local_mode(spark) else MIN_CLUSTER_SHUFFLE_PARTITIONS
    sizing_defaults = {
        "spark.sql.shuffle.partitions": max(
            min_partitions, SHUFFLE_PARTITIONS_PER_CORE * get_total_cores(spark)
        ),
        # Small partitions improve local parallelism, but would produce small files on a cluster.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": (
            TARGET_BYTES_PER_TASK if min_partitions else SPLIT_BYTES
        ),
        # Listing a few years of daily partitions on local disk is faster than launching a job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": (
            32 if min_partitions else 1024
        ),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(
            16, get_total_cores(spark)
        ),
    }
    for key, value in (TUNING_DEFAULTS | sizing_defaults).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, before AQE coalesces small partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def scale_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Scale shuffle partitions up to one per ``TARGET_BYTES_PER_TASK`` of input; return ``df``.

    AQE coalesces small partitions, but never splits those of a window or an aggregation. The
    change is session-wide and never overrides an initial partition count set by the user.
    """
    spark = df.sparkSession
    target_partitions = min(
        _input_bytes(df) // TARGET_BYTES_PER_TASK, MAX_SHUFFLE_PARTITIONS
    )
    if not target_partitions:
        return df
    with _SETTINGS_LOCK:
        owns_setting = spark.conf.get(
            _INITIAL_PARTITIONS_SETTING, None
        ) == spark.conf.get(_CHOSEN_PARTITIONS_SETTING, None)
        if owns_setting and target_partitions > get_shuffle_partitions(spark):
            spark.conf.set(_CHOSEN_PARTITIONS_SETTING, target_partitions)
            spark.conf.set(_INITIAL_PARTITIONS_SETTING, target_partitions)
    return df


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate a task count from data size: at least one per core, up to the shuffle partitions."""
    min_tasks = get_total_cores(rows.sparkSession)
    max_tasks = get_shuffle_partitions(rows.sparkSession)
    if max_tasks <= min_tasks:
        return min_tasks
    return min(
        max(_estimated_bytes(rows) // TARGET_BYTES_PER_TASK, min_tasks), max_tasks
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small scan so costly per-row work uses every core; large scans already do."""
    num_cores = get_total_cores(df.sparkSession)
    return (
        df
        if _estimated_bytes(df) >= num_cores * SPLIT_BYTES
        else df.repartition(num_cores)
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _input_bytes(rows: DataFrame) -> int:
    """Return the total size of the plan's leaf relations, ignoring those of unknown size."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        root = _init_local_scratch(spark)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _init_local_scratch(spark: SparkSession) -> str:
    if not _is_local_mode(spark):
        raise RuntimeError(
            f"set {SCRATCH_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared scratch directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return scale_shuffle_partitions(
        rows.sparkSession.read.schema(rows.schema).parquet(path)
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in the block, unless already configured.

    Otherwise the files remain until garbage collection, and disk usage grows with every pass.
    """
    with _SETTINGS_LOCK:
        owns_setting = spark.conf.get(_CLEANUP_SETTING, None) is None
        if owns_setting:
            spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if owns_setting:
            spark.conf.unset(_CLEANUP_SETTING)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` across actions and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a function that builds large Column expressions, per SparkContext.

    Each Column operator makes several JVM calls, so some expressions take a second to build.
    """
    cached_build = cache(lambda _, *args: build(*args))

    @wraps(build)
    def wrapper(*args: object) -> T:
        return cached_build(SparkSession.active().sparkContext, *args)

    return wrapper


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame (e.g. run metrics) without Python workers."""
    struct_type = StructType.fromDDL(schema)
    df = spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
    return df.coalesce(1)
