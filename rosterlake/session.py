"""Spark session setup for the CLI, and helpers for running independent jobs concurrently."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
# Sorting this many staffing rows takes about 200 MB of task memory.
MAX_ROWS_PER_TASK = 500_000
MIN_ROWS_PER_TASK = 20_000

# The config is session-wide, so concurrent overrides would restore each other's values.
_SPLIT_LOCK = threading.RLock()
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# None of these settings affects results; the library also runs on a session without them.
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Very wide inputs generate methods above this limit, which the JVM would not JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming creates a few checkpoints per micro-batch, which would otherwise accumulate.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These two settings allow compiled code to be reused across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# In local mode, files are cheap to open and list, and few cores are available.
LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("rosterlake").config(map=DEFAULTS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_DEFAULTS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed to sort the rows in memory, using all cores when worthwhile."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK))


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def bounded_reads(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily split scans of ``row_count`` rows into partitions that each fit in memory.

    Spark splits scans by compressed size, and 128 MB of staffing data is about eight million rows.
    A task buffers all of them when sorting, or when shuffling to more than 200 partitions. Shuffles
    start with at least as many partitions as the scan, since AQE coalesces small partitions but
    never splits those of an aggregation.
    """
    task_count = math.ceil(row_count / MAX_ROWS_PER_TASK)
    if task_count <= spark.sparkContext.defaultParallelism:
        yield
        return
    with _SPLIT_LOCK:
        current_partitions = int(
            spark.conf.get(_INITIAL_PARTITIONS, None) or get_shuffle_partitions(spark)
        )
        settings = {
            "spark.sql.files.minPartitionNum": str(task_count),
            _INITIAL_PARTITIONS: str(max(task_count, current_partitions)),
        }
        with overriding(spark, settings):
            yield


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a Spark action to each item concurrently and return the results in input order.

    All actions finish before the first failure is raised, so no writes are in flight when the
    caller handles it. Actions inherit the caller's job group and can be cancelled with it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run Spark actions concurrently, with the same guarantees as :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
