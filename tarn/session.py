"""Spark session creation and tuning."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect only performance and stability, never results.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions aggressively, even if that introduces an extra shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Small loads are dominated by file open overhead, so spread their partition directories over several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Each task writes to only a few partitions, so it can keep a writer open for each and skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Listing a few hundred directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Streams accept arbitrarily late data, so keep their state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These take effect only at Spark startup, so only `build_session` applies them.
STARTUP_SETTINGS = {
    # Above 2,000 shuffle partitions, tasks otherwise report only an average block size, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "3",
    # A run consists of many short jobs with similar plans. These settings reuse generated code across jobs
    # and avoid the overhead of PySpark capturing a call site for every column.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tarn", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session and apply the recommended settings."""
    startup_settings = {} if SparkSession.getActiveSession() else STARTUP_SETTINGS
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**startup_settings, **(settings or {})})
        .getOrCreate()
    )
    apply_recommended_settings(spark)
    return spark


def apply_recommended_settings(spark: SparkSession) -> None:
    """Apply the recommended settings without overriding any that are already set."""
    _set_missing_settings(spark, recommended_settings(spark))


def recommended_settings(spark: SparkSession) -> dict[str, str]:
    """Return the recommended settings for this session's cluster."""
    return {**RECOMMENDED_SETTINGS, **_get_task_sizing_settings(spark)}


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the given settings without overriding any that are already set."""
    applied_keys = _set_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 1,
) -> list[Result]:
    """Run a Spark job for each item, submitting them in order with at most `at_once` running concurrently."""
    if at_once <= 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(at_once) as pool:
        # Each thread needs its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _set_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def _get_task_sizing_settings(spark: SparkSession) -> dict[str, str]:
    """Return task count and size settings. Local mode has little data, so it needs small tasks to use all cores."""
    num_cores = spark.sparkContext.defaultParallelism
    if spark.sparkContext.master.startswith("local"):
        num_partitions = 2 * num_cores
        partition_size = "16m"
    else:
        num_partitions = max(200, 4 * num_cores)
        partition_size = "64m"
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": partition_size,
    }
