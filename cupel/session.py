"""Spark session settings that the jobs rely on."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    # Use UTC for day and month boundaries and for timestamps without an offset.
    "spark.sql.session.timeZone": "UTC",
    # JSON with duplicate keys is well formed; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # IDs compress so well that the 1 MB default would coalesce a small stage into only one or two tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Let AQE coalesce cached results too, so a small one is not written as hundreds of files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session. Jobs call this automatically."""
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    # Split a skewed partition as soon as it exceeds the advisory partition size.
    target_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", target_size
    )
    # By default, partition discovery launches one task per directory, regardless of the core count.
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        spark.sparkContext.defaultParallelism,
    )
    return spark


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Start a configured session. Leave ``master`` unset when running under ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Recording the Python call site of every expression makes plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Streams and backfills rerun the same plans, whose generated classes overflow the default 100-entry cache.
        "spark.sql.codegen.cache.maxEntries": "4000",
    }
    builder = SparkSession.builder.appName("cupel").config(
        map=defaults | (options or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results. Errors are raised after all finish."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
