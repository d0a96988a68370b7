"""SparkSession setup, scoped config overrides, and size and parallelism estimates."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONF = {
    "spark.app.name": "balcao",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Beyond 2,000 partitions Spark averages block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates several hundred classes. Disabling isolation lets streams reuse them too.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"

# About a million narrow rows in Parquet, which one task can sort in memory even after a join.
_TASK_BYTES = 24 << 20
# Rows need about half the memory before a join widens them.
_SCAN_BYTES = 2 * _TASK_BYTES


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and parallelism are left to the deployment."""
    return SparkSession.builder.config(
        map={**_DEFAULT_CONF, **(conf or {})}
    ).getOrCreate()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write started in this context as soon as it finishes.

    Otherwise they remain until the next garbage collection and accumulate across refreshes. An
    explicit session setting is not overridden.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Cap the partition size of scans planned in this context so tasks sort without spilling."""
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= _SCAN_BYTES
    ):
        yield
        return
    previous_value = spark.conf.get(_MAX_PARTITION_BYTES_CONF, None)
    spark.conf.set(_MAX_PARTITION_BYTES_CONF, _SCAN_BYTES)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_MAX_PARTITION_BYTES_CONF)
        else:
            spark.conf.set(_MAX_PARTITION_BYTES_CONF, previous_value)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count that uses the cores and bounds bytes per task for the largest input."""
    spark = df.sparkSession
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    max_size = max((size for size in sizes if size < unknown_size), default=0)
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max(parallelism, math.ceil(max_size / _TASK_BYTES))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )
