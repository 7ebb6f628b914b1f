"""Spark session creation, tuning and temporary configuration overrides."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Readings compress to about 10 bytes each but take over 100 when sorted into bins, so Spark's default 128 MB splits
# would need gigabytes per task. The outputs have one small file per run, and a task reads up to 128 of them.
_SCAN_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "128k",
}
# Shuffled points and bins expand by a similar factor during a window sort.
_SHUFFLE_DEFAULTS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SOURCE_BYTES_PER_TASK = 8 << 20
_BYTES_PER_WRITER = 8 << 20
_ROWS_PER_WRITER = 500_000
_MAX_WRITERS = 100_000
_UNKNOWN_SIZE = 2**63 - 1

# These settings do not affect results; they only reduce overhead and make printed timestamps easier to read.
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default cache size of 100, so each batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# JVM options for local mode. Batch jobs favour throughput over short GC pauses. Without its native library,
# Hadoop spawns a chmod process for every local file and directory, which is faster with vfork on Linux.
LOCAL_JAVA_OPTIONS = "-XX:+UseParallelGC"
if sys.platform == "linux":
    LOCAL_JAVA_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"


def start_session(
    name: str = "presstrace", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to ``spark-submit`` or ``settings``.

    If ``settings`` specifies a local master and no Java options, the JVM is started with :data:`LOCAL_JAVA_OPTIONS`.
    """
    spark_conf = {**_SESSION_DEFAULTS, **(settings or {})}
    if spark_conf.get("spark.master", "").partition("[")[0] == "local":
        spark_conf.setdefault("spark.driver.extraJavaOptions", LOCAL_JAVA_OPTIONS)
    return tune_scans(
        SparkSession.builder.appName(name).config(map=spark_conf).getOrCreate()
    )


def tune_scans(spark: SparkSession) -> SparkSession:
    """Size the session's input splits for sensor data without overriding explicit settings."""
    _set_defaults(spark, _SCAN_DEFAULTS)
    return spark


def tune_shuffles(source: DataFrame) -> DataFrame:
    """Scale the session's shuffle partitions with the file-based ``source`` so that data per task stays bounded.

    This only ever increases the initial partition count. Adaptive query execution coalesces small partitions.
    """
    spark = source.sparkSession
    size_bytes = _estimated_bytes(source)
    _set_defaults(spark, _SHUFFLE_DEFAULTS)
    num_partitions = min(size_bytes // _SOURCE_BYTES_PER_TASK, _MAX_WRITERS)
    if size_bytes < _UNKNOWN_SIZE and num_partitions > _get_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)
    return source


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings that are not available as reader or writer options, and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimate_write_partitions(df: DataFrame, count: int | None = None) -> int:
    """Estimate the partition count for a file-per-run write: one per core, and more as the row ``count`` grows.

    The cost of such a write depends on file count rather than bytes, so Spark's coalescing of small partitions would
    leave cores idle. Without a count, Spark's input size estimate is used. That can be far too high, so the result is
    then capped at the session's shuffle partition count.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if count is not None:
        return min(max(cores, count // _ROWS_PER_WRITER), _MAX_WRITERS)
    return min(
        max(cores, _estimated_bytes(df) // _BYTES_PER_WRITER),
        _get_shuffle_partitions(spark),
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def _set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
