"""SparkSession configuration tuned for the library's jobs. Any other session also works."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.app.name": "starshelf",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single report exceeds Spark's default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each expression's call site costs several JVM calls per operator.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TASK_BYTES_SETTING = "spark.starshelf.taskBytes"
TASK_BYTES = 128 * 2**20
# Approximate size of a row with a few ID and numeric columns in a task's hash table.
ROW_BYTES = 128


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving the master and sizing to `spark-submit` or `settings`."""
    return SparkSession.builder.config(
        map={**SESSION_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings without overriding any that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, size_bytes: float) -> int:
    """How many tasks hold `size` bytes of working data, at `spark.starshelf.taskBytes` each."""
    return max(
        1,
        math.ceil(
            size_bytes / int(spark.conf.get(TASK_BYTES_SETTING, str(TASK_BYTES)))
        ),
    )


def estimate_partition_count(spark: SparkSession, size_bytes: float) -> int:
    """Estimate the partition count using `estimate_task_count`, with at least one per core.

    Adaptive query execution (AQE) sizes tasks by their compressed input and only coalesces
    partitions, so a step that multiplies its rows needs an explicit partition count.
    """
    return max(
        spark.sparkContext.defaultParallelism, estimate_task_count(spark, size_bytes)
    )


def fixed_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager for shuffles that AQE cannot coalesce, as in stateful streaming.

    In local mode, use one shuffle partition per core instead of 200, unless the user set a value.
    """
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return default_settings(spark, local_settings if is_local(spark) else {})
