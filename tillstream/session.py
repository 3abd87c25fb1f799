"""Spark session setup and configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # A micro-batch is small but touches many date partitions; keep its writes parallel across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Split a skewed join partition at twice the median size instead of the default five times.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Let adaptive execution coalesce and split the partitions of cached DataFrames as well.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Parquet data expands severalfold when read. Account for that in size estimates for broadcast joins.
    "spark.sql.sources.fileCompressionFactor": "4",
}

# In local mode, a large file or skewed partition causes stragglers well below the cluster-sized default thresholds.
LOCAL_MODE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    # Listing a local directory on the driver is faster than launching a task for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2048",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_unset_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default settings that are not already set on the session."""
    settings = dict(DEFAULT_SETTINGS)
    if is_local_mode(spark):
        settings |= LOCAL_MODE_SETTINGS
        settings["spark.sql.shuffle.partitions"] = str(
            2 * spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply unset defaults permanently. They only affect performance; no job or query does this implicitly."""
    for key, value in get_unset_defaults(spark).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply settings for the duration of a `with` block, then restore the previous values."""
    previous = {
        key: current
        for key, value in settings.items()
        if (current := spark.conf.get(key, None)) != value
    }
    try:
        for key in previous:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to spark-submit is used."""
    builder = (
        SparkSession.builder.appName("tillstream")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Every batch of a job runs the same plans, so cache their generated code.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Recording the Python call site of every expression would slow the planning of each batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings or {})
    )
    return apply_default_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )
