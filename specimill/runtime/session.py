"""SparkSession creation and default configuration for this library's jobs."""

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Optimize skewed joins even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so they would run many times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Skip the pre-write sort when a task writes to only a few output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Batches of wide rows would otherwise use tens of MB on each side of a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Listing thousands of archive files would otherwise launch one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single job generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def with_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default SQL settings without overriding any the caller has already set."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_or_create_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get the active session or create one on the master from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("specimill").config(
        map=STARTUP_DEFAULTS | (settings or {})
    )
    return with_defaults(SparkSession.getActiveSession() or builder.getOrCreate())
