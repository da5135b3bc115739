"""Spark settings tuned for these jobs. They affect performance only, not results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has min/max statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles far more classes than the default cache size of 100, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # JVM case mapping is sufficient and saves each executor the seconds spent loading ICU tables.
    "spark.sql.icu.caseMappings.enabled": "false",
}

RUNTIME_DEFAULTS = {
    # The JVM does not JIT-compile larger methods, which makes stages over the wide ad log three times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Optimize skewed joins even if it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every build-side partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Listing a few months of date partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit.

    Runtime defaults do not override existing settings. Jobs never modify the session passed to them.
    """
    builder = SparkSession.builder.appName("doorstep").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
