"""Spark session setup and performance tuning. Job results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied to sessions that the library creates.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has min/max statistics for timestamp filter pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reduce the overhead of building and compiling the same plans for every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# These only affect query planning, so they are safe to apply to a shared session.
RUNTIME_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE also resize the partitions of a cached micro-batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A few late rows can span dozens of date partitions, which one task would write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

# Applied to the cloned session in which Spark runs a stream's micro-batches.
MICRO_BATCH_SETTINGS = {
    # A micro-batch is cached only briefly, and decoded messages compress poorly.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session and configure it with `apply_runtime_settings`.

    ``settings`` override `STARTUP_SETTINGS`. The master and resource sizes come from
    ``spark-submit`` unless ``settings`` specify them.
    """
    merged = {**STARTUP_SETTINGS, **(settings or {})}
    return apply_runtime_settings(
        SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()
    )


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply `RUNTIME_SETTINGS` to a running session without overriding existing values."""
    settings = dict(RUNTIME_SETTINGS)
    if is_local(spark):
        # Listing a folder on local disk is faster than launching a Spark task for it.
        cores = spark.sparkContext.defaultParallelism
        settings["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
            cores
        )
    return apply_default_settings(spark, settings)


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Apply ``settings`` to a running session without overriding existing values."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
