"""SparkSession creation and default configuration for placelink jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which a large tree model can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Iterations and micro-batches reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down building wide query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The default settings do not affect results."""
    builder = SparkSession.builder.appName("placelink").config(
        map=SESSION_DEFAULTS | dict(overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for stages whose compute cost is not reflected in their input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
