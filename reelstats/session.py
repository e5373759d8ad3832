"""Spark session setup for command-line jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# No result depends on these settings, so the library also works with an externally built session.
# Adaptive query execution splits skewed join keys across multiple tasks.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every refresh generates the same classes, and they exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("reelstats")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
