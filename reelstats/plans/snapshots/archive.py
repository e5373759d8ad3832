"""Archive snapshots to preserve history across overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from reelstats.schemas import SNAPSHOT_FEED_SCHEMA
from reelstats.storage.run_table import RunTable


def archive_snapshots(snapshots: DataFrame, archive: str) -> None:
    """Write full snapshots to the archive, matching columns by name.

    Each run overwrites only its own partition, so the write is idempotent. Legacy snapshots that
    predate run IDs are stored under a null `run_id`.
    """
    RunTable(snapshots.sparkSession, archive, SNAPSHOT_FEED_SCHEMA).replace_runs(
        snapshots
    )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read all archived rows using the snapshot feed schema."""
    return RunTable(spark, archive, SNAPSHOT_FEED_SCHEMA).read()


def build_archive_inventory(archived: DataFrame) -> DataFrame:
    """Return the row count, distinct video count and latest landing time per run and channel."""
    return archived.groupBy("run_id", "channel_title").agg(
        count("*").alias("row_count"),
        count_distinct("video_id").alias("videos"),
        F.max("landed_at").alias("last_landed_at"),
    )
