"""Maintain a current-state video table by upserting each new snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, ntile, struct, when

from reelstats.plans.grains import get_valid_rows
from reelstats.storage.merged_table import MergedTable

STATE_COLUMNS = ("channel_title", "title", "view_count", "like_count", "comment_count")
BACKLOG_BATCHES = 2


class VideoState:
    """A table with one row per video, holding its reading with the highest `run_id` merged so far.

    A newer reading overwrites the whole stored reading, even with nulls, and rows are never
    deleted. Merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergedTable(spark, path, _get_latest_readings)

    def seed(self, snapshot: DataFrame) -> None:
        """Load an initial snapshot with a null `run_id`. Any run's reading supersedes it."""
        self._upsert(snapshot.withColumn("run_id", lit(None).cast("long")), seeded=True)

    def merge(self, feed: DataFrame) -> None:
        """Upsert rows from any runs. Late rows from the stored run are merged into its reading."""
        self._upsert(feed, seeded=False)

    def merge_backlog(
        self, feed: DataFrame, num_batches: int = BACKLOG_BATCHES
    ) -> None:
        """Merge all runs in consecutive batches, so an interruption loses at most one batch."""
        run_id = col("run_id")
        batch_ranges = (
            feed.select(run_id)
            .distinct()
            .withColumn("batch", ntile(num_batches).over(Window.orderBy(run_id)))
            .groupBy("batch")
            .agg(F.min(run_id), F.max(run_id))
        )
        for _, first_run, last_run in sorted(batch_ranges.collect()):
            self.merge(feed.filter(run_id.between(first_run, last_run)))

    def read(self) -> DataFrame:
        """Read the table, adding an `outcome` of 'kept' (seed only), 'updated' or 'inserted'."""
        outcome = (
            when(col("run_id").isNull(), "kept")
            .when(col("seeded"), "updated")
            .otherwise("inserted")
        )
        return self._table.read().withColumn("outcome", outcome).drop("seeded")

    def _upsert(self, rows: DataFrame, seeded: bool) -> None:
        self._table.upsert(get_valid_rows(rows).withColumn("seeded", lit(seeded)))


def merge_into_state(snapshots: DataFrame, destination: str) -> DataFrame:
    """Merge snapshots into the current-state video table, and return it.

    A snapshot without a `run_id` column seeds the table.
    """
    state = VideoState(snapshots.sparkSession, destination)
    if "run_id" in snapshots.columns:
        state.merge_backlog(snapshots)
    else:
        state.seed(snapshots)
    return state.read()


def _get_latest_readings(rows: DataFrame) -> DataFrame:
    """Return each column's maximum within each video's latest run, using a single aggregation."""
    return rows.groupBy("video_id").agg(
        F.max("run_id").alias("run_id"),
        *[F.max(struct("run_id", name))[name].alias(name) for name in STATE_COLUMNS],
        bool_or("seeded").alias("seeded"),
    )
