"""Streaming refresh of the six warehouse tables, triggered every five minutes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelstats.plans.snapshots.cleaning import clean_rows
from reelstats.plans.warehouse.star import build_star
from reelstats.storage.table_set import TableSet
from reelstats.streaming.live_table import LiveTable

logger = logging.getLogger(__name__)

_CLEAN_ROWS_TABLE = "clean_rows"


class LiveWarehouse(LiveTable):
    """The six warehouse `tables`, kept in sync with the snapshot that has the highest run ID.

    A snapshot may span several batches, so its cleaned rows are staged alongside the tables: a
    newer run overwrites them, rows from the same run are appended, and older runs are ignored.
    Duplicates from a replayed batch are harmless because the tables are deduplicated.
    """

    source = "snapshot_feed"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.tables = TableSet(spark, path)
        self._snapshot = TableSet(spark, f"{path}/snapshot")

    def prepare(self, rows: DataFrame) -> DataFrame:
        return clean_rows(rows).drop("landed_at")

    def apply(self, batch_df: DataFrame) -> None:
        current_release = self._snapshot.release()
        current_run_id = current_release.run_id if current_release else None
        batch_run_id = batch_df.agg(F.max("run_id")).first()[0]
        if current_run_id is not None and (
            batch_run_id is None or batch_run_id < current_run_id
        ):
            logger.info("the batch has nothing for run %s or later", current_run_id)
            return

        latest_run_df = batch_df.filter(col("run_id") == batch_run_id)
        if current_release and batch_run_id == current_run_id:
            latest_run_df.write.mode("append").parquet(
                self._snapshot.location(_CLEAN_ROWS_TABLE)
            )
        else:
            self._snapshot.replace({_CLEAN_ROWS_TABLE: latest_run_df}, batch_run_id)
        self.tables.replace(
            build_star(self._snapshot.read(_CLEAN_ROWS_TABLE)), batch_run_id
        )

    def read(self) -> DataFrame:
        """Return the `count` table with the current `run_id` as its first column."""
        count_df = self.tables.read("count")
        return count_df.select(
            lit(self.tables.release().run_id).cast("long").alias("run_id"), "*"
        )
