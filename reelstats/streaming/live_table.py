"""Base class for live tables, handling the streaming source, checkpoint and trigger."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelstats.plans.history.schedule import REFRESH_SECONDS
from reelstats.sources.landing import stream_table
from reelstats.storage.scratch import scratch_scope


class LiveTable(ABC):
    """A result stored under `path` and updated incrementally from the landing table `source`."""

    source: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def prepare(self, rows: DataFrame) -> DataFrame:
        """Apply row-level transformations to the stream. Unused source columns are pruned."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Merge a prepared batch into the stored result. Must be idempotent to allow replays."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result."""

    def start(
        self, landing: str, *, once: bool = False, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Stream from a landing directory every five minutes, or `once` over the available files.

        The checkpoint is stored with the result, so a restart resumes where the last query stopped.
        """
        interval = f"{REFRESH_SECONDS} seconds"
        trigger = {"availableNow": True} if once else {"processingTime": interval}
        return (
            self.prepare(
                stream_table(self.spark, landing, self.source, files_per_batch)
            )
            .writeStream.foreachBatch(self._apply_batch)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all files that arrived since the last checkpoint and return the result."""
        self.start(
            landing, once=True, files_per_batch=files_per_batch
        ).awaitTermination()
        return self.read()

    def _apply_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df)
