"""A merge-on-read Parquet table whose upsert cost scales with batch size, not table size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstats.storage import files
from reelstats.storage.table_set import TableSet

_ROWS_TABLE = "rows"

# Compact the table once appended batches have grown it by this factor. This bounds both write
# amplification and the fraction of unmerged data that readers scan.
COMPACTION_GROWTH_FACTOR = 2


class MergedTable:
    """A table whose contents are the result of applying `merge_fn` to all upserted rows.

    `merge_fn` must preserve the schema and be insensitive to input order, batching and duplicates,
    e.g. "latest row per key". This makes late, replayed and partially written batches safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._tables = TableSet(spark, path)
        self._merge = merge_fn

    def upsert(self, df: DataFrame) -> None:
        """Merge a batch into the table, creating the table if it does not exist."""
        batch_df = self._merge(df)
        if self._tables.release() is None:
            self._tables.replace({_ROWS_TABLE: batch_df})
            return
        batch_df.write.mode("append").parquet(self._tables.location(_ROWS_TABLE))
        if self._growth() >= COMPACTION_GROWTH_FACTOR:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table in merged form so that reads are a plain scan."""
        self._tables.replace({_ROWS_TABLE: self.read()})

    def read(self) -> DataFrame:
        """Return the current contents, merging any batches appended since the last compaction."""
        stored_df = self._tables.read(_ROWS_TABLE)
        return stored_df if self._growth() == 1 else self._merge(stored_df)

    def _growth(self) -> float:
        stored_bytes = files.get_total_bytes(
            self._tables.spark, self._tables.location(_ROWS_TABLE)
        )
        return stored_bytes / self._tables.release().sizes[_ROWS_TABLE]
