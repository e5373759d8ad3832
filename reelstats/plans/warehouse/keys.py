"""Dense surrogate keys for dimensions that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelstats.operators.ranking import add_row_numbers
from reelstats.schemas import BIGINT, STRING, struct
from reelstats.storage.table_set import TableSet

CHANNEL_TABLE = "channel"


def assign_video_keys(snapshot: DataFrame) -> DataFrame:
    """Assign surrogate keys 0 to n-1 to the distinct video ids, in code point order."""
    return add_row_numbers(
        snapshot.select("video_id").dropna().distinct(), ["video_id"], "video_key"
    )


def extend_channel_dimension(snapshots: DataFrame, destination: str) -> DataFrame:
    """Add new channel titles to the stored dimension with the next available keys, and return it.

    New titles are ordered by the run they first appear in, then by code point. If the snapshot has
    no `run_id` column, their `first_run_id` is null. Existing rows are preserved, so a key never
    changes and is never reused.
    """
    tables = TableSet(snapshots.sparkSession, destination)
    titles_df = (
        snapshots.to(struct(channel_title=STRING, run_id=BIGINT))
        .filter(col("channel_title").isNotNull())
        .groupBy("channel_title")
        .agg(F.min("run_id").alias("first_run_id"))
    )
    if tables.release() is None:
        dimension_df = _assign_title_keys(titles_df, start=0)
    else:
        existing_df = tables.read(CHANNEL_TABLE)
        new_titles_df = titles_df.join(existing_df, "channel_title", "left_anti")
        dimension_df = existing_df.unionByName(
            _assign_title_keys(new_titles_df, start=existing_df.count())
        )
    tables.replace({CHANNEL_TABLE: dimension_df})
    return tables.read(CHANNEL_TABLE)


def _assign_title_keys(titles_df: DataFrame, start: int) -> DataFrame:
    keyed_df = add_row_numbers(
        titles_df, ["first_run_id", "channel_title"], "channel_key", start=start
    )
    return keyed_df.select("channel_title", "channel_key", "first_run_id")
