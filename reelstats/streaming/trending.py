"""A live ranking of each channel's top videos by views gained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from reelstats.operators.ranking import top_n_per_group
from reelstats.plans.grains import aggregate_readings
from reelstats.storage.merged_table import MergedTable
from reelstats.storage.table_set import TableSet
from reelstats.streaming.live_table import LiveTable

TRENDING_PER_CHANNEL = 3

_READING_COLUMNS = ("channel_title", "view_count")
_TRENDING_TABLE = "trending"


class LiveTrending(LiveTable):
    """The top videos per channel by views gained between their first and last readings."""

    source = "snapshot_feed"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._readings = MergedTable(
            spark, f"{path}/readings", _drop_intermediate_readings
        )
        self._list = TableSet(spark, path)

    def prepare(self, rows: DataFrame) -> DataFrame:
        return rows.select("run_id", "video_id", *_READING_COLUMNS)

    def apply(self, batch_df: DataFrame) -> None:
        self._readings.upsert(batch_df)
        self._list.replace(
            {_TRENDING_TABLE: find_trending_videos(self._readings.read())}
        )

    def read(self) -> DataFrame:
        return self._list.read(_TRENDING_TABLE)


def find_trending_videos(
    readings_df: DataFrame, top_n: int = TRENDING_PER_CHANNEL
) -> DataFrame:
    """Return the top videos per channel by views gained, using the last reading's channel."""
    reading = struct("run_id", *_READING_COLUMNS)
    gains_df = (
        readings_df.filter(col("view_count").isNotNull())
        .groupBy("video_id")
        .agg(F.min(reading).alias("first"), F.max(reading).alias("last"))
        .select(
            "last.channel_title",
            "video_id",
            col("first.run_id").alias("first_run_id"),
            col("last.run_id").alias("last_run_id"),
            (col("last.view_count") - col("first.view_count")).alias("views_gained"),
        )
        .filter(col("views_gained") > 0)
    )
    ranked_df = top_n_per_group(
        gains_df, ["channel_title"], [desc("views_gained"), "video_id"], top_n
    )
    return ranked_df.select("channel_title", "rank_no", *gains_df.columns[1:])


def _drop_intermediate_readings(rows: DataFrame) -> DataFrame:
    """Drop the readings between each video's first and last non-null view counts.

    Those readings can never affect the result. Readings outside that range are kept even with a
    null view count, since a late row may still supply it.
    """
    video_window = Window.partitionBy("video_id")
    run_id = col("run_id")
    run_with_views = when(col("view_count").isNotNull(), run_id)
    is_intermediate = (run_id > F.min(run_with_views).over(video_window)) & (
        run_id < F.max(run_with_views).over(video_window)
    )
    return (
        aggregate_readings(rows, _READING_COLUMNS)
        .withColumn("inner", coalesce(is_intermediate, lit(False)))
        .filter(~col("inner"))
        .drop("inner")
    )
