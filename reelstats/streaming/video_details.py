"""The latest details for each video, parsed from raw API responses as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from reelstats.functions.parsing import parse_number
from reelstats.sources.pages import explode_video_pages
from reelstats.storage.merged_table import MergedTable
from reelstats.streaming.live_table import LiveTable

_COUNT_COLUMNS = ("view_count", "like_count", "comment_count")
_FIELDS = ("channel_title", "title", *_COUNT_COLUMNS)


class LiveVideoDetails(LiveTable):
    """The latest record per video, plus a deduplicated `quarantine` table of unparseable pages."""

    source = "video_pages"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.quarantine = MergedTable(
            spark, f"{path}/quarantine", lambda df: df.distinct()
        )
        self._videos = MergedTable(spark, f"{path}/videos", _get_latest_items)

    def prepare(self, rows: DataFrame) -> DataFrame:
        items_df = explode_video_pages(rows, _FIELDS)
        return items_df.withColumns(
            {name: parse_number(col(name)) for name in _COUNT_COLUMNS}
        )

    def apply(self, batch_df: DataFrame) -> None:
        unparseable_df = batch_df.filter(~col("readable"))
        # Both writes read the batch, so cache it to avoid parsing the JSON twice.
        batch_df.persist()
        try:
            self._videos.upsert(batch_df.filter(col("video_id").isNotNull()))
            self.quarantine.upsert(
                unparseable_df.select(
                    "page_id", "run_id", "landed_at", "http_status", "body"
                )
            )
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        return self._videos.read().drop("item_no")


def _get_latest_items(items: DataFrame) -> DataFrame:
    latest_item = F.max(struct("run_id", "page_id", "item_no", *_FIELDS))
    return (
        items.groupBy("video_id")
        .agg(latest_item.alias("last"))
        .select("video_id", "last.*")
    )
