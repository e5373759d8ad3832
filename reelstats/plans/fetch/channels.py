"""Select the channels to fetch in each run and resolve their uploads playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct

from reelstats.operators.ranking import add_row_numbers
from reelstats.sources.pages import parse_channel_items


def get_uploads_playlists(channel_pages: DataFrame) -> DataFrame:
    """Return the uploads playlist of the first item for each run and channel title."""
    return _get_first_occurrences(channel_pages).select(
        "run_id", "channel_title", "playlist_id"
    )


def build_channel_work_list(channel_pages: DataFrame) -> DataFrame:
    """Return the `get_uploads_playlists` rows with the fetch order and playlist count per title.

    A count above 1 means that several channels share a title and only the first is fetched.
    """
    channels = _get_first_occurrences(channel_pages)
    work_list = add_row_numbers(
        channels, ["page_id", "item_no"], "visit_no", groups=["run_id"], start=1
    )
    return work_list.select(
        "run_id", "channel_title", "playlist_id", "visit_no", "playlists"
    )


def _get_first_occurrences(channel_pages: DataFrame) -> DataFrame:
    return (
        parse_channel_items(channel_pages)
        .filter(col("channel_title").isNotNull())
        .groupBy("run_id", "channel_title")
        .agg(
            F.min(struct("page_id", "item_no", "playlist_id")).alias("first"),
            count_distinct("playlist_id").alias("playlists"),
        )
        .select("run_id", "channel_title", "first.*", "playlists")
    )
