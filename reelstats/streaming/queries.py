"""Queries that run each live table once over a landing directory, writing to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.storage.scratch import new_scratch_path
from reelstats.streaming.channel_views import LiveChannelViews
from reelstats.streaming.trending import LiveTrending
from reelstats.streaming.video_details import LiveVideoDetails
from reelstats.streaming.warehouse import LiveWarehouse


def scheduled_refresh_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Refresh the six warehouse tables from the latest snapshot and return the `count` table."""
    return LiveWarehouse(spark, new_scratch_path(spark, "live-warehouse")).catch_up(
        landing
    )


def video_pages_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Ingest the raw video API responses and return the latest details for each video."""
    return LiveVideoDetails(spark, new_scratch_path(spark, "live-details")).catch_up(
        landing
    )


def channel_views_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Return the video count and views per channel and snapshot."""
    return LiveChannelViews(
        spark, new_scratch_path(spark, "live-channel-views")
    ).catch_up(landing)


def trending_videos_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Return the top three videos per channel by views gained."""
    return LiveTrending(spark, new_scratch_path(spark, "live-trending")).catch_up(
        landing
    )
