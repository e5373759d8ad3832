"""Select the comments to retain from each run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    forall,
    isnotnull,
    max_by,
    posexplode,
    struct,
    when,
)

from reelstats.operators.joins import lookup_join
from reelstats.plans.fetch.channels import get_uploads_playlists
from reelstats.sources.pages import parse_comment_texts, parse_playlist_listings

COMMENTED_VIDEOS_PER_CHANNEL = 4
COMMENTS_PER_VIDEO = 10


def sample_channel_comments(
    channel_pages: DataFrame,
    playlist_pages: DataFrame,
    comment_pages: DataFrame,
    max_videos: int = COMMENTED_VIDEOS_PER_CHANNEL,
    max_comments: int = COMMENTS_PER_VIDEO,
) -> DataFrame:
    """Return the first comments on each channel's first videos, for every run.

    A video whose call failed is kept with `fetched` set to false and does not affect other videos.
    """
    playlist_keys = ["run_id", "playlist_id"]
    first_pages = (
        parse_playlist_listings(playlist_pages)
        .filter(col("page_token").isNull())
        .groupBy(*playlist_keys)
        .agg(max_by(F.slice("video_ids", 1, max_videos), "page_id").alias("video_ids"))
    )
    requested_videos = (
        lookup_join(get_uploads_playlists(channel_pages), first_pages, playlist_keys)
        .select(
            "run_id",
            "channel_title",
            posexplode("video_ids").alias("position", "video_id"),
        )
        .filter(col("video_id").isNotNull())
    )
    fetched_comments = (
        parse_comment_texts(comment_pages)
        .filter(col("texts").isNotNull())
        .groupBy("run_id", "video_id")
        .agg(max_by(_extract_first_comments(max_comments), "page_id").alias("comments"))
    )
    return lookup_join(
        requested_videos, fetched_comments, ["run_id", "video_id"], "left"
    ).select(
        "run_id",
        "channel_title",
        (col("position") + 1).alias("item_no"),
        "video_id",
        col("comments").isNotNull().alias("fetched"),
        "comments",
    )


def get_latest_comments(
    comment_pages: DataFrame, max_comments: int = COMMENTS_PER_VIDEO
) -> DataFrame:
    """Return each video's first comments from its latest valid page.

    Failed calls are ignored so that they never overwrite previously fetched comments.
    """
    payload = struct("run_id", array_size("texts").alias("threads"), "comments")
    return (
        parse_comment_texts(comment_pages)
        .withColumn("comments", _extract_first_comments(max_comments))
        .filter(col("comments").isNotNull())
        .select(
            "video_id", payload.alias("kept"), struct("run_id", "page_id").alias("age")
        )
        .groupBy("video_id")
        .agg(max_by("kept", "age").alias("newest"))
        .select("video_id", "newest.*")
    )


def _extract_first_comments(max_comments: int) -> Column:
    """Return a page's first `max_comments` comment texts, or null if any of them is null."""
    first_texts = F.slice("texts", 1, max_comments)
    return when(forall(first_texts, isnotnull), first_texts)
