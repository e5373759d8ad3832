"""Report fetch progress and API call failures for each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bool_or, col, count, count_if, lit, when

from reelstats.operators.joins import lookup_join, stage_lookup
from reelstats.plans.fetch.channels import get_uploads_playlists
from reelstats.plans.fetch.playlists import explode_video_ids
from reelstats.schemas import STRING, struct
from reelstats.sources.pages import (
    parse_body_items,
    parse_comment_texts,
    parse_video_items,
)


def summarise_run_progress(
    channel_pages: DataFrame,
    playlist_pages: DataFrame,
    video_pages: DataFrame,
    comment_pages: DataFrame,
) -> DataFrame:
    """Count listed videos, videos with details and videos with comments per run and channel."""
    video_keys = ["run_id", "video_id"]
    playlist_keys = ["run_id", "playlist_id"]
    detail_flags = parse_video_items(video_pages, []).select(
        *video_keys, lit(True).alias("detailed")
    )
    comment_flags = (
        parse_comment_texts(comment_pages)
        .filter(col("texts").isNotNull())
        .select(*video_keys, lit(True).alias("commented"))
    )
    fetch_status = (
        detail_flags.unionByName(comment_flags, allowMissingColumns=True)
        .groupBy(*video_keys)
        .agg(
            bool_or("detailed").alias("detailed"),
            bool_or("commented").alias("commented"),
        )
    )
    playlist_counts = (
        lookup_join(
            explode_video_ids(playlist_pages).distinct(),
            fetch_status,
            video_keys,
            "left",
        )
        .groupBy(*playlist_keys)
        .agg(
            count("*").alias("listed_videos"),
            count("detailed").alias("detailed_videos"),
            count("commented").alias("commented_videos"),
        )
    )
    runs_with_playlists = stage_lookup(
        playlist_pages.select("run_id").distinct(), "runs"
    ).join_side
    channels = get_uploads_playlists(
        channel_pages.join(runs_with_playlists, "run_id", "left_semi")
    )
    metric_columns = ["listed_videos", "detailed_videos", "commented_videos"]
    return (
        lookup_join(channels, playlist_counts, playlist_keys, "left")
        .select("run_id", "channel_title", "playlist_id", *metric_columns)
        .fillna(0, metric_columns)
    )


def summarise_call_failures(
    video_pages: DataFrame, comment_pages: DataFrame
) -> DataFrame:
    """Count calls, failed calls and empty responses per endpoint, run and HTTP status.

    A call counts as failed if its body cannot be parsed, regardless of status. A failed comment
    call is recovered if another call for the same video in the same run succeeded. Video pages do
    not record the requested ids, so their `recovered_calls` is null.
    """
    # Pre-aggregation limits each window partition to one row per status, regardless of retries.
    video_window = Window.partitionBy("run_id", "video_id")
    any_succeeded = bool_or(col("calls") > col("failed_calls")).over(video_window)
    metric_columns = ["calls", "failed_calls", "empty_calls", "recovered_calls"]
    comment_call_counts = (
        _count_calls(comment_pages, "run_id", "http_status", "video_id")
        .withColumn(
            "recovered_calls", when(any_succeeded, col("failed_calls")).otherwise(0)
        )
        .groupBy("run_id", "http_status")
        .agg(*[F.sum(name).alias(name) for name in metric_columns])
    )
    video_call_counts = _count_calls(video_pages, "run_id", "http_status")
    return comment_call_counts.select(
        lit("comments").alias("endpoint"), "*"
    ).unionByName(
        video_call_counts.withColumn("endpoint", lit("videos")),
        allowMissingColumns=True,
    )


def _count_calls(pages: DataFrame, *group_keys: str) -> DataFrame:
    item_count = array_size(parse_body_items(col("body"), struct(id=STRING)))
    calls = pages.select("page_id", *group_keys, item_count.alias("items")).distinct()
    return calls.groupBy(*group_keys).agg(
        count("*").alias("calls"),
        count_if(col("items").isNull()).alias("failed_calls"),
        count_if(col("items") == 0).alias("empty_calls"),
    )
