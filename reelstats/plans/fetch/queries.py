"""Run the fetch jobs and reports on a landing directory, writing any output to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from reelstats.functions.parsing import parse_page_time, parse_snapshot_time
from reelstats.operators.joins import lookup_join
from reelstats.plans.fetch import (
    channels,
    comments,
    intake,
    jobs,
    monitoring,
    playlists,
    refetch,
    videos,
)
from reelstats.sources.landing import read_table, read_tables
from reelstats.sources.pages import (
    parse_channel_items,
    deduplicate_pages,
    parse_video_items,
)
from reelstats.sources.snapshot_csv import read_snapshot
from reelstats.storage.scratch import new_scratch_path


def fetch_snapshot_job(spark: SparkSession, landing: str) -> DataFrame:
    """Build the latest run's CSV snapshot from its pages and read it back."""
    snapshot, _ = _fetch_and_read_snapshot(spark, landing)
    return snapshot


def fetch_quota_snapshot_job(spark: SparkSession, landing: str) -> DataFrame:
    """Build the latest run's full snapshot and flag the videos within the request quota."""
    snapshot, run_id = _fetch_and_read_snapshot(spark, landing)
    tables = read_tables(spark, landing, "channel_pages", "playlist_pages")
    pages = jobs.filter_selected_playlist_pages(
        *[df.filter(col("run_id") == run_id) for df in tables]
    )
    selected_videos = playlists.select_videos_within_quota(pages, playlists.Quota())
    quota_flags = selected_videos.select(
        "video_id", lit(True).alias("in_quota")
    ).distinct()
    return lookup_join(snapshot, quota_flags, ["video_id"], "left").fillna(
        False, ["in_quota"]
    )


def _fetch_and_read_snapshot(
    spark: SparkSession, landing: str
) -> tuple[DataFrame, int | None]:
    snapshot_dir = new_scratch_path(spark, "snapshot")
    report = jobs.fetch_snapshot(spark, landing, snapshot_dir, allow_empty=True)
    published_at = parse_snapshot_time(col("published_at"))
    return (
        read_snapshot(spark, snapshot_dir).withColumn("published_at", published_at),
        report.run_id,
    )


def call_log_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Ingest the raw call log into page tables and report where each call was routed."""
    destination = new_scratch_path(spark, "landing")
    intake.land_calls(read_table(spark, landing, "call_log"), destination)
    return intake.read_landed_calls(spark, destination)


def detail_refetch_job(spark: SparkSession, landing: str) -> DataFrame:
    """Return each requested video's fetch outcome, with its retry batch if it is still pending."""
    call_log = read_table(spark, landing, "call_log")
    return refetch.plan_refetch(call_log, new_scratch_path(spark, "requests"))


def fetch_comments_job(spark: SparkSession, landing: str) -> DataFrame:
    """Return the first ten comments on each channel's first four videos, flagging failed calls."""
    page_dfs = read_tables(
        spark, landing, "channel_pages", "playlist_pages", "comment_pages"
    )
    return comments.sample_channel_comments(*page_dfs)


def fetch_run_report(spark: SparkSession, landing: str) -> DataFrame:
    """Count listed videos, videos with details and videos with comments per run and channel."""
    table_names = ("channel_pages", "playlist_pages", "video_pages", "comment_pages")
    return monitoring.summarise_run_progress(*read_tables(spark, landing, *table_names))


def api_call_failures(spark: SparkSession, landing: str) -> DataFrame:
    """Count failed video and comment calls per run and status, and those recovered by a retry."""
    return monitoring.summarise_call_failures(
        *read_tables(spark, landing, "video_pages", "comment_pages")
    )


def channel_stats(spark: SparkSession, landing: str) -> DataFrame:
    """Return each fetched channel's subscriber, view and video counts and uploads playlist."""
    return parse_channel_items(
        deduplicate_pages(read_table(spark, landing, "channel_pages"))
    )


def channel_uploads_playlist(spark: SparkSession, landing: str) -> DataFrame:
    """Return each run's channel titles, numbered by first occurrence, with that item's playlist."""
    return channels.build_channel_work_list(read_table(spark, landing, "channel_pages"))


def playlist_video_ids(spark: SparkSession, landing: str) -> DataFrame:
    """Return the distinct video ids per run and playlist."""
    return playlists.get_playlist_videos(read_table(spark, landing, "playlist_pages"))


def playlist_quota_ids(spark: SparkSession, landing: str) -> DataFrame:
    """Return five ids from each playlist's first page and all ids from up to four more pages."""
    return playlists.select_videos_within_quota(
        read_table(spark, landing, "playlist_pages"), playlists.Quota()
    )


def playlist_quota_coverage(spark: SparkSession, landing: str) -> DataFrame:
    """Count the videos in each playlist that the request quota selects and misses."""
    return playlists.compute_quota_coverage(
        read_table(spark, landing, "playlist_pages"), playlists.Quota()
    )


def playlist_page_walk(spark: SparkSession, landing: str) -> DataFrame:
    """Number playlist pages by following their page tokens and flag incomplete pagination."""
    return playlists.trace_pagination(read_table(spark, landing, "playlist_pages"))


def video_details(spark: SparkSession, landing: str) -> DataFrame:
    """Return every fetched video with the raw API values of its twelve retained fields."""
    pages = read_table(spark, landing, "video_pages")
    details, _ = jobs.store_video_details(
        pages, new_scratch_path(spark, "video-details")
    )
    return details


def video_features(spark: SparkSession, landing: str) -> DataFrame:
    """Return every fetched video with typed counts and derived features."""
    pages = deduplicate_pages(read_table(spark, landing, "video_pages"))
    fields = [
        "title",
        "tags",
        "published_at",
        *videos.COUNT_COLUMNS,
        "duration",
        "caption",
    ]
    return videos.with_features(parse_video_items(pages, fields)).select(
        "page_id",
        "item_no",
        "video_id",
        "view_count",
        "like_count",
        "comment_count",
        "caption",
        parse_page_time(col("published_at")).alias("published_at"),
        "publish_day_name",
        "duration_secs",
        "tags_count",
        "like_ratio",
        "comment_ratio",
        "title_length",
    )


def listed_video_lookup(spark: SparkSession, landing: str) -> DataFrame:
    """Join listed video ids to their details, keeping unmatched rows from both sides."""
    return videos.reconcile_listed_videos(
        *read_tables(spark, landing, "playlist_pages", "video_pages")
    )


def video_comment_lists(spark: SparkSession, landing: str) -> DataFrame:
    """Overwrite the table of each video's first ten comments and return it."""
    pages = read_table(spark, landing, "comment_pages")
    return jobs.store_comment_lists(pages, new_scratch_path(spark, "comments"))


def video_item_quarantine(spark: SparkSession, landing: str) -> DataFrame:
    """Quarantine invalid videos and return one row per validation error."""
    pages = read_table(spark, landing, "video_pages")
    validation_result = jobs.screen_videos(
        pages, new_scratch_path(spark, "screened-videos")
    )
    return validation_result.quarantined.withColumn("fault", explode("faults")).select(
        "page_id",
        "item_no",
        "fault.field_name",
        "video_id",
        "fault.problem",
        "fault.raw_value",
    )
