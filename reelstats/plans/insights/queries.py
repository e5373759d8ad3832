"""Entry points that run each report against a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans.grains import read_videos
from reelstats.plans.insights import (
    audience,
    channels,
    content,
    dashboard,
    publishing,
    tags,
)
from reelstats.plans.insights.cadence import compute_upload_cadence
from reelstats.plans.warehouse.jobs import load_snapshot
from reelstats.sources.landing import read_table, read_tables
from reelstats.storage.scratch import new_scratch_path


def dashboard_refresh_job(spark: SparkSession, landing: str) -> DataFrame:
    """Load the warehouse, refresh the five dashboard datasets from it and return the scorecard."""
    snapshot = read_table(spark, landing, "video_snapshot")
    warehouse = load_snapshot(snapshot, new_scratch_path(spark, "warehouse"))
    datasets = dashboard.refresh_dashboards(
        warehouse, new_scratch_path(spark, "dashboards")
    )
    return dashboard.build_scorecard(datasets.read_all())


def dashboard_filter_totals(spark: SparkSession, landing: str) -> DataFrame:
    """Compute totals for every combination of channel, definition, caption and weekday."""
    return dashboard.compute_filter_totals(read_videos(spark, landing))


def channel_avg_views(spark: SparkSession, landing: str) -> DataFrame:
    """Rank channels by average views per video."""
    return channels.average_views(read_videos(spark, landing))


def channel_top_videos(spark: SparkSession, landing: str) -> DataFrame:
    """Return each channel's five most viewed videos."""
    return channels.top_videos(read_videos(spark, landing))


def channel_least_engaging(spark: SparkSession, landing: str) -> DataFrame:
    """Return each channel's five videos with the fewest likes and comments per thousand views."""
    return channels.least_engaging(read_videos(spark, landing))


def channel_breakout_videos(spark: SparkSession, landing: str) -> DataFrame:
    """Return videos with at least ten times their channel's median views."""
    return channels.find_breakout_videos(read_videos(spark, landing))


def channel_view_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate view count quantiles per channel."""
    return channels.estimate_view_quantiles(read_videos(spark, landing))


def channel_reach(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each channel's mean views per subscriber and catalogue coverage in the snapshot."""
    return channels.reach(
        read_videos(spark, landing), read_table(spark, landing, "channel_pages")
    )


def video_view_ranking(spark: SparkSession, landing: str) -> DataFrame:
    """Rank all videos by views and add the cumulative share of total views."""
    return channels.rank_videos_by_views(read_videos(spark, landing))


def views_by_day_hour(spark: SparkSession, landing: str) -> DataFrame:
    """Compute average views by UTC weekday and hour of publication."""
    return publishing.views_by_slot(read_videos(spark, landing))


def peak_publish_slots(spark: SparkSession, landing: str) -> DataFrame:
    """Return the ten weekday and hour slots with the highest average views."""
    return publishing.find_peak_slots(read_videos(spark, landing))


def channel_favorite_day(spark: SparkSession, landing: str) -> DataFrame:
    """Return each channel's most frequent upload weekday."""
    return publishing.favorite_days(read_videos(spark, landing))


def channel_release_slot(spark: SparkSession, landing: str) -> DataFrame:
    """Return each channel's publish weekday and hour with the highest mean engagement."""
    return publishing.find_best_release_slots(read_videos(spark, landing))


def channel_upload_cadence(spark: SparkSession, landing: str) -> DataFrame:
    """Summarize the time between each channel's consecutive uploads."""
    return compute_upload_cadence(read_videos(spark, landing))


def channel_monthly_trend(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each channel's upload count and average views by month of publication."""
    return publishing.compute_monthly_trend(read_videos(spark, landing))


def content_type_engagement(spark: SparkSession, landing: str) -> DataFrame:
    """Compute engagement by video definition and caption availability."""
    return content.compute_engagement_by_type(read_videos(spark, landing))


def duration_band_engagement(spark: SparkSession, landing: str) -> DataFrame:
    """Compute views and engagement per duration bucket."""
    return content.compute_engagement_by_duration(read_videos(spark, landing))


def feature_correlations(spark: SparkSession, landing: str) -> DataFrame:
    """Compute correlations between views, likes, comments, duration, tag count and title length."""
    return content.compute_correlations(read_videos(spark, landing))


def tag_performance(spark: SparkSession, landing: str) -> DataFrame:
    """Compute views and engagement for each tag."""
    return tags.compute_tag_performance(read_table(spark, landing, "video_snapshot"))


def channel_best_tags(spark: SparkSession, landing: str) -> DataFrame:
    """Return each channel's top three tags by mean engagement."""
    return tags.find_best_tags(read_table(spark, landing, "video_snapshot"))


def tag_pair_performance(spark: SparkSession, landing: str) -> DataFrame:
    """Return tag pairs that co-occur in at least five videos, with their lift and mean views."""
    return tags.compute_tag_cooccurrence(read_table(spark, landing, "video_snapshot"))


def distinct_tags_estimate(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate distinct tag and channel counts by month, by year and overall."""
    return tags.estimate_distinct_counts_by_period(
        read_table(spark, landing, "video_snapshot")
    )


def channel_comment_words(spark: SparkSession, landing: str) -> DataFrame:
    """Return the twenty most frequent words in each channel's fetched comments."""
    pages = read_tables(spark, landing, "comment_pages", "video_pages")
    return audience.get_top_comment_words(*pages)
