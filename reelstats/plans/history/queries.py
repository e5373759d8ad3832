"""History jobs and reports that read a landing folder. All writes go to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans.history import channels, schedule, state, videos
from reelstats.sources.landing import read_table, read_tables
from reelstats.storage.scratch import new_scratch_path


def video_state_upsert(spark: SparkSession, landing: str) -> DataFrame:
    """Seed a current-state table from the first snapshot, upsert later runs and return it."""
    snapshot, feed = read_tables(spark, landing, "video_snapshot", "snapshot_feed")
    destination = new_scratch_path(spark, "video-state")
    state.merge_into_state(snapshot, destination)
    return state.merge_into_state(feed, destination)


def snapshot_changes(spark: SparkSession, landing: str) -> DataFrame:
    """Return the videos added, removed or changed by each refresh."""
    return videos.detect_changes_between_runs(
        read_table(spark, landing, "snapshot_feed")
    )


def video_view_growth(spark: SparkSession, landing: str) -> DataFrame:
    """Return each video's view and like deltas between runs, and its views per hour."""
    return videos.compute_view_growth(
        *read_tables(spark, landing, "snapshot_feed", "fetch_runs")
    )


def video_title_history(spark: SparkSession, landing: str) -> DataFrame:
    """Write and return the version history of each video's title and channel title."""
    feed = read_table(spark, landing, "snapshot_feed")
    return videos.store_title_history(feed, new_scratch_path(spark, "title-history"))


def channel_growth(spark: SparkSession, landing: str) -> DataFrame:
    """Return each channel's change in subscribers, views and video count across runs."""
    return channels.compute_channel_growth(read_table(spark, landing, "channel_pages"))


def channel_name_groups(spark: SparkSession, landing: str) -> DataFrame:
    """Group channel titles that share videos, for example after a rename."""
    snapshot, feed = read_tables(spark, landing, "video_snapshot", "snapshot_feed")
    return channels.group_channel_aliases(
        feed.unionByName(snapshot, allowMissingColumns=True)
    )


def refresh_schedule_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Report missed refresh intervals, empty runs and late-arriving snapshots."""
    return schedule.audit_schedule(
        *read_tables(spark, landing, "fetch_runs", "snapshot_feed")
    )


def snapshot_health_report(spark: SparkSession, landing: str) -> DataFrame:
    """Report size and completeness to spot snapshots that should not overwrite the warehouse."""
    return schedule.compute_snapshot_health(read_table(spark, landing, "snapshot_feed"))
