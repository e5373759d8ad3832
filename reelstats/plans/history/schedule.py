"""Audit the timeliness and completeness of the five-minute snapshot refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lag,
    unix_seconds,
    when,
)

from reelstats.functions.measures import zero_if_null
from reelstats.functions.times import seconds_between
from reelstats.operators.joins import stage_lookup
from reelstats.plans.grains import aggregate_readings

REFRESH_SECONDS = 300


def audit_schedule(
    fetch_runs: DataFrame, feed: DataFrame, interval_seconds: int = REFRESH_SECONDS
) -> DataFrame:
    """Report each run's row and video counts, ingestion lag and the intervals missed before it.

    `overtaken_rows` counts rows that arrived out of order, after a row from a later run. The
    unpartitioned windows hold one row per run, so they scale with run count, not data volume.
    """
    later_runs_window = Window.orderBy(desc("run_id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    arrival_cutoffs = (
        feed.groupBy("run_id")
        .agg(F.min("landed_at").alias("first_landed_at"))
        .select(
            "run_id",
            F.min("first_landed_at").over(later_runs_window).alias("overtaken_at"),
        )
    )
    run_stats = (
        feed.join(stage_lookup(arrival_cutoffs, "run-deadlines").join_side, "run_id")
        .groupBy("run_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("video_id").alias("videos"),
            F.max("landed_at").alias("last_landed_at"),
            count_if(col("landed_at") > col("overtaken_at")).alias("overtaken_rows"),
        )
    )
    interval_index = floor(unix_seconds("triggered_at") / interval_seconds)
    missed_intervals = (
        interval_index - lag(interval_index).over(Window.orderBy("run_id")) - 1
    )
    return fetch_runs.join(run_stats, "run_id", "left").select(
        "run_id",
        when(missed_intervals < 0, 0).otherwise(missed_intervals).alias("missed_ticks"),
        zero_if_null("row_count").alias("row_count"),
        zero_if_null("videos").alias("videos"),
        seconds_between(col("triggered_at"), col("last_landed_at")).alias("lag_secs"),
        zero_if_null("overtaken_rows").alias("overtaken_rows"),
    )


def compute_snapshot_health(feed: DataFrame) -> DataFrame:
    """Compute each snapshot's size, completeness and video count relative to the previous run.

    Every snapshot fully overwrites the warehouse, so truncation or a missing field affects the
    dashboards immediately. `viewless_share` is the fraction of videos with a null view count, and
    `lost_share` is the fraction that would get no `info` row.
    """
    has_info_fields = col("definition").isNotNull() & col("caption").isNotNull()
    flagged_feed = feed.withColumn("in_info", has_info_fields)
    video_count = col("videos")
    return (
        aggregate_readings(flagged_feed, ["channel_title", "view_count", "in_info"])
        .groupBy("run_id")
        .agg(
            count("*").alias("videos"),
            count_distinct("channel_title").alias("channels"),
            avg(col("view_count").isNull().cast("int")).alias("viewless_share"),
            avg((~col("in_info")).cast("int")).alias("lost_share"),
        )
        .withColumn(
            "size_ratio", video_count / lag(video_count).over(Window.orderBy("run_id"))
        )
    )
