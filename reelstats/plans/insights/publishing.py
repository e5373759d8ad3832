"""Upload counts and performance by publish time. `videos` has one row per video."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    min_by,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from reelstats.functions.times import utc_date
from reelstats.plans.grains import SLOT_COLUMNS, with_publish_slot

PEAK_SLOTS = 10
MIN_VIDEOS_PER_SLOT = 3
TREND_MONTHS = 3


def views_by_slot(videos: DataFrame) -> DataFrame:
    """Compute video count and mean views for each UTC weekday and hour of publication."""
    return (
        with_publish_slot(videos)
        .groupBy(*SLOT_COLUMNS)
        .agg(F.count("*").alias("videos"), avg("view_count").alias("avg_views"))
    )


def find_peak_slots(videos: DataFrame, count: int = PEAK_SLOTS) -> DataFrame:
    """Return the top `count` slots by mean views; `lift` is the ratio to the overall mean."""
    slot_stats = views_by_slot(videos.filter(col("view_count").isNotNull()))
    # Unpartitioned windows are safe here: there are at most 168 rows, one per hour of the week.
    rank_window = Window.orderBy(desc("avg_views"), *SLOT_COLUMNS)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    overall_mean = F.sum(col("avg_views") * col("videos")).over(full_window) / F.sum(
        "videos"
    ).over(full_window)
    return slot_stats.select(
        row_number().over(rank_window).alias("rank_no"),
        "*",
        try_divide("avg_views", overall_mean).alias("lift"),
    ).filter(col("rank_no") <= count)


def favorite_days(videos: DataFrame) -> DataFrame:
    """Return each channel's most frequent `publish_day_name`, breaking ties lexicographically."""
    uploads = col("count")
    return (
        videos.filter(col("publish_day_name").isNotNull())
        .groupBy("channel_title", "publish_day_name")
        .count()
        .groupBy("channel_title")
        .agg(
            F.min(struct(-uploads, "publish_day_name"))["publish_day_name"].alias(
                "favorite_day"
            ),
            F.max(uploads).alias("uploads"),
            (F.max(uploads) / F.sum(uploads)).alias("upload_share"),
        )
    )


def find_best_release_slots(
    videos: DataFrame, min_videos: int = MIN_VIDEOS_PER_SLOT
) -> DataFrame:
    """Return each channel's top slot by mean engagement, requiring at least `min_videos` videos."""
    slot_stats = (
        with_publish_slot(videos.dropna(subset=["channel_title", "engagement"]))
        .groupBy("channel_title", *SLOT_COLUMNS)
        .agg(F.count("*").alias("videos"), F.sum("engagement").alias("engagement_sum"))
        .withColumn("slot_engagement", col("engagement_sum") / col("videos"))
    )
    # Round to six decimals so floating-point summation order does not affect tie-breaking.
    sort_key = struct(-F.round("slot_engagement", 6), *SLOT_COLUMNS)
    best_slot = min_by(
        struct(*SLOT_COLUMNS, "videos", "slot_engagement"),
        when(col("videos") >= min_videos, sort_key),
    )
    channel_engagement = F.sum("engagement_sum") / F.sum("videos")
    return (
        slot_stats.groupBy("channel_title")
        .agg(best_slot.alias("best"), channel_engagement.alias("channel_engagement"))
        .filter(col("best").isNotNull())
        .select("channel_title", "best.*", "channel_engagement")
    )


def compute_monthly_trend(videos: DataFrame) -> DataFrame:
    """Compute monthly uploads and mean views per channel, with a running total and moving mean."""
    month = col("publish_month")
    monthly_stats = (
        videos.filter(col("published_at").isNotNull())
        .withColumn("publish_month", trunc(utc_date(col("published_at")), "month"))
        .groupBy("channel_title", "publish_month")
        .agg(
            F.count("*").alias("uploads"),
            F.sum("view_count").alias("views"),
            F.count("view_count").alias("viewed"),
        )
    )
    cumulative_window = Window.partitionBy("channel_title").orderBy("month_no")
    rolling_window = cumulative_window.rangeBetween(1 - TREND_MONTHS, Window.currentRow)
    moving_mean = try_divide(
        F.sum("views").over(rolling_window), F.sum("viewed").over(rolling_window)
    )
    return monthly_stats.withColumn(
        "month_no", year(month) * 12 + F.month(month)
    ).select(
        "channel_title",
        "publish_month",
        "uploads",
        F.sum("uploads").over(cumulative_window).alias("uploads_to_date"),
        try_divide("views", "viewed").alias("avg_views"),
        moving_mean.alias("avg_views_3m"),
    )
