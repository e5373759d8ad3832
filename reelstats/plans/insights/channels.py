"""Channel and video rankings and metrics. `videos` has one row per video, as in `plans.grains`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    desc,
    min_by,
    percentile_approx,
    struct,
    try_divide,
)

from reelstats.operators.joins import lookup_join, salted_join
from reelstats.operators.ranking import (
    compute_exact_medians,
    add_running_totals,
    top_n_per_group,
)
from reelstats.sources.pages import parse_channel_items
from reelstats.storage.scratch import stage

VIDEOS_PER_CHANNEL = 5
BREAKOUT_FACTOR = 10
QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

_RANKED_VIDEO_COLUMNS = ("channel_title", "rank_no", "video_id", "title", "view_count")


def average_views(videos: DataFrame) -> DataFrame:
    """Rank channels by mean views per video. Ties share a rank; a null mean gets a null rank."""
    channel_stats = stage(
        videos.groupBy("channel_title").agg(
            F.count("*").alias("videos"),
            F.count("view_count").alias("viewed_videos"),
            avg("view_count").alias("avg_views"),
        ),
        "channel-averages",
    )
    value_counts = (
        channel_stats.filter(col("avg_views").isNotNull()).groupBy("avg_views").count()
    )
    ranks = add_running_totals(value_counts, -col("avg_views"), ["count"]).select(
        "avg_views", (col("count_through") - col("count") + 1).alias("rank_no")
    )
    return lookup_join(channel_stats, ranks, ["avg_views"], "left")


def top_videos(videos: DataFrame, count: int = VIDEOS_PER_CHANNEL) -> DataFrame:
    """Return each channel's `count` most viewed videos."""
    valid_df = videos.filter(col("view_count").isNotNull())
    ranked = top_n_per_group(
        valid_df, ["channel_title"], [desc("view_count"), "video_id"], count
    )
    return ranked.select(*_RANKED_VIDEO_COLUMNS)


def least_engaging(videos: DataFrame, count: int = VIDEOS_PER_CHANNEL) -> DataFrame:
    """Return each channel's videos with the fewest likes and comments per thousand views."""
    valid_df = videos.filter(col("engagement").isNotNull())
    ranked = top_n_per_group(
        valid_df, ["channel_title"], ["engagement", "video_id"], count
    )
    return ranked.select(*_RANKED_VIDEO_COLUMNS, "engagement")


def rank_videos_by_views(videos: DataFrame) -> DataFrame:
    """Rank all videos by views and add the cumulative share of total views, including ties."""
    valid_df = stage(
        videos.filter(col("view_count").isNotNull()).select(
            "video_id", "channel_title", "view_count"
        ),
        "viewed-videos",
    )
    value_counts = valid_df.groupBy("view_count").agg(
        F.count("*").alias("ties"), F.sum("view_count").alias("views")
    )
    totals = add_running_totals(value_counts, -col("view_count"), ["ties", "views"])
    return salted_join(
        valid_df, totals, ["view_count"], weight="ties", spread_by="video_id"
    ).select(
        *valid_df.columns,
        (col("ties_through") - col("ties") + 1).alias("rank_no"),
        try_divide("views_through", "views_total").alias("cumulative_share"),
    )


def find_breakout_videos(
    videos: DataFrame, factor: float = BREAKOUT_FACTOR
) -> DataFrame:
    """Return videos with at least `factor` times their channel's exact median views."""
    valid_df = stage(
        videos.dropna(subset=["channel_title", "view_count"]).select(
            "video_id", "channel_title", "title", "view_count"
        ),
        "viewed-videos",
    )
    medians = stage(
        compute_exact_medians(valid_df, ["channel_title"], "view_count"), "medians"
    )
    return (
        salted_join(
            valid_df,
            medians,
            ["channel_title"],
            weight="observations",
            spread_by="video_id",
        )
        .filter((col("median") > 0) & (col("view_count") >= factor * col("median")))
        .select(
            *valid_df.columns,
            col("median").alias("median_views"),
            (col("view_count") / col("median")).alias("times_median"),
        )
    )


def estimate_view_quantiles(videos: DataFrame) -> DataFrame:
    """Estimate view count quantiles per channel using mergeable sketches of bounded size."""
    quantiles = percentile_approx(
        "view_count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        videos.filter(col("view_count").isNotNull())
        .groupBy("channel_title")
        .agg(
            F.count("*").alias("videos"),
            F.min("view_count").alias("min_views"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("view_count").alias("max_views"),
        )
    )


def reach(videos: DataFrame, channel_pages: DataFrame) -> DataFrame:
    """Compute each channel's mean views per subscriber and catalogue coverage in `videos`."""
    has_channel_title = col("channel_title").isNotNull()
    newest_first = struct(bitwise_not("run_id"), "page_id", "item_no")
    latest_channel_stats = (
        parse_channel_items(channel_pages)
        .filter(has_channel_title)
        .groupBy("channel_title")
        .agg(
            min_by(struct("subscribers", "total_videos"), newest_first).alias("newest")
        )
        .select("channel_title", "newest.*")
    )
    return (
        videos.filter(has_channel_title)
        .groupBy("channel_title")
        .agg(F.count("*").alias("videos"), avg("view_count").alias("avg_views"))
        .join(latest_channel_stats, "channel_title", "left")
        .withColumn("views_per_subscriber", try_divide("avg_views", "subscribers"))
        .withColumn("coverage", try_divide("videos", "total_videos"))
    )
