"""Tag performance metrics, computed from the stringified tag lists in a snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from reelstats.functions.times import utc_date
from reelstats.operators.pairs import find_frequent_pairs
from reelstats.operators.ranking import top_n_per_group
from reelstats.plans.grains import TaggedVideos
from reelstats.storage.scratch import stage

TAGS_PER_CHANNEL = 3
MIN_VIDEOS_PER_TAG = 3
MIN_VIDEOS_PER_PAIR = 5
# HyperLogLog (HLL) sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14


def compute_tag_performance(snapshot: DataFrame) -> DataFrame:
    """Compute video count, distinct channel count, mean views and mean engagement per tag."""
    return (
        TaggedVideos(snapshot, ["channel_title", "view_count", "engagement"])
        .tags()
        .groupBy("tag")
        .agg(
            F.count("*").alias("videos"),
            count_distinct("channel_title").alias("channels"),
            avg("view_count").alias("avg_views"),
            avg("engagement").alias("avg_engagement"),
        )
    )


def find_best_tags(
    snapshot: DataFrame,
    count: int = TAGS_PER_CHANNEL,
    min_videos: int = MIN_VIDEOS_PER_TAG,
) -> DataFrame:
    """Return each channel's top tags by mean engagement, requiring at least `min_videos` videos.

    `lift` is the ratio of that mean to the mean over all the channel's videos, tagged or not.
    """
    required_cols = ["channel_title", "engagement"]
    tagged = TaggedVideos(snapshot, required_cols)
    eligible_tags = (
        tagged.tags()
        .dropna(subset=required_cols)
        .groupBy("channel_title", "tag")
        .agg(F.count("*").alias("videos"), avg("engagement").alias("tag_engagement"))
        .filter(col("videos") >= min_videos)
    )
    # Tags on the same videos should tie. Cast to float so summation order does not break the tie.
    sort_keys = [col("tag_engagement").cast("float").desc(), "tag"]
    baselines = tagged.videos.groupBy("channel_title").agg(
        avg("engagement").alias("usual")
    )
    return (
        top_n_per_group(eligible_tags, ["channel_title"], sort_keys, count)
        .join(baselines, "channel_title")
        .withColumn("lift", try_divide("tag_engagement", "usual"))
        .select("channel_title", "rank_no", "tag", "videos", "tag_engagement", "lift")
    )


def compute_tag_cooccurrence(
    snapshot: DataFrame, min_videos: int = MIN_VIDEOS_PER_PAIR
) -> DataFrame:
    """Return tag pairs that co-occur in at least `min_videos` videos, with their mean views.

    `lift` is the ratio of observed co-occurrences to those expected if the tags were independent.
    """
    basket_items = stage(
        TaggedVideos(snapshot, ["view_count"]).tags().toDF("basket", "value", "item"),
        "video-tags",
    )
    return find_frequent_pairs(basket_items, min_videos).select(
        col("item_a").alias("tag_a"),
        col("item_b").alias("tag_b"),
        col("support").alias("videos"),
        "lift",
        col("avg_value").alias("avg_views"),
    )


def estimate_distinct_counts_by_period(snapshot: DataFrame) -> DataFrame:
    """Count videos and estimate distinct tags and channels by month, by year and overall.

    HLL sketches are built once per month, then merged for the yearly and overall estimates.
    """

    def build_sketch(value: Column) -> Column:
        # Hash first, because `hll_sketch_agg` ignores empty strings.
        return hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), SKETCH_LOG_REGISTERS
        )

    is_video_row = col("tag").isNull()
    monthly_sketches = (
        TaggedVideos(snapshot, ["published_at", "channel_title"])
        .tags(with_null_tag=True)
        .filter(col("published_at").isNotNull())
        .groupBy(trunc(utc_date(col("published_at")), "month").alias("month"))
        .agg(
            count_if(is_video_row).alias("videos"),
            build_sketch(col("tag")).alias("tag"),
            build_sketch(when(is_video_row, col("channel_title"))).alias(
                "channel_title"
            ),
        )
    )
    month_start = col("month").cast("string")
    periods = array(
        substring(month_start, 1, 7), substring(month_start, 1, 4), lit("all")
    )
    return (
        monthly_sketches.withColumn("period_label", explode(periods))
        .groupBy("period_label")
        .agg(
            F.sum("videos").alias("videos"),
            hll_sketch_estimate(hll_union_agg("tag")).alias("distinct_tags"),
            hll_sketch_estimate(hll_union_agg("channel_title")).alias(
                "distinct_channels"
            ),
        )
    )
