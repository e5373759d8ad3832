"""Channel upload cadence. `videos` has one row per video."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lag,
    lit,
    median,
    timestamp_seconds,
    try_divide,
    unix_seconds,
)

from reelstats.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from reelstats.operators.groups import split_skewed_groups
from reelstats.operators.joins import lookup_join
from reelstats.operators.ranking import compute_exact_medians
from reelstats.storage.scratch import stage

# A skewed channel's uploads are sorted within time buckets of this length. Rows are pre-aggregated
# by second, so this also bounds the number of rows in each window partition.
_SPAN_SECONDS = 7 * SECONDS_PER_DAY


def compute_upload_cadence(videos: DataFrame) -> DataFrame:
    """Return each channel's first and last upload and mean, exact median and max gap in hours."""
    upload_times = videos.select(
        "channel_title", unix_seconds("published_at").alias("at")
    )
    uploads = stage(upload_times.dropna(subset=["at"]), "uploads")
    non_skewed, skewed = split_skewed_groups(uploads, ["channel_title"])

    gap = col("at") - lag("at").over(Window.partitionBy("channel_title").orderBy("at"))
    non_skewed_gaps = non_skewed.withColumns({"gap": gap, "uploads": lit(1)})
    channel_stats = _aggregate_gaps(non_skewed_gaps, median("gap").alias("median"))
    if skewed is not None:
        skewed_gaps = stage(_compute_upload_gaps(skewed), "upload-gaps")
        medians = compute_exact_medians(
            skewed_gaps, ["channel_title"], "gap", "uploads"
        )
        skewed_stats = lookup_join(
            _aggregate_gaps(skewed_gaps), medians, ["channel_title"], "left"
        )
        channel_stats = channel_stats.unionByName(skewed_stats.drop("observations"))

    mean_gap = try_divide(col("last") - col("first"), col("uploads") - 1)
    return channel_stats.select(
        "channel_title",
        "uploads",
        timestamp_seconds("first").alias("first_upload"),
        timestamp_seconds("last").alias("last_upload"),
        (mean_gap / SECONDS_PER_HOUR).alias("avg_gap_hours"),
        (col("median") / SECONDS_PER_HOUR).alias("median_gap_hours"),
        (col("longest") / SECONDS_PER_HOUR).alias("max_gap_hours"),
    )


def _aggregate_gaps(gaps: DataFrame, *extra_aggs: Column) -> DataFrame:
    return gaps.groupBy("channel_title").agg(
        F.sum("uploads").alias("uploads"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.max("gap").alias("longest"),
        *extra_aggs,
    )


def _compute_upload_gaps(uploads: DataFrame) -> DataFrame:
    """Count uploads by channel, epoch second (`at`) and seconds since the previous upload (`gap`).

    The gap is null for a channel's first upload. Gaps are computed within time buckets and then
    across bucket boundaries, so no single task sorts all of a channel's uploads.
    """
    ts = col("at")
    counts_per_second = (
        uploads.groupBy("channel_title", ts)
        .count()
        .withColumn("span", floor(ts / _SPAN_SECONDS))
    )
    previous_ts = lag(ts).over(Window.partitionBy("channel_title", "span").orderBy(ts))
    # For uploads sharing a timestamp, one gets the gap to the previous timestamp; the rest get 0.
    weighted_gaps = expr("stack(2, since, 1L, 0L, count - 1)")
    gaps_within_buckets = (
        counts_per_second.withColumn("since", ts - previous_ts)
        .select("channel_title", ts, weighted_gaps.alias("gap", "uploads"))
        .filter(col("gap").isNotNull() & (col("uploads") > 0))
    )
    previous_end = lag("end").over(Window.partitionBy("channel_title").orderBy("span"))
    gaps_between_buckets = (
        counts_per_second.groupBy("channel_title", "span")
        .agg(F.min(ts).alias("at"), F.max(ts).alias("end"))
        .select(
            "channel_title",
            ts,
            (ts - previous_end).alias("gap"),
            lit(1).alias("uploads"),
        )
    )
    return gaps_within_buckets.unionByName(gaps_between_buckets)
