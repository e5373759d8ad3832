"""Cluster channels by publishing style for peer comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, log1p, stddev_pop

from reelstats.operators.kmeans import fit_centres, nearest_centre
from reelstats.storage.scratch import stage_with_metrics

NUM_SEGMENTS = 4
# A feature whose standard deviation is below this varies only by floating-point noise.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def segment_channels(videos: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each channel's duration, tag and caption features with its k-means `segment`."""
    features = {
        "avg_log_duration": log1p("duration_secs"),
        "avg_tags": col("tags_count"),
        "caption_share": col("caption").cast("int"),
    }
    channels, feature_stats = stage_with_metrics(
        videos.dropna(subset=["channel_title", "tags_count", "caption"])
        .filter(col("duration_secs") >= 0)
        .groupBy("channel_title")
        .agg(*[avg(feature).alias(name) for name, feature in features.items()]),
        "channel-traits",
        *[array(avg(name), stddev_pop(name)) for name in features],
    )
    scaled_features = {
        f"scaled_{name}": _standardize(name, mean, stddev)
        for name, (mean, stddev) in zip(features, feature_stats, strict=True)
    }
    points = channels.withColumns(scaled_features)
    centres = fit_centres(points, [*scaled_features], num_segments)
    return points.select(
        *channels.columns,
        nearest_centre([*scaled_features], centres)["cluster"].alias("segment"),
    )


def _standardize(name: str, mean: float | None, stddev: float | None) -> Column:
    if stddev is None or stddev < _ZERO_VARIANCE_TOLERANCE:
        return lit(0.0)
    return (col(name) - mean) / stddev
