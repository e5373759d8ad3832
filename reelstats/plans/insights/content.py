"""Views and engagement by video attributes. `videos` has one row per video."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from reelstats.functions.measures import zero_if_null
from reelstats.operators.ranking import compute_exact_medians
from reelstats.storage.scratch import stage

# Inclusive upper bound of each duration bucket, in seconds. Anything longer is 'very_long'.
DURATION_BUCKETS = {"clip": 60, "short": 240, "medium": 1_200, "long": 3_600}

CORRELATION_MEASURES = (
    "comment_count",
    "duration_secs",
    "like_count",
    "tags_count",
    "title_length",
    "view_count",
)


def compute_engagement_by_type(videos: DataFrame) -> DataFrame:
    """Compute mean and view-weighted (pooled) engagement by definition and caption."""
    interactions = zero_if_null("like_count") + zero_if_null("comment_count")
    return (
        videos.filter(col("engagement").isNotNull())
        .groupBy("definition", "caption")
        .agg(
            count("*").alias("videos"),
            avg("view_count").alias("avg_views"),
            avg("engagement").alias("avg_engagement"),
            (F.sum(interactions) * 1000 / F.sum("view_count")).alias(
                "pooled_engagement"
            ),
        )
    )


def bucketize_duration(seconds: Column) -> Column:
    """Return the bucket label for a duration, or 'unknown' if it is null or not positive."""
    bucket = when(zero_if_null(seconds) <= 0, "unknown")
    for label, upper_bound in DURATION_BUCKETS.items():
        bucket = bucket.when(seconds <= upper_bound, label)
    return bucket.otherwise("very_long")


def compute_engagement_by_duration(videos: DataFrame) -> DataFrame:
    """Compute mean views, exact median views and mean engagement per duration bucket."""
    histogram = stage(
        videos.filter(col("engagement").isNotNull())
        .groupBy(bucketize_duration(col("duration_secs")).alias("band"), "view_count")
        .agg(count("*").alias("ties"), F.sum("engagement").alias("engagement_sum")),
        "band-view-levels",
    )
    means = histogram.groupBy("band").agg(
        F.sum("ties").alias("videos"),
        (F.sum(col("view_count") * col("ties")) / F.sum("ties")).alias("avg_views"),
        (F.sum("engagement_sum") / F.sum("ties")).alias("avg_engagement"),
    )
    return means.join(
        compute_exact_medians(histogram, ["band"], "view_count", "ties"), "band"
    ).select(
        "band",
        "videos",
        "avg_views",
        col("median").alias("median_views"),
        "avg_engagement",
    )


def compute_correlations(videos: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each measure pair over videos where both are non-null.

    The coefficient is null where either measure is constant.
    """
    measure_pairs = list(combinations(CORRELATION_MEASURES, 2))
    pair_structs = [
        struct(
            lit(index).alias("pair_no"),
            col(measure_a).cast("double").alias("x"),
            col(measure_b).cast("double").alias("y"),
        )
        for index, (measure_a, measure_b) in enumerate(measure_pairs)
    ]
    # Placeholder rows keep pairs with no observations in the output.
    placeholders = videos.sparkSession.range(len(measure_pairs), numPartitions=1).toDF(
        "pair_no"
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    # Spark's built-in `corr` raises on a constant measure, even when its result is not used.
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    pair = lit([list(pair) for pair in measure_pairs])[col("pair_no")]
    return (
        videos.select(inline(array(*pair_structs)))
        .dropna()
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("pair_no")
        .agg(count("x").alias("videos"), when(both_vary, pearson).alias("correlation"))
        .select(
            pair[0].alias("measure_a"),
            pair[1].alias("measure_b"),
            "videos",
            "correlation",
        )
    )
