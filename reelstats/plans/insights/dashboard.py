"""The datasets that the dashboards read."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    getbit,
    lit,
    sequence,
    try_divide,
    when,
)

from reelstats.functions.measures import zero_if_null
from reelstats.operators.joins import lookup_join
from reelstats.plans.insights import channels, publishing
from reelstats.plans.warehouse.star import aggregate_star_videos
from reelstats.storage.scratch import scratch_scope, stage
from reelstats.storage.table_set import TableSet

DATASETS = {
    "average_views": channels.average_views,
    "top_videos": channels.top_videos,
    "least_engaging": channels.least_engaging,
    "views_by_slot": publishing.views_by_slot,
    "favorite_days": publishing.favorite_days,
}
FILTER_COLUMNS = ("channel_title", "definition", "caption", "publish_day_name")

_DATASET_INPUT_COLUMNS = (
    "video_id",
    "channel_title",
    "title",
    "view_count",
    "engagement",
    "published_at",
    "publish_day_name",
)


def refresh_dashboards(warehouse: TableSet, output_path: str) -> TableSet:
    """Compute the five datasets from the warehouse and replace their previous versions together."""
    datasets = TableSet(warehouse.spark, output_path)
    with scratch_scope(warehouse.spark):
        videos = stage(
            aggregate_star_videos(warehouse.read_all()).select(*_DATASET_INPUT_COLUMNS),
            "videos",
        )
        datasets.replace({name: build(videos) for name, build in DATASETS.items()})
    return datasets


def build_scorecard(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return video count, mean views, top and least engaging video and favorite day per channel."""

    def select_first_ranked(dataset_name: str, output_col: str) -> DataFrame:
        first_ranked = datasets[dataset_name].filter(col("rank_no") == 1)
        return first_ranked.select("channel_title", col("video_id").alias(output_col))

    scorecard = datasets["average_views"].select("channel_title", "videos", "avg_views")
    for lookup_df in (
        select_first_ranked("top_videos", "top_video_id"),
        select_first_ranked("least_engaging", "least_engaging_video_id"),
        datasets["favorite_days"].select("channel_title", "favorite_day"),
    ):
        scorecard = lookup_join(scorecard, lookup_df, ["channel_title"], "left")
    return scorecard


def compute_filter_totals(videos: DataFrame) -> DataFrame:
    """Compute totals for every combination of the dashboard's filters.

    `rolled_up` is a grouping ID with one bit per column in `FILTER_COLUMNS`, most significant
    first. A set bit means the column is rolled up, which distinguishes it from an actual null.
    """
    channel_col, *other_cols = FILTER_COLUMNS
    # Pre-aggregate to the finest grain so the cube expansion replicates aggregates, not videos.
    # The all-channel totals get their own grouping set and are then treated as one more channel.
    base_aggregates = videos.groupingSets(
        [FILTER_COLUMNS, other_cols], *FILTER_COLUMNS
    ).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        count("*").alias("videos"),
        count("view_count").alias("viewed"),
        F.sum("view_count").alias("views"),
        F.sum("like_count").alias("likes"),
        F.sum("comment_count").alias("comments"),
    )
    agg_exprs = {
        "videos": F.sum("videos"),
        "total_views": F.sum("views"),
        "avg_views": try_divide(F.sum("views"), F.sum("viewed")),
        "total_likes": zero_if_null(F.sum("likes")),
        "total_comments": zero_if_null(F.sum("comments")),
    }
    # Each task holds both partial and final aggregates, so double the number of partitions.
    num_partitions = 2 * int(
        videos.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # A channel has one row per combination of the other filters regardless of its video count, so
    # a single task can compute all its totals.
    return (
        _expand_grouping_sets(
            base_aggregates.repartition(num_partitions, channel_col), other_cols
        )
        .groupBy("rolled_up", *FILTER_COLUMNS)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )


def _expand_grouping_sets(df: DataFrame, filter_cols: Sequence[str]) -> DataFrame:
    """Replicate rows per subset of `filter_cols`, nulling the rest and setting `rolled_up` bits.

    `cube` does the same, but loses the input partitioning and so shuffles all the expanded rows.
    """
    grouping_id = col("rolled_up")
    expanded_ids = explode(
        sequence(grouping_id, grouping_id + 2 ** len(filter_cols) - 1)
    )
    masked_cols = {
        name: when(getbit(grouping_id, lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(filter_cols))
    }
    return df.withColumn("rolled_up", expanded_ids).withColumns(masked_cols)
