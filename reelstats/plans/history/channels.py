"""Track channel growth and renames across runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, min_by, struct, when

from reelstats.operators.components import connected_components
from reelstats.operators.joins import lookup_join, salted_join, stage_with_lookup
from reelstats.sources.pages import parse_channel_items
from reelstats.storage.scratch import stage

_GROWTH_COLUMNS = {
    "subscribers": "subscribers_gained",
    "total_views": "views_gained",
    "total_videos": "videos_gained",
}


def compute_channel_growth(channel_pages: DataFrame) -> DataFrame:
    """Compute each metric's change from its first to its last non-null value, per `channel_id`."""

    def run_id_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), col("run_id"))

    return (
        parse_channel_items(channel_pages)
        .filter(col("channel_id").isNotNull())
        .groupBy("channel_id", "run_id")
        .agg(
            F.max(
                struct("page_id", "item_no", "channel_title", *_GROWTH_COLUMNS)
            ).alias("last")
        )
        .select("channel_id", "run_id", "last.*")
        .groupBy("channel_id")
        .agg(
            max_by("channel_title", run_id_if_not_null("channel_title")).alias(
                "channel_title"
            ),
            count("*").alias("runs"),
            *[
                (
                    max_by(name, run_id_if_not_null(name))
                    - min_by(name, run_id_if_not_null(name))
                ).alias(delta_name)
                for name, delta_name in _GROWTH_COLUMNS.items()
            ],
        )
    )


def group_channel_aliases(snapshots: DataFrame) -> DataFrame:
    """Group channel titles into connected components linked by shared videos.

    The tables identify channels only by title, so a rename splits a channel's metrics. Each group
    is labelled with its lexicographically smallest title.
    """
    video_channels = snapshots.select("video_id", "channel_title").dropna()
    edges = stage(_build_title_edges(video_channels), "title-links")
    components = connected_components(
        edges.select("channel_title", "anchor").toDF("a", "b")
    )

    anchor_video_count = when(col("channel_title") == col("anchor"), col("videos"))
    titles = edges.groupBy("channel_title").agg(
        F.sum(anchor_video_count).alias("anchored_videos")
    )
    labelled = titles.join(
        components.toDF("channel_title", "component"), "channel_title", "left"
    )
    members = stage(
        labelled.withColumn("component", coalesce("component", "channel_title")),
        "title-groups",
    )
    group_stats = members.groupBy("component").agg(
        F.min("channel_title").alias("group_title"),
        count("*").alias("group_titles"),
        F.sum("anchored_videos").alias("group_videos"),
    )
    return salted_join(
        members,
        group_stats,
        ["component"],
        weight="group_titles",
        spread_by="channel_title",
    ).drop("component", "anchored_videos")


def _build_title_edges(video_channels: DataFrame) -> DataFrame:
    """Count `videos` per edge from a channel title to `anchor`, a video's minimum channel title.

    Linking each title to the anchor gives the same components as linking all pairs. Nearly all
    videos have one channel title and are counted in the first pass; only the rest are joined back.
    """
    title_bounds = video_channels.groupBy("video_id").agg(
        F.min("channel_title").alias("anchor"),
        F.max("channel_title").alias("last_title"),
    )
    id_if_renamed = when(col("anchor") != col("last_title"), col("video_id"))
    counts = title_bounds.groupBy("anchor", id_if_renamed.alias("video_id")).count()
    staged_counts, renamed_lookup = stage_with_lookup(
        counts, "anchors", col("video_id").isNotNull()
    )
    multi_title_rows = lookup_join(
        video_channels, renamed_lookup.join_side.drop("count"), ["video_id"]
    ).distinct()
    single_title_edges = staged_counts.filter(col("video_id").isNull()).select(
        "anchor", "anchor", "count"
    )
    edges = (
        multi_title_rows.groupBy("channel_title", "anchor")
        .count()
        .union(single_title_edges)
    )
    return edges.withColumnRenamed("count", "videos")
