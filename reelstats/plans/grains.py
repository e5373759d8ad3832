"""Reporting grains: one row per video, per video and tag, or per video and run (a reading).

A snapshot may contain duplicate rows for a video with conflicting values. Reports deduplicate by
taking each column's maximum, ignoring nulls and non-finite numbers. This is independent of row
order and allows partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    coalesce,
    col,
    explode,
    lit,
)

from reelstats.functions.measures import engagement, finite
from reelstats.functions.parsing import parse_snapshot_time
from reelstats.functions.text import tag_set
from reelstats.functions.times import day_name, utc_date, utc_hour
from reelstats.operators.joins import lookup_join, stage_with_lookup
from reelstats.schemas import DOUBLE
from reelstats.sources.landing import read_table

SLOT_COLUMNS = ("day_name", "publish_hour")


def aggregate_max_by_key(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each column's maximum and any `extra_aggs` per key, over rows with a `video_id`."""
    value_columns = [name for name in df.columns if name not in keys]
    return (
        get_valid_rows(df)
        .groupBy(*keys)
        .agg(*[F.max(name).alias(name) for name in value_columns], *extra_aggs)
    )


def get_valid_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null `video_id` and replace non-finite numbers with null."""
    double_columns = [field.name for field in df.schema if field.dataType == DOUBLE]
    valid_rows = df.filter(col("video_id").isNotNull())
    return valid_rows.withColumns({name: finite(col(name)) for name in double_columns})


def aggregate_videos(snapshot: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per video, with its latest parseable `published_at` and `engagement`.

    Column pruning means Spark reads and aggregates only the columns used downstream.
    """
    parsed = snapshot.withColumn(
        "published_at", parse_snapshot_time(col("published_at"))
    )
    return with_engagement(aggregate_max_by_key(parsed, ["video_id"], *extra_aggs))


def read_videos(spark: SparkSession, landing: str) -> DataFrame:
    """Read the snapshot from a landing folder and return one row per video."""
    return aggregate_videos(read_table(spark, landing, "video_snapshot"))


def aggregate_readings(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate the given columns to one row per run and video."""
    selected = feed.select("run_id", "video_id", *columns)
    # This key order lets per-video history windows reuse the aggregation's sort.
    return aggregate_max_by_key(selected, ["video_id", "run_id"]).select(
        *selected.columns
    )


class TaggedVideos:
    """A snapshot's deduplicated `videos`, staged with selected columns, and all their tags."""

    def __init__(self, snapshot: DataFrame, columns: Sequence[str]) -> None:
        videos = aggregate_videos(
            snapshot, (F.min("tags") != F.max("tags")).alias("lists_differ")
        )
        self._columns = ["video_id", *columns]
        self._lists = snapshot.select(
            "video_id", col("tags").alias("other_tags")
        ).dropna()
        self.videos, self._disputed = stage_with_lookup(
            videos.select(*self._columns, "tags", "lists_differ"),
            "tagged-videos",
            col("lists_differ"),
        )

    def tags(self, with_null_tag: bool = False) -> DataFrame:
        """Return one row per video and `tag`, with the selected video columns.

        `with_null_tag` adds one row with a null tag for every video, tagged or not, so that videos
        can be counted in the same pass.

        Each video's `max(tags)` list is exploded without a shuffle, which covers nearly all videos.
        Only the extra tags of videos with conflicting lists are shuffled for deduplication.
        """
        conflicting_lists = lookup_join(
            self._lists, self._disputed.join_side, ["video_id"]
        )
        primary_tags = tag_set(coalesce("tags", lit("[]")))
        extra_tags = array_except(tag_set(col("other_tags")), primary_tags)
        if with_null_tag:
            primary_tags = array_append(primary_tags, lit(None))

        def explode_tags(df: DataFrame, tags: Column) -> DataFrame:
            return df.select(*self._columns, explode(tags).alias("tag"))

        return explode_tags(self.videos, primary_tags).union(
            explode_tags(conflicting_lists, extra_tags).distinct()
        )


def with_engagement(videos: DataFrame) -> DataFrame:
    """Add `engagement`, which is null for a video without views."""
    counts = [col(name) for name in ("like_count", "comment_count", "view_count")]
    return videos.withColumn("engagement", engagement(*counts))


def with_publish_slot(videos: DataFrame) -> DataFrame:
    """Add the UTC publish weekday and hour (`SLOT_COLUMNS`), dropping null publish times."""
    published_at = col("published_at")
    return videos.filter(published_at.isNotNull()).withColumns(
        {
            "day_name": day_name(utc_date(published_at)),
            "publish_hour": utc_hour(published_at),
        }
    )
