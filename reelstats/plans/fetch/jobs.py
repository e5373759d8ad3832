"""Jobs that write a run's fetched data. Row counts are collected in the same pass as the write."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size, when

from reelstats.functions.measures import zero_if_null
from reelstats.operators.joins import lookup_join, stage_lookup
from reelstats.plans.fetch.channels import get_uploads_playlists
from reelstats.plans.fetch.comments import get_latest_comments
from reelstats.plans.fetch.playlists import explode_video_ids
from reelstats.plans.fetch.videos import get_item_validation_errors, to_snapshot_rows
from reelstats.sources.landing import read_table
from reelstats.sources.pages import (
    VIDEO_FIELDS,
    deduplicate_pages,
    explode_video_pages,
    parse_video_items,
)
from reelstats.sources.snapshot_csv import EmptySnapshotError, write_snapshot
from reelstats.storage.files import check_replaceable
from reelstats.storage.table_set import replace_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FetchReport:
    """Counts of the rows written to a snapshot and of the input that was excluded or malformed."""

    run_id: int | None
    rows_written: int
    unlisted_items: int
    unreadable_pages: int
    unreadable_values: int


@dataclass(frozen=True)
class ScreenedVideos:
    """The valid and quarantined outputs of `screen_videos`, with their row counts."""

    sound: DataFrame
    quarantined: DataFrame
    sound_items: int
    quarantined_items: int


def fetch_snapshot(
    spark: SparkSession,
    landing: str,
    destination: str,
    run_id: int | None = None,
    *,
    listed_only: bool = True,
    allow_empty: bool = False,
) -> FetchReport:
    """Build a CSV snapshot from one run's pages, overwriting the snapshot at `destination`.

    `run_id` defaults to the latest run with video pages. With `listed_only`, the snapshot includes
    only videos in the selected channels' playlists; otherwise it includes every fetched video.
    Malformed pages and values are counted and do not fail the job. Unless `allow_empty` is set, a
    run with no pages or no output rows raises `EmptySnapshotError` and leaves the existing
    snapshot unchanged.
    """
    if run_id is None:
        run_id = (
            read_table(spark, landing, "video_pages").agg(F.max("run_id")).first()[0]
        )

    def read_pages(table_name: str) -> DataFrame:
        return read_table(spark, landing, table_name).filter(col("run_id") == run_id)

    if not allow_empty and read_pages("video_pages").isEmpty():
        raise EmptySnapshotError(f"{landing} has no video pages of run {run_id}")
    entries = explode_video_pages(deduplicate_pages(read_pages("video_pages")))
    if listed_only:
        listed_videos = explode_video_ids(
            filter_selected_playlist_pages(
                read_pages("channel_pages"), read_pages("playlist_pages")
            )
        )
        selected_ids = listed_videos.select(
            "video_id", lit(True).alias("wanted")
        ).distinct()
        selected_ids = stage_lookup(selected_ids, "listed").join_side
        entries = lookup_join(entries, selected_ids, ["video_id"], "left")
    else:
        entries = entries.withColumn("wanted", lit(True))

    is_item = col("item_no").isNotNull()
    is_selected = col("wanted").isNotNull()
    input_metrics = Observation()
    output_metrics = Observation()
    entries = entries.select(
        "readable", "item_no", "wanted", "video_id", *VIDEO_FIELDS
    ).observe(
        input_metrics,
        count_if(is_item & ~is_selected).alias("unlisted_items"),
        count_if(~col("readable")).alias("unreadable_pages"),
    )
    snapshot = to_snapshot_rows(entries.filter(is_item & is_selected)).observe(
        output_metrics,
        count("*").alias("rows_written"),
        zero_if_null(F.sum("unreadable_values")).alias("unreadable_values"),
    )
    write_snapshot(snapshot, destination, run_id, allow_empty=allow_empty)
    report = FetchReport(run_id=run_id, **input_metrics.get, **output_metrics.get)
    logger.info("wrote snapshot %s: %s", destination, report)
    return report


def filter_selected_playlist_pages(
    channel_pages: DataFrame, playlist_pages: DataFrame
) -> DataFrame:
    """Keep only the pages of the uploads playlist selected for each run and channel title."""
    join_keys = ["run_id", "playlist_id"]
    selected_playlists = (
        get_uploads_playlists(channel_pages).select(*join_keys).distinct()
    )
    return lookup_join(playlist_pages, selected_playlists, join_keys, "left_semi")


def store_video_details(
    video_pages: DataFrame, destination: str
) -> tuple[DataFrame, int]:
    """Write all video items as raw strings and return the table and the unreadable page count."""
    columns = ["page_id", "item_no", "run_id", "video_id", *VIDEO_FIELDS]
    metrics = Observation()
    items = (
        explode_video_pages(deduplicate_pages(video_pages))
        .select("readable", *columns)
        .observe(metrics, count_if(~col("readable")).alias("unreadable_pages"))
        .filter(col("item_no").isNotNull())
        .select(*columns)
    )
    details = replace_table(items, destination, "video_details")
    logger.info("wrote video details to %s: %s", destination, metrics.get)
    return details, metrics.get["unreadable_pages"]


def store_comment_lists(comment_pages: DataFrame, destination: str) -> DataFrame:
    """Overwrite the table of each video's first comments and return it."""
    return replace_table(get_latest_comments(comment_pages), destination, "comments")


def screen_videos(video_pages: DataFrame, destination: str) -> ScreenedVideos:
    """Write valid video items to `verdict=sound` and invalid ones to `verdict=quarantined`.

    Validation errors are stored in `faults`. A single write produces both partitions, so every
    item ends up in exactly one of them.
    """
    check_replaceable(video_pages.sparkSession, destination, "verdict=*")
    items = (
        parse_video_items(deduplicate_pages(video_pages))
        .withColumn("faults", get_item_validation_errors())
        .withColumn(
            "verdict", when(size("faults") == 0, "sound").otherwise("quarantined")
        )
    )
    is_valid = col("verdict") == "sound"
    metrics = Observation()
    items.observe(
        metrics,
        count_if(is_valid).alias("sound_items"),
        count_if(~is_valid).alias("quarantined_items"),
    ).write.option("partitionOverwriteMode", "static").parquet(
        destination, mode="overwrite", partitionBy="verdict"
    )
    logger.info("screened videos into %s: %s", destination, metrics.get)
    written_items = items.sparkSession.read.schema(items.schema).parquet(destination)
    return ScreenedVideos(
        sound=written_items.filter(is_valid).drop("verdict", "faults"),
        quarantined=written_items.filter(~is_valid).drop("verdict"),
        **metrics.get,
    )
