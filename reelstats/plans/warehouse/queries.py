"""Run the warehouse jobs and audits on a landing folder, loading into scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelstats.operators.joins import lookup_join
from reelstats.plans.snapshots.cleaning import clean_rows
from reelstats.plans.warehouse import audits, jobs, keys, star
from reelstats.sources.landing import read_table, read_tables
from reelstats.sources.snapshot_csv import unpack_files
from reelstats.storage.scratch import new_scratch_path
from reelstats.storage.table_set import TableSet, replace_table


def star_load_job(spark: SparkSession, landing: str) -> DataFrame:
    """Load the landed CSV files as one snapshot, and return each table's row and column counts."""
    folder = new_scratch_path(spark, "snapshot")
    destination = new_scratch_path(spark, "warehouse")
    unpack_files(read_table(spark, landing, "snapshot_files"), folder)
    jobs.load_snapshot_folder(spark, folder, destination)
    return audits.get_table_sizes(TableSet(spark, destination).read_all())


def pages_to_star_job(spark: SparkSession, landing: str) -> DataFrame:
    """Load the latest run's pages into the warehouse and return `count` with an `in_info` flag."""
    folder = new_scratch_path(spark, "snapshot")
    destination = new_scratch_path(spark, "warehouse")
    jobs.fetch_and_load(spark, landing, folder, destination, allow_empty=True)
    tables = TableSet(spark, destination).read_all()
    info_ids_df = (
        tables["info"]
        .select("video_id", lit(True).alias("in_info"))
        .dropna()
        .distinct()
    )
    return lookup_join(tables["count"], info_ids_df, ["video_id"], "left").fillna(
        False, ["in_info"]
    )


def star_info(spark: SparkSession, landing: str) -> DataFrame:
    """Load `info` and both dimensions, and return `info` joined to its dimension values."""
    return star.join_info_dimensions(_load_info(spark, landing))


def star_info_with_unknowns(spark: SparkSession, landing: str) -> DataFrame:
    """Like `star_info`, but keep rows missing a definition or caption, mapped to the null member."""
    return star.join_info_dimensions(_load_info(spark, landing, keep_unknown=True))


def star_dimensions(spark: SparkSession, landing: str) -> DataFrame:
    """Load both dimensions, and return each member with its count of referencing `info` rows."""
    return audits.compute_dimension_usage(_load_info(spark, landing))


def star_description(spark: SparkSession, landing: str) -> DataFrame:
    """Load and return the table of descriptions and tags."""
    return _load_detail_table(spark, landing, "description")


def star_count(spark: SparkSession, landing: str) -> DataFrame:
    """Load and return the table of measures."""
    return _load_detail_table(spark, landing, "count")


def star_publish_info(spark: SparkSession, landing: str) -> DataFrame:
    """Load and return the table of publish times and day names."""
    return _load_detail_table(spark, landing, "publish_info")


def star_reassembly(spark: SparkSession, landing: str) -> DataFrame:
    """Load the six tables and join them back into the wide view."""
    return star.build_wide_view(_load_star(spark, landing))


def star_join_fanout(spark: SparkSession, landing: str) -> DataFrame:
    """Load the six tables and return the videos that fan out to multiple rows when joined."""
    return audits.compute_join_fanout(_load_star(spark, landing))


def star_lost_videos(spark: SparkSession, landing: str) -> DataFrame:
    """Return the videos that have measures but no `info` row, with the reason each was dropped."""
    return audits.find_dropped_videos(read_table(spark, landing, "video_snapshot"))


def video_surrogate_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Return dense, deterministic surrogate keys for the videos."""
    return keys.assign_video_keys(read_table(spark, landing, "video_snapshot"))


def channel_keys_incremental(spark: SparkSession, landing: str) -> DataFrame:
    """Build the channel dimension from the initial snapshot, then extend it with later runs."""
    snapshot, feed_df = read_tables(spark, landing, "video_snapshot", "snapshot_feed")
    destination = new_scratch_path(spark, "channel-dimension")
    keys.extend_channel_dimension(snapshot, destination)
    return keys.extend_channel_dimension(feed_df, destination)


def _load_star(spark: SparkSession, landing: str) -> star.StarSchema:
    snapshot = read_table(spark, landing, "video_snapshot")
    return jobs.load_snapshot(snapshot, new_scratch_path(spark, "warehouse")).read_all()


def _load_info(
    spark: SparkSession, landing: str, keep_unknown: bool = False
) -> star.StarSchema:
    clean_df = clean_rows(read_table(spark, landing, "video_snapshot"))
    warehouse = TableSet(spark, new_scratch_path(spark, "warehouse"))
    warehouse.replace(star.build_info(clean_df, keep_unknown))
    return warehouse.read_all()


def _load_detail_table(spark: SparkSession, landing: str, name: str) -> DataFrame:
    clean_df = clean_rows(read_table(spark, landing, "video_snapshot"))
    return replace_table(
        star.build_table(clean_df, name), new_scratch_path(spark, "warehouse"), name
    )
