"""Snapshot jobs and quality checks for a landing folder. Output is written to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelstats.plans.snapshots import archive, cleaning, quality, repair
from reelstats.sources.landing import read_table, read_tables
from reelstats.sources.snapshot_csv import read_snapshot, unpack_files, write_snapshot
from reelstats.storage.scratch import new_scratch_path


def snapshot_csv_read(spark: SparkSession, landing: str) -> DataFrame:
    """Read all records from the landed CSV files as typed rows with their file ID."""
    folder = new_scratch_path(spark, "snapshot")
    unpack_files(
        read_table(spark, landing, "snapshot_files"), folder, with_file_id=True
    )
    return read_snapshot(spark, folder, with_file_id=True)


def snapshot_csv_rejects(spark: SparkSession, landing: str) -> DataFrame:
    """Return landed CSV records with the wrong field count or unparseable fields."""
    snapshot_files = read_table(spark, landing, "snapshot_files")
    validation = quality.validate_files(
        snapshot_files, new_scratch_path(spark, "rejects")
    )
    return validation.rejects.select(
        "file_id", "video_id", "field_count", "bad_columns"
    )


def snapshot_csv_export(
    spark: SparkSession, landing: str, folder: str | None = None
) -> DataFrame:
    """Export the wide table to `folder` as CSV, overwriting any prior snapshot, and read it back."""
    folder = folder or new_scratch_path(spark, "snapshot")
    write_snapshot(
        read_table(spark, landing, "video_snapshot"), folder, allow_empty=True
    )
    return read_snapshot(spark, folder)


def snapshot_archive_append(spark: SparkSession, landing: str) -> DataFrame:
    """Archive the initial snapshot and all later runs, and return the archive inventory."""
    folder = new_scratch_path(spark, "archive")
    for snapshots in read_tables(spark, landing, "video_snapshot", "snapshot_feed"):
        archive.archive_snapshots(snapshots, folder)
    return archive.build_archive_inventory(archive.read_archive(spark, folder))


def snapshot_clean(spark: SparkSession, landing: str) -> DataFrame:
    """Fill the snapshot's missing values, drop unused columns, deduplicate and parse timestamps."""
    snapshot = read_table(spark, landing, "video_snapshot")
    cleaned, _ = cleaning.store_clean_snapshot(
        snapshot, new_scratch_path(spark, "clean-snapshot")
    )
    return cleaned


def snapshot_column_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Count missing and distinct values in each column of the snapshot."""
    return quality.profile_columns(read_table(spark, landing, "video_snapshot"))


def duplicate_video_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Return duplicate videos and the columns that still conflict after cleaning."""
    return quality.find_duplicate_videos(read_table(spark, landing, "video_snapshot"))


def derived_column_repair(spark: SparkSession, landing: str) -> DataFrame:
    """Write the snapshot with its derived columns repaired, and return the rows that changed."""
    snapshot = read_table(spark, landing, "video_snapshot")
    repaired = repair.store_repaired_snapshot(
        snapshot, new_scratch_path(spark, "repaired")
    )
    return repaired.filter(col("repaired") != "").select(
        "video_id",
        "publish_day_name",
        "duration_secs",
        "tags_count",
        "like_ratio",
        "comment_ratio",
        "title_length",
        "repaired",
    )
