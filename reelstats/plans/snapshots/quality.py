"""Data quality checks for issues that cleaning and permissive parsing would hide."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    isnan,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructField

from reelstats.functions.measures import zero_if_null
from reelstats.functions.parsing import parse_as
from reelstats.functions.text import fingerprint, concat_matching_names
from reelstats.operators.joins import lookup_join, stage_lookup
from reelstats.plans.snapshots.cleaning import fill_missing
from reelstats.schemas import SNAPSHOT_SCHEMA, STRING
from reelstats.sources.snapshot_csv import unquote_field, split_fields, split_records
from reelstats.storage.table_set import replace_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileValidation:
    """Result of `validate_files`: the stored rejects and the accepted and rejected counts."""

    rejects: DataFrame
    accepted_records: int
    rejected_records: int


def profile_columns(df: DataFrame) -> DataFrame:
    """Count null, NaN, empty and exact distinct values per string, numeric or boolean column.

    The input is scanned once. Cells are pre-aggregated by value, so a frequent value is one row in
    the shuffle, and long strings are shuffled as fingerprints.
    """
    cells = array(
        *[_build_cell_struct(index, field) for index, field in enumerate(df.schema)]
    )
    value_counts = (
        df.select(inline(cells)).groupBy("column_no", "text", "number").count()
    )
    # Add placeholder rows with no count so that an empty table still lists its columns.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).toDF(
        "column_no"
    )

    is_null = col("text").isNull() & col("number").isNull()
    is_nan = isnan("number")
    is_empty = col("text").eqNullSafe("")

    def count_rows_where(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("count"))))

    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(lit(df.columns)[col("column_no")].alias("column_name"))
        .agg(
            count_rows_where(lit(True)).alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            count_rows_where(is_nan).alias("nan_count"),
            count_rows_where(is_empty).alias("empty_count"),
            count_if(~(is_null | is_nan | is_empty)).alias("distinct_count"),
        )
    )


def _build_cell_struct(column_index: int, field: StructField) -> Column:
    value, null = col(field.name), lit(None)
    is_string = field.dataType == STRING
    return struct(
        lit(column_index).alias("column_no"),
        (fingerprint(value) if is_string else null).cast("string").alias("text"),
        (null if is_string else value).cast("double").alias("number"),
    )


def find_duplicate_videos(snapshot: DataFrame) -> DataFrame:
    """Return duplicate videos with their raw and cleaned row counts and conflicting columns."""
    rows = fill_missing(snapshot).filter(col("video_id").isNotNull())
    value_cols = [name for name in rows.columns if name != "video_id"]
    # Find duplicates by ID first, so full rows are compared only for those videos.
    duplicate_ids = stage_lookup(
        rows.groupBy("video_id").count().filter(col("count") > 1).drop("count"),
        "repeated-videos",
    )
    duplicate_rows = lookup_join(
        rows, duplicate_ids.join_side, ["video_id"], "left_semi"
    )
    versions = duplicate_rows.groupBy(*rows.columns).count()

    def has_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    return versions.groupBy("video_id").agg(
        F.sum("count").alias("raw_rows"),
        count("*").alias("clean_rows"),
        concat_matching_names({name: has_conflict(name) for name in value_cols}).alias(
            "differing_columns"
        ),
    )


def validate_files(snapshot_files: DataFrame, destination: str) -> FileValidation:
    """Write malformed records to a rejects table with their file ID and rejection reasons.

    A record is malformed if a permissive read would pad it, truncate it or null out a field. Raw
    records are checked because Spark's CSV reader cannot distinguish missing and empty fields.
    """

    def get_field(index: int) -> Column:
        return unquote_field(get("fields", index))

    invalid_field_conditions = {
        column.name: get_field(index).isNotNull()
        & parse_as(get_field(index), column.dataType).isNull()
        for index, column in enumerate(SNAPSHOT_SCHEMA)
        if column.dataType != STRING
    }
    records = (
        split_records(snapshot_files)
        .withColumn("fields", split_fields(col("record")))
        .select(
            "file_id",
            get_field(0).alias("video_id"),
            size("fields").alias("field_count"),
            concat_matching_names(invalid_field_conditions).alias("bad_columns"),
            "record_no",
            "record",
        )
    )
    is_rejected = (col("field_count") != len(SNAPSHOT_SCHEMA)) | (
        col("bad_columns") != ""
    )
    observation = Observation()
    observed_records = records.observe(
        observation,
        count_if(~is_rejected).alias("accepted_records"),
        count_if(is_rejected).alias("rejected_records"),
    )
    rejects = replace_table(
        observed_records.filter(is_rejected), destination, "rejects"
    )
    logger.info("validated snapshot files into %s: %s", destination, observation.get)
    return FileValidation(rejects, **observation.get)
