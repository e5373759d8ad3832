"""Clean snapshots before loading."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from reelstats.functions.parsing import parse_snapshot_time
from reelstats.storage.table_set import replace_table

logger = logging.getLogger(__name__)

# Defaults for missing values. `view_count` is never filled because unknown is not the same as 0.
FILL_VALUES = {
    "description": "N/A",
    "tags": "N/A",
    "like_count": 0,
    "comment_count": 0,
    "like_ratio": 0,
    "comment_ratio": 0,
}
UNUSED_COLUMNS = ("favourite_count", "duration")


def fill_missing(
    snapshot: DataFrame, fill_values: Mapping[str, str | float] = FILL_VALUES
) -> DataFrame:
    """Fill nulls, NaNs and empty strings in the given columns, and drop the unused columns.

    Empty strings count as missing because a CSV snapshot cannot distinguish them from nulls.
    """
    string_cols = [
        name for name, value in fill_values.items() if isinstance(value, str)
    ]
    return (
        snapshot.replace("", None, string_cols)
        .fillna(dict(fill_values))
        .drop(*UNUSED_COLUMNS)
    )


def clean_rows(snapshot: DataFrame) -> DataFrame:
    """Apply row-level cleaning only, for callers that deduplicate after selecting fewer columns."""
    return fill_missing(snapshot).withColumn(
        "published_at", parse_snapshot_time(col("published_at"))
    )


def store_clean_snapshot(
    snapshot: DataFrame, destination: str
) -> tuple[DataFrame, int]:
    """Fill missing values, deduplicate, parse publish timestamps and write the snapshot.

    Return the table and the number of rows with an unparseable timestamp. These rows are kept
    with a null `published_at`.
    """
    deduplicated = fill_missing(snapshot).distinct()
    is_unparseable = col("published_at").isNotNull() & col("instant").isNull()
    observation = Observation()
    cleaned = (
        deduplicated.withColumn("instant", parse_snapshot_time(col("published_at")))
        .observe(
            observation, count_if(is_unparseable).alias("unreadable_publish_times")
        )
        .withColumn("published_at", col("instant"))
        .drop("instant")
    )
    table = replace_table(cleaned, destination, "clean_snapshot")
    logger.info("wrote the clean snapshot to %s: %s", destination, observation.get)
    return table, observation.get["unreadable_publish_times"]
