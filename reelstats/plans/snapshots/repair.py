"""Backfill a snapshot's derived columns from their source columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, isnan, length, when

from reelstats.functions.measures import finite, per_thousand, zero_if_null
from reelstats.functions.parsing import parse_duration, parse_snapshot_time
from reelstats.functions.text import concat_matching_names, extract_quoted_tags
from reelstats.functions.times import local_day_name
from reelstats.schemas import SNAPSHOT_SCHEMA, STRING
from reelstats.storage.table_set import replace_table

# Stored and recomputed values within this tolerance differ only by serialization rounding.
RELATIVE_TOLERANCE = 1e-6


def repair_derived_columns(snapshot: DataFrame) -> DataFrame:
    """Return the full snapshot with missing or stale derived values recomputed.

    `repaired` lists the updated columns and is empty for unchanged rows. Values with an
    unparseable source field cannot be validated and are left unchanged.
    """
    published_at = col("published_at")
    views = finite(col("view_count"))
    recomputed = {
        "publish_day_name": local_day_name(
            published_at, parse_snapshot_time(published_at)
        ),
        "duration_secs": parse_duration(col("duration")),
        "tags_count": zero_if_null(array_size(extract_quoted_tags(col("tags")))),
        "like_ratio": per_thousand(finite(col("like_count")), views),
        "comment_ratio": per_thousand(finite(col("comment_count")), views),
        "title_length": length("title"),
    }
    temp_cols = {name: f"fresh_{name}" for name in recomputed}
    is_stale = {name: _is_stale(name, col(temp_cols[name])) for name in recomputed}
    repaired = {
        name: when(is_stale[name], col(temp_cols[name])).otherwise(col(name))
        for name in recomputed
    }
    return (
        snapshot.withColumns(
            {temp_cols[name]: value for name, value in recomputed.items()}
        )
        .withColumns({**repaired, "repaired": concat_matching_names(is_stale)})
        .drop(*temp_cols.values())
    )


def store_repaired_snapshot(snapshot: DataFrame, destination: str) -> DataFrame:
    """Write the full snapshot with its derived columns repaired, and return it."""
    return replace_table(
        repair_derived_columns(snapshot), destination, "repaired_snapshot"
    )


def _is_stale(name: str, recomputed: Column) -> Column:
    stored = col(name)
    if SNAPSHOT_SCHEMA[name].dataType == STRING:
        differs = stored != recomputed
    else:
        differs = isnan(stored) | (
            F.abs(stored.cast("double") - recomputed)
            > F.abs(recomputed) * RELATIVE_TOLERANCE
        )
    return recomputed.isNotNull() & (stored.isNull() | differs)
