"""Isolate the few skewed groups so that the rest can be processed without skew handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from reelstats.operators.joins import lookup_join, stage_lookup

# Maximum number of rows per group that a single task sorts or collects.
LIGHT_GROUP_ROWS = 10_000


def split_skewed_groups(
    staged_df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups with at most `max_rows` rows, and the rest (None if empty).

    `max_rows` defaults to `LIGHT_GROUP_ROWS`. The input is scanned once here and once per output.
    """
    group_sizes = staged_df.groupBy(*keys).agg(count("*").alias("_rows"))
    oversized = group_sizes.filter(col("_rows") > (max_rows or LIGHT_GROUP_ROWS))
    skewed_keys = stage_lookup(oversized, "heavy-groups")
    if not skewed_keys.row_count:
        return staged_df, None
    return (
        lookup_join(staged_df, skewed_keys.join_side, keys, "left_anti"),
        lookup_join(staged_df, skewed_keys.join_side, keys, "left_semi"),
    )
