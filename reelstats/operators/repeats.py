"""Deduplicate a wide table by key without shuffling rows whose key is already unique."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from reelstats.operators.joins import stage_lookup


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row per key according to `order_by`, which is optional for exact duplicates.

    Duplicate keys are found by scanning only the key column. If they are small enough to broadcast,
    only their rows are shuffled. In either case, each task shuffles at most one row per key.
    `df` is scanned more than once, so it should be backed by storage.
    """
    key_counts = df.groupBy(col(key).alias("repeated_key")).count()
    duplicate_keys = stage_lookup(
        key_counts.filter(col("count") > 1).drop("count"), "repeated-keys"
    )
    if not duplicate_keys.row_count:
        return df
    if not duplicate_keys.small:
        return _keep_first_per_key(df, key, order_by)
    join_condition = df[key].eqNullSafe(duplicate_keys.table["repeated_key"])
    unique_rows = df.join(duplicate_keys.join_side, join_condition, "left_anti")
    duplicate_rows = df.join(duplicate_keys.join_side, join_condition, "left_semi")
    return unique_rows.union(_keep_first_per_key(duplicate_rows, key, order_by))


def _keep_first_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column]
) -> DataFrame:
    rank_col = f"place_{uuid.uuid4().hex}"
    window = Window.partitionBy(key).orderBy(*order_by or [key])
    return (
        df.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
