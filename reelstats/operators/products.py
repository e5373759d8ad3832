"""Multi-way joins on a key that may be skewed in any input table or in the join output."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from reelstats.operators.joins import lookup_join, stage_lookup

# Approximate maximum number of output rows that one task produces per key.
ROWS_PER_CELL = 5_000


def product_join(staged_dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Inner join all tables on a non-null `key`, returning every combination of matching rows.

    The output of a skewed key is partitioned into a grid with one axis per table (Afrati and Ullman,
    EDBT 2010). Rows are hashed on their own axis and replicated along the others, so each
    combination occurs in exactly one cell. Each table is shuffled once; other keys use one cell.
    """
    skewed_keys = stage_lookup(
        _compute_grid_dimensions(staged_dfs, key), "heavy-products"
    )
    if not skewed_keys.row_count:
        return reduce(lambda left, right: left.join(right, key), staged_dfs)

    # Small inputs can produce a huge output, so partitions must not be coalesced by input size.
    partition_count = int(
        staged_dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    axis_count = len(staged_dfs)
    replicated_dfs = [
        _replicate_to_cells(df, skewed_keys.join_side, key, axis, axis_count)
        for axis, df in enumerate(staged_dfs)
    ]
    partitioned_dfs = [
        df.repartition(partition_count, key, "_cell") for df in replicated_dfs
    ]
    joined = reduce(
        lambda left, right: left.join(right.hint("merge"), [key, "_cell"]),
        partitioned_dfs,
    )
    return joined.drop("_cell")


def _compute_grid_dimensions(staged_dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Return skewed keys with grid sizes `_axes`: each table's row count raised to one power."""
    tagged_dfs = [
        table.select(key, lit(axis).alias("axis"))
        for axis, table in enumerate(staged_dfs)
    ]
    counts = [count_if(col("axis") == axis) for axis in range(len(staged_dfs))]
    product = math.prod(counts, start=lit(1.0))
    exponent = 1 - math.log(ROWS_PER_CELL) / log("product")
    return (
        reduce(DataFrame.union, tagged_dfs)
        .dropna()
        .groupBy(key)
        .agg(array(*counts).alias("counts"), product.alias("product"))
        .filter(col("product") > ROWS_PER_CELL)
        .select(
            key, transform("counts", lambda count: ceil(count**exponent)).alias("_axes")
        )
    )


def _replicate_to_cells(
    table: DataFrame, skewed_keys: DataFrame, key: str, axis: int, axis_count: int
) -> DataFrame:
    """Replicate each row to every `_cell` it belongs to. Cell IDs use mixed-radix encoding."""
    axis_sizes = [coalesce(col("_axes")[index], lit(1)) for index in range(axis_count)]
    stride = math.prod(axis_sizes[:axis], start=lit(1))
    replica_count = math.prod(axis_sizes[axis + 1 :], start=stride)
    coord = pmod(xxhash64(*table.columns), axis_sizes[axis])
    replica = col("_copy")
    cell = (
        replica % stride
        + stride * coord
        + (replica - replica % stride) * axis_sizes[axis]
    )
    return (
        lookup_join(table.dropna(subset=[key]), skewed_keys, [key], "left")
        .withColumn("_copy", explode(sequence(lit(0), replica_count - 1)))
        .select(*table.columns, cell.alias("_cell"))
    )
