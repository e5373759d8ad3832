"""Top-k, row numbers, running totals and medians that avoid sorting a large group in one task.

All except top-k use the same approach. Rows are range-partitioned into one slice per shuffle
partition, a window over the slice totals computes each slice's offset, and the slices are then
processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from reelstats.functions.measures import zero_if_null
from reelstats.operators.groups import split_skewed_groups
from reelstats.operators.joins import lookup_join, stage_lookup
from reelstats.storage.scratch import stage

_SLICE_COLUMN = "_slice"


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank as `rank_no`.

    Spark pushes a limit of up to 1,000 below the shuffle, so each task shuffles at most
    `n` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    *,
    groups: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Number each group's rows `start`, `start + 1`, ... by `order_by`, which must have no ties."""
    # Range bounds are sampled, so stage the slices to keep them consistent across both reads.
    sliced_df = stage(
        df.repartitionByRange(*groups, *order_by)
        .sortWithinPartitions(*groups, *order_by)
        .withColumns(
            {_SLICE_COLUMN: spark_partition_id(), "_row": monotonically_increasing_id()}
        ),
        "numbered-slices",
    )
    slice_stats = sliced_df.groupBy(*groups, _SLICE_COLUMN).agg(
        count("*").alias("_rows"), F.min("_row").alias("_first_row")
    )
    rows_before = _sum_before(
        "_rows", Window.partitionBy(*groups).orderBy(_SLICE_COLUMN)
    )
    offsets = slice_stats.select(
        *groups, _SLICE_COLUMN, (rows_before - col("_first_row")).alias("_shift")
    )
    # Without groups there is one row per shuffle partition, so broadcast without a size check.
    offsets = (
        stage_lookup(offsets, "slice-shifts").join_side
        if groups
        else broadcast(offsets)
    )
    return lookup_join(sliced_df, offsets, [*groups, _SLICE_COLUMN]).select(
        *df.columns, (col("_row") + col("_shift") + start).alias(output_col)
    )


def add_running_totals(
    df: DataFrame, order_by: Column, measures: Sequence[str]
) -> DataFrame:
    """Add `<measure>_through` (inclusive running total) and `<measure>_total` (grand total).

    `order_by` must have no ties, so aggregate by it first. The aggregated input is often small,
    in which case it is processed in a single partition.
    """
    staged = stage_lookup(df, "levels")
    if staged.small:
        return _with_totals(
            staged.table.coalesce(1), Window.orderBy(order_by), measures
        )
    sliced_df = _range_partition(staged.table, order_by)
    offsets = broadcast(_compute_slice_offsets(sliced_df, [], measures))
    return _compute_slice_running_totals(sliced_df, offsets, [], order_by, measures)


def compute_exact_medians(
    staged_df: DataFrame,
    groups: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Return each group's `median` of a finite `value_col` and its number of `observations`.

    Each row counts as `weight_col` observations, or one by default. An even count gives the mean of
    the middle two, and nulls are ignored. Small groups are sorted in full. For skewed groups, only
    the distinct values in the one or two slices containing the median are sorted.
    """
    observations = staged_df.filter(col(value_col).isNotNull()).select(
        *groups, value_col, (col(weight_col) if weight_col else lit(1)).alias("n")
    )
    non_skewed_df, skewed_df = split_skewed_groups(observations, groups)
    cumulative_df = _with_totals(
        non_skewed_df, Window.partitionBy(*groups).orderBy(value_col), ["n"]
    )
    if skewed_df is not None:
        value_counts = skewed_df.groupBy(*groups, value_col).agg(F.sum("n").alias("n"))
        sliced_df = _range_partition(value_counts, *groups, value_col)
        median_slices = _compute_slice_offsets(sliced_df, groups, ["n"]).filter(
            _contains_median(col("n_before"), col("n_before") + col("n_inside"))
        )
        cumulative_df = cumulative_df.unionByName(
            _compute_slice_running_totals(
                sliced_df, median_slices, groups, col(value_col), ["n"]
            )
        )
    return (
        cumulative_df.filter(
            _contains_median(col("n_through") - col("n"), col("n_through"))
        )
        .groupBy(*groups)
        .agg(avg(value_col).alias("median"), F.max("n_total").alias("observations"))
    )


def _contains_median(count_before: Column, count_through: Column) -> Column:
    return col("n_total").between(2 * count_before, 2 * count_through)


def _range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    sliced_df = df.repartitionByRange(*order_by).withColumn(
        _SLICE_COLUMN, spark_partition_id()
    )
    return stage(sliced_df, "slices")


def _sum_before(measure: str, window: WindowSpec) -> Column:
    return zero_if_null(
        F.sum(measure).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _sum_through(measure: str, window: WindowSpec) -> Column:
    return F.sum(measure).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _sum_over_partition(measure: str, window: WindowSpec) -> Column:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(measure).over(unbounded_window)


def _with_totals(
    df: DataFrame, window: WindowSpec, measures: Sequence[str]
) -> DataFrame:
    return df.select(
        "*",
        *[_sum_through(name, window).alias(f"{name}_through") for name in measures],
        *[
            _sum_over_partition(name, window).alias(f"{name}_total")
            for name in measures
        ],
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, groups: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure within each slice, over the preceding slices and over the whole group."""
    group_window = Window.partitionBy(*groups).orderBy(_SLICE_COLUMN)
    slice_totals = sliced_df.groupBy(*groups, _SLICE_COLUMN).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    return slice_totals.select(
        *groups,
        _SLICE_COLUMN,
        *[col(name).alias(f"{name}_inside") for name in measures],
        *[_sum_before(name, group_window).alias(f"{name}_before") for name in measures],
        *[
            _sum_over_partition(name, group_window).alias(f"{name}_total")
            for name in measures
        ],
    )


def _compute_slice_running_totals(
    sliced_df: DataFrame,
    offsets: DataFrame,
    groups: Sequence[str],
    order_by: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Compute running totals for the rows of the slices listed in `offsets`."""
    slice_window = Window.partitionBy(*groups, _SLICE_COLUMN).orderBy(order_by)
    return lookup_join(sliced_df, offsets, [*groups, _SLICE_COLUMN]).select(
        *[name for name in sliced_df.columns if name != _SLICE_COLUMN],
        *[
            (col(f"{name}_before") + _sum_through(name, slice_window)).alias(
                f"{name}_through"
            )
            for name in measures
        ],
        *[f"{name}_total" for name in measures],
    )
