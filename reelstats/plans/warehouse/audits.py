"""Audits of the loaded warehouse tables and of the records dropped during a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from reelstats.functions.measures import zero_if_null
from reelstats.plans.grains import aggregate_max_by_key
from reelstats.plans.warehouse.star import DETAIL_TABLES, DIMENSIONS, StarSchema


def get_table_sizes(star: StarSchema) -> DataFrame:
    """Return each table's row and column counts. On loaded tables this reads only Parquet footers."""
    size_dfs = [
        table_df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(table_df.columns)).alias("column_count"),
        )
        for name, table_df in star.items()
    ]
    return reduce(DataFrame.unionByName, size_dfs)


def compute_dimension_usage(star: StarSchema) -> DataFrame:
    """Return each dimension member with its id and the number of `info` rows that reference it."""

    def count_references(name: str) -> DataFrame:
        join_key = f"{name}_id"
        return (
            star[name]
            .join(star["info"].groupBy(join_key).count(), join_key, "left")
            .select(
                lit(name).alias("dimension_name"),
                col(name).cast("string").alias("member_value"),
                col(join_key).alias("member_id"),
                zero_if_null("count").alias("info_rows"),
            )
        )

    return reduce(DataFrame.unionByName, map(count_references, DIMENSIONS))


def compute_join_fanout(star: StarSchema) -> DataFrame:
    """Return the videos that fan out in the wide view, with row counts per table and in the view.

    A dashboard that sums over the joined tables counts such a video `joined_rows` times. The
    fan-out is the product of the per-table row counts, so it is computed without running the join.
    """
    table_names = ("info", *DETAIL_TABLES)
    union_df = reduce(
        DataFrame.unionByName,
        [
            star[name].select("video_id", lit(name).alias("table_name"))
            for name in table_names
        ],
    )
    count_exprs = [
        count_if(col("table_name") == name).alias(f"{name}_rows")
        for name in table_names
    ]
    joined_rows = reduce(
        lambda acc, name: acc * col(f"{name}_rows"), table_names, lit(1.0)
    )
    return (
        union_df.filter(col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(*count_exprs)
        .withColumn("joined_rows", joined_rows)
        .filter(col("joined_rows") > 1)
    )


def find_dropped_videos(snapshot: DataFrame) -> DataFrame:
    """Return the videos that get no `info` row and are therefore missing from channel metrics.

    The reason 'split' means that a definition and a caption both occur, but never in the same row.
    """
    has_definition = col("has_definition")
    has_caption = col("has_caption")
    flagged_df = snapshot.select(
        "video_id",
        "channel_title",
        "view_count",
        col("definition").isNotNull().alias("has_definition"),
        col("caption").isNotNull().alias("has_caption"),
    ).withColumn("has_both", has_definition & has_caption)
    reason = (
        when(has_definition & has_caption, "split")
        .when(has_definition, "no_caption")
        .when(has_caption, "no_definition")
        .otherwise("neither")
    )
    return (
        aggregate_max_by_key(flagged_df, ["video_id"])
        .filter(~col("has_both"))
        .select("video_id", reason.alias("reason"), "channel_title", "view_count")
    )
