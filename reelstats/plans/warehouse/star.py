"""Split cleaned wide rows into the six star schema tables, and join them back.

`info` identifies each video and references the `definition` and `caption` dimensions.
`description`, `count` and `publish_info` hold its long text, measures and publish times. All six
are deduplicated on the full row, so a video fetched with two different counts has two rows in
`count` and one in `info`.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, dense_rank

from reelstats.operators.joins import is_small, lookup_join, stage_lookup
from reelstats.operators.products import product_join
from reelstats.operators.ranking import add_row_numbers
from reelstats.plans.grains import aggregate_max_by_key, with_engagement
from reelstats.schemas import SNAPSHOT_SCHEMA, STAR_TABLE_SCHEMAS

StarSchema = Mapping[str, DataFrame]

DIMENSIONS = ("definition", "caption")
DETAIL_TABLES = ("description", "count", "publish_info")


def build_star(clean_df: DataFrame) -> dict[str, DataFrame]:
    """Build all six tables, keyed by name. Each scans `clean_df`, so stage it unless it is columnar."""
    tables = {
        **build_info(clean_df),
        **{name: build_table(clean_df, name) for name in DETAIL_TABLES},
    }
    return {name: tables[name] for name in STAR_TABLE_SCHEMAS}


def build_table(clean_df: DataFrame, name: str) -> DataFrame:
    """Build one of the `DETAIL_TABLES`, dropping duplicate rows."""
    return conform_to_schema(clean_df, name).distinct()


def build_info(clean_df: DataFrame, keep_unknown: bool = False) -> dict[str, DataFrame]:
    """Build `info` and the two dimensions, keyed by name.

    Dimension ids are assigned from 0 in value order, nulls first, so they are deterministic. A row
    without a definition or caption is dropped from `info`; with `keep_unknown` it references the
    dimension's null member instead.
    """
    info_df = clean_df if keep_unknown else clean_df.dropna(subset=list(DIMENSIONS))
    # Find the members of both dimensions in one scan. Free text can cause high cardinality.
    staged_members = stage_lookup(
        clean_df.select(*DIMENSIONS).distinct(), "dimension-members"
    )
    dimensions = {}
    for name in DIMENSIONS:
        members_df = staged_members.table.select(name)
        key_column = f"{name}_id"
        if staged_members.small:
            rank = dense_rank().over(Window.orderBy(name))
            dimension_df = (
                members_df.coalesce(1).withColumn(key_column, rank - 1).distinct()
            )
            info_df = lookup_join(info_df, broadcast(dimension_df), [name])
        else:
            dimension_df = add_row_numbers(members_df.distinct(), [name], key_column)
            info_df = lookup_join(info_df, dimension_df, [name])
        dimensions[name] = conform_to_schema(dimension_df, name)
    return {"info": conform_to_schema(info_df, "info").distinct(), **dimensions}


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the columns of a table's target schema in order and cast them to its types."""
    return df.select(
        *[col(field.name).cast(field.dataType) for field in STAR_TABLE_SCHEMAS[name]]
    )


def join_info_dimensions(star: StarSchema) -> DataFrame:
    """Join `info` to its dimensions to add the `definition` and `caption` values."""
    info_df = star["info"]
    can_broadcast = is_small(*[star[name] for name in DIMENSIONS])
    for name in DIMENSIONS:
        dimension_df = broadcast(star[name]) if can_broadcast else star[name]
        info_df = lookup_join(info_df, dimension_df, [f"{name}_id"])
    return info_df


def build_wide_view(star: StarSchema) -> DataFrame:
    """Build the wide view: every combination of a video's rows in `info` and the detail tables."""
    wide_df = product_join(
        [join_info_dimensions(star), *[star[name] for name in DETAIL_TABLES]],
        "video_id",
    )
    return wide_df.select(
        *[name for name in SNAPSHOT_SCHEMA.names if name in wide_df.columns]
    )


def aggregate_star_videos(star: StarSchema) -> DataFrame:
    """Return one row per video in `info`, for reporting.

    Each table is aggregated to that grain before joining to prevent fan-out.
    """
    info_df, count_df, publish_info_df = (
        aggregate_max_by_key(star[name], ["video_id"])
        for name in ("info", "count", "publish_info")
    )
    return with_engagement(
        info_df.join(count_df, "video_id").join(publish_info_df, "video_id")
    )


def build_video_directory(star: StarSchema) -> DataFrame:
    """Build one lookup row per video in `info`, with its channel, descriptive attributes and views."""
    projected_dfs = [
        join_info_dimensions(star).select("video_id", "channel_title", *DIMENSIONS),
        star["description"].select("video_id", "description"),
        star["publish_info"].select("video_id", "publish_day_name"),
        star["count"].select("video_id", "view_count", "title_length"),
    ]
    aggregated_dfs = [aggregate_max_by_key(df, ["video_id"]) for df in projected_dfs]
    return reduce(lambda left, right: left.join(right, "video_id"), aggregated_dfs)
