"""Flatten API responses, stored as one page per row, into their items.

Only `deduplicate_pages` shuffles. Callers skip that step when duplicate pages do not affect their
result.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from reelstats.functions.parsing import parse_number
from reelstats.operators.repeats import deduplicate_by_key
from reelstats.schemas import COMMENT_THREAD_SCHEMA, STRING, VIDEO_ITEM_SCHEMA, struct

# Column name -> (parent object, key) in a video item. The column name is the key in snake case.
VIDEO_FIELDS = {
    re.sub("(?=[A-Z])", "_", key).lower(): (parent.name, key)
    for parent in VIDEO_ITEM_SCHEMA
    if isinstance(parent.dataType, StructType)
    for key in parent.dataType.names
}

# A key that appears in no response body, so a body cannot be mistaken for its parsing envelope.
_JSON_SENTINEL = "seal_4d1c9be07a6f"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate a stored table by `page_id`. Only the ids and duplicate pages are shuffled."""
    return deduplicate_by_key(pages, "page_id")


def parse_body_items(body: Column, item_schema: StructType) -> Column:
    """Parse a JSON body's `items` array; return null if it is missing or the body is invalid JSON.

    Bodies that match the schema are parsed once. A body with a type mismatch is parsed again item
    by item, so that only the mismatched field is lost.
    """
    fallback_items = transform(
        _decode_items(body, STRING), lambda text: from_json(text, item_schema)
    )
    return coalesce(_decode_items(body, item_schema), fallback_items)


def _decode_items(body: Column, item_type: DataType) -> Column:
    # Spark stops reading after the first JSON value. Reaching a sentinel appended to the body
    # proves that the body is not truncated and has no trailing content.
    wrapped_body = concat(
        lit(f'{{"{_JSON_SENTINEL}":['), body, lit(f',{{"{_JSON_SENTINEL}":""}}]}}')
    )
    element_schema = struct(items=ArrayType(item_type), **{_JSON_SENTINEL: STRING})
    envelope_schema = struct(
        **{_JSON_SENTINEL: ArrayType(element_schema)}, fault=STRING
    )

    def extract_items(envelope: Column) -> Column:
        page = get(envelope[_JSON_SENTINEL], 0)
        sentinel = get(envelope[_JSON_SENTINEL], 1)
        return when(
            sentinel[_JSON_SENTINEL].isNotNull() & envelope["fault"].isNull(),
            page["items"],
        )

    # Bind the parsed value to a lambda variable: it is used three times but must be computed once.
    return transform(
        array(from_json(wrapped_body, envelope_schema, _STRICT_JSON_OPTIONS)),
        extract_items,
    )[0]


def parse_channel_items(channel_pages: DataFrame) -> DataFrame:
    """Return one typed row per channel on a page; `item_no` is its 1-based position."""
    return channel_pages.select(
        "page_id", "run_id", posexplode("page_items").alias("position", "item")
    ).select(
        "page_id",
        (col("position") + 1).alias("item_no"),
        "run_id",
        col("item.id").alias("channel_id"),
        col("item.snippet.title").alias("channel_title"),
        parse_number(col("item.statistics.subscriber_count")).alias("subscribers"),
        parse_number(col("item.statistics.view_count")).alias("total_views"),
        parse_number(col("item.statistics.video_count")).alias("total_videos"),
        col("item.content_details.related_playlists.uploads").alias("playlist_id"),
    )


def parse_playlist_listings(playlist_pages: DataFrame) -> DataFrame:
    """Extract a `video_ids` array from each playlist page, with a null for any item without an id."""
    return playlist_pages.select(
        "page_id",
        "run_id",
        "playlist_id",
        "page_token",
        "next_page_token",
        col("page_items.content_details.video_id").alias("video_ids"),
    )


def explode_video_pages(
    video_pages: DataFrame, fields: Sequence[str] = tuple(VIDEO_FIELDS)
) -> DataFrame:
    """Return one row per video item, and one with a null `item_no` for each page without items.

    Rows keep the page's columns and add `readable`, `item_no`, `video_id` and `fields`, with JSON
    values left as raw strings. Only the requested keys are parsed, and `body` is retained only for
    pages that cannot be parsed.
    """
    is_readable = col("items").isNotNull()
    return (
        video_pages.withColumn(
            "items", parse_body_items(col("body"), _build_video_item_schema(fields))
        )
        .withColumns({"readable": is_readable, "body": when(~is_readable, col("body"))})
        .select("*", posexplode_outer("items").alias("position", "item"))
        .select(
            *video_pages.columns,
            "readable",
            (col("position") + 1).alias("item_no"),
            col("item.id").alias("video_id"),
            *[
                col(".".join(["item", *VIDEO_FIELDS[name]])).alias(name)
                for name in fields
            ],
        )
    )


def parse_video_items(
    video_pages: DataFrame, fields: Sequence[str] = tuple(VIDEO_FIELDS)
) -> DataFrame:
    """Return one row per item of each parseable video page, with `fields` as raw strings."""
    return (
        explode_video_pages(video_pages, fields)
        .filter(col("item_no").isNotNull())
        .select("page_id", "item_no", "run_id", "video_id", *fields)
    )


def _build_video_item_schema(fields: Sequence[str]) -> StructType:
    nested_schemas: dict[str, StructType] = {}
    for name in fields:
        parent, key = VIDEO_FIELDS[name]
        nested_schemas.setdefault(parent, StructType()).add(
            VIDEO_ITEM_SCHEMA[parent].dataType[key]
        )
    return struct(id=STRING, **nested_schemas)


def parse_comment_texts(comment_pages: DataFrame) -> DataFrame:
    """Parse each comment page's body into `texts`, the top-level text of each thread in order.

    `texts` is null for a page that cannot be parsed and contains a null for a thread without text.
    """
    threads = parse_body_items(col("body"), COMMENT_THREAD_SCHEMA)
    texts = threads["snippet"]["topLevelComment"]["snippet"]["textOriginal"]
    # The explode blocks predicate pushdown on `texts`, which would parse the JSON a second time.
    return comment_pages.withColumn("texts", explode(array(texts))).drop("body")
