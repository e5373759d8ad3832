"""Parse and validate fetched videos and derive their features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    length,
    lit,
    struct,
    when,
)

from reelstats.functions.measures import per_thousand, zero_if_null
from reelstats.functions.parsing import (
    page_time_to_snapshot_time,
    parse_duration,
    parse_flag,
    parse_number,
    parse_page_time,
)
from reelstats.functions.text import format_tags
from reelstats.functions.times import local_day_name
from reelstats.plans.fetch.playlists import explode_video_ids
from reelstats.sources.pages import VIDEO_FIELDS, parse_video_items

COUNT_COLUMNS = ("view_count", "like_count", "favourite_count", "comment_count")
REQUIRED_FIELDS = ("video_id", "title", "published_at", "duration")

_PARSERS = {
    **dict.fromkeys(COUNT_COLUMNS, parse_number),
    "published_at": parse_page_time,
    "duration": parse_duration,
    "caption": parse_flag,
}
_JSON_KEYS = {
    "video_id": "id",
    **{name: key for name, (_, key) in VIDEO_FIELDS.items()},
}


def with_features(items: DataFrame) -> DataFrame:
    """Parse the counts and caption flag of video items, and add six derived feature columns.

    Nothing is imputed: features that depend on a missing or unparseable value are null. The one
    exception is `tags_count`, which defaults to 0 because the API omits empty lists.
    """
    parsed = items.withColumns(
        {name: _PARSERS[name](col(name)) for name in (*COUNT_COLUMNS, "caption")}
    )
    published_at = col("published_at")
    views = col("view_count")
    return parsed.withColumns(
        {
            "publish_day_name": local_day_name(
                published_at, parse_page_time(published_at)
            ),
            "duration_secs": parse_duration(col("duration")),
            "tags_count": zero_if_null(array_size("tags")),
            "like_ratio": per_thousand(col("like_count"), views),
            "comment_ratio": per_thousand(col("comment_count"), views),
            "title_length": length("title"),
        }
    )


def to_snapshot_rows(items: DataFrame) -> DataFrame:
    """Add features to video items and convert their values to the snapshot format.

    `unreadable_values` counts each item's non-null values that failed to parse.
    """
    snapshot = with_features(
        items.withColumn("given", _count_non_null(*_PARSERS))
    ).withColumns(
        {
            "published_at": page_time_to_snapshot_time(col("published_at")),
            "tags": format_tags(col("tags")),
        }
    )
    parsed_count = _count_non_null(
        *COUNT_COLUMNS, "published_at", "duration_secs", "caption"
    )
    return snapshot.withColumn("unreadable_values", col("given") - parsed_count).drop(
        "given"
    )


def _count_non_null(*columns: str) -> Column:
    return sum(col(name).isNotNull().cast("int") for name in columns)


def get_item_validation_errors() -> Column:
    """Return a video item's errors as an array of (`field_name`, `problem`, `raw_value`)."""
    checks = [
        *[(name, "missing", col(name).isNull()) for name in REQUIRED_FIELDS],
        *[(name, "unreadable", _is_unparseable(name)) for name in _PARSERS],
    ]
    errors = [
        when(
            is_invalid,
            struct(
                lit(_JSON_KEYS[name]).alias("field_name"),
                lit(error_type).alias("problem"),
                col(name).alias("raw_value"),
            ),
        )
        for name, error_type, is_invalid in checks
    ]
    return array_compact(array(*errors))


def _is_unparseable(name: str) -> Column:
    return col(name).isNotNull() & _PARSERS[name](col(name)).isNull()


def reconcile_listed_videos(
    playlist_pages: DataFrame, video_pages: DataFrame
) -> DataFrame:
    """Reconcile each run's playlist listings with its fetched video details.

    A video's `outcome` is 'found' (in both), 'missing' (listed only) or 'unlisted' (details only).
    """
    join_keys = ["run_id", "video_id"]
    listings = (
        explode_video_ids(playlist_pages)
        .groupBy(*join_keys)
        .agg(F.min("playlist_id").alias("playlist_id"))
    )
    latest_details = (
        parse_video_items(video_pages, ["title", "view_count"])
        .filter(col("video_id").isNotNull())
        .groupBy(*join_keys)
        .agg(F.max(struct("page_id", "item_no", "title", "view_count")).alias("last"))
    )
    return listings.join(latest_details, join_keys, "full").select(
        *join_keys,
        when(col("last").isNull(), "missing")
        .when(col("playlist_id").isNull(), "unlisted")
        .otherwise("found")
        .alias("outcome"),
        "playlist_id",
        "last.title",
        parse_number(col("last.view_count")).alias("view_count"),
    )
