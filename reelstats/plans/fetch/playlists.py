"""Extract video ids from uploads playlists and reconstruct their pagination order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)

from reelstats.functions.measures import zero_if_null
from reelstats.operators.chains import walk_chains
from reelstats.operators.joins import lookup_join, salted_join
from reelstats.sources.pages import parse_playlist_listings
from reelstats.storage.scratch import stage

_PLAYLIST_KEYS = ["run_id", "playlist_id"]
_REQUEST_KEYS = [*_PLAYLIST_KEYS, "token"]


@dataclass(frozen=True)
class Quota:
    """A run's per-playlist limits on first-page ids and total pages. Later pages are used in full."""

    first_page_items: int = 5
    pages: int = 5


def explode_video_ids(playlist_pages: DataFrame) -> DataFrame:
    """Return a (run, playlist, video) row for every listed id, including retries and duplicates."""
    return (
        parse_playlist_listings(playlist_pages)
        .select(*_PLAYLIST_KEYS, explode("video_ids").alias("video_id"))
        .filter(col("video_id").isNotNull())
    )


def get_playlist_videos(playlist_pages: DataFrame) -> DataFrame:
    """Return the distinct videos per run and playlist.

    `listings` exceeds 1 if a video appeared again because the playlist shifted during pagination.
    """
    return (
        _get_latest_responses(playlist_pages)
        .select(*_REQUEST_KEYS, explode("video_ids").alias("video_id"))
        .filter(col("video_id").isNotNull())
        .groupBy(*_PLAYLIST_KEYS, "video_id")
        .agg(
            count("*").alias("listings"),
            bool_or(col("token").isNull()).alias("on_first_page"),
        )
    )


def select_videos_within_quota(playlist_pages: DataFrame, quota: Quota) -> DataFrame:
    """Return the video ids within the quota per run and playlist, numbered in order by `pick_no`.

    Each allowed page takes one join, so the pagination state remains a single small row per
    playlist regardless of playlist length.
    """
    responses = _get_latest_responses(playlist_pages)
    later_pages = responses.filter(col("token").isNotNull())
    pagination_state = responses.filter(col("token").isNull()).select(
        *_PLAYLIST_KEYS,
        col("next_token").alias("token"),
        array("next_token").alias("followed"),
        _tag_ids_with_page(
            F.slice("video_ids", 1, quota.first_page_items), page_no=1
        ).alias("picks"),
    )
    next_token = col("next_token")
    for page_no in range(2, quota.pages + 1):
        pagination_state = pagination_state.join(
            later_pages, _REQUEST_KEYS, "left"
        ).select(
            *_PLAYLIST_KEYS,
            when(~array_contains("followed", next_token), next_token).alias("token"),
            array_append("followed", next_token).alias("followed"),
            concat("picks", _tag_ids_with_page(col("video_ids"), page_no)).alias(
                "picks"
            ),
        )
    return pagination_state.select(
        *_PLAYLIST_KEYS, posexplode("picks").alias("position", "pick")
    ).select(*_PLAYLIST_KEYS, (col("position") + 1).alias("pick_no"), "pick.*")


def _tag_ids_with_page(video_ids: Column, page_no: int) -> Column:
    return transform(
        coalesce(array_compact(video_ids), array()),
        lambda video_id: struct(
            lit(page_no).alias("page_no"), video_id.alias("video_id")
        ),
    )


def compute_quota_coverage(playlist_pages: DataFrame, quota: Quota) -> DataFrame:
    """Count each playlist's listed videos, those within the quota and those skipped on page 1.

    The quota takes only the first items of page 1, so it can miss recent videos as well as old ones.
    """
    video_keys = [*_PLAYLIST_KEYS, "video_id"]
    selected_videos = (
        select_videos_within_quota(playlist_pages, quota)
        .groupBy(*video_keys)
        .agg(lit(True).alias("picked"))
    )
    return (
        get_playlist_videos(playlist_pages)
        .join(selected_videos, video_keys, "left")
        .groupBy(*_PLAYLIST_KEYS)
        .agg(
            count("*").alias("listed_videos"),
            count("picked").alias("picked_videos"),
            count_if(col("on_first_page") & isnull("picked")).alias(
                "missed_on_first_page"
            ),
        )
    )


def trace_pagination(playlist_pages: DataFrame) -> DataFrame:
    """Follow page tokens to find each page's position and its playlist's pagination status.

    `walk_end` is 'complete' if the last page was reached, 'broken' if a token has no matching page,
    'loop' if the tokens form a cycle and 'no_start' if the first page is missing. Unreachable pages
    have a null `page_no`.
    """
    item_count = zero_if_null(array_size("video_ids"))
    links = stage(
        _get_latest_responses(playlist_pages, item_count.alias("weight")), "page-links"
    )
    pages = stage(
        lookup_join(links, walk_chains(links, _PLAYLIST_KEYS), _REQUEST_KEYS, "left"),
        "page-steps",
    )
    # Only the last page has a null next token, and only a cycle produces a duplicate next token.
    reached_count = count("step_no")
    followed_token = when(isnotnull("step_no"), col("next_token"))
    status = (
        when(reached_count == 0, "no_start")
        .when(count(followed_token) < reached_count, "complete")
        .when(count_distinct(followed_token) < reached_count, "loop")
        .otherwise("broken")
    )
    playlist_statuses = pages.groupBy(*_PLAYLIST_KEYS).agg(
        count("*").alias("pages"), status.alias("walk_end")
    )
    return salted_join(
        pages, playlist_statuses, _PLAYLIST_KEYS, weight="pages", spread_by="page_id"
    ).select(
        "page_id",
        *_PLAYLIST_KEYS,
        col("step_no").cast("int").alias("page_no"),
        col("weight_before").alias("items_before"),
        "walk_end",
    )


def _get_latest_responses(
    playlist_pages: DataFrame, payload: Column | str = "video_ids"
) -> DataFrame:
    """Return the latest page per request with its `payload`. Retries supersede earlier responses."""
    response = struct("page_id", col("next_page_token").alias("next_token"), payload)
    return (
        parse_playlist_listings(playlist_pages)
        .groupBy(*_PLAYLIST_KEYS, col("page_token").alias("token"))
        .agg(max_by(response, "page_id").alias("answer"))
        .select(*_REQUEST_KEYS, "answer.*")
    )
