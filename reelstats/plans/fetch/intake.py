"""Ingest a fetcher's call log and CSV snapshots into a landing directory.

The fetcher does not need to parse responses. It logs each call with the fields of
`schemas.API_CALL_SCHEMA` and the raw response body.
"""

from __future__ import annotations

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    get_json_object,
    isnull,
    length,
    lit,
    map_from_arrays,
    when,
)

from reelstats.operators.joins import stage_lookup
from reelstats.operators.repeats import deduplicate_by_key
from reelstats.schemas import (
    CHANNEL_ITEM_SCHEMA,
    LANDING_TABLE_SCHEMAS,
    PLAYLIST_ITEM_SCHEMA,
)
from reelstats.sources.landing import append_table, has_table, read_table
from reelstats.sources.pages import parse_body_items
from reelstats.sources.snapshot_csv import read_snapshot
from reelstats.storage.scratch import scratch_scope, stage

logger = logging.getLogger(__name__)

# Target table for each endpoint's responses.
PAGE_TABLES = {
    "channels": "channel_pages",
    "playlistItems": "playlist_pages",
    "videos": "video_pages",
    "commentThreads": "comment_pages",
}
REJECTED_CALLS_TABLE = "rejected_calls"


class CallCount(NamedTuple):
    """Call count for one endpoint (None if unknown) and rejection reason (None if accepted)."""

    endpoint: str | None
    reason: str | None
    calls: int


def land_calls(call_log: DataFrame, landing: str) -> list[CallCount]:
    """Append each call in a stored log to its page table, or to `rejected_calls` with a `reason`.

    Video and comment responses keep their body even on failure, so that failures can be reported.
    A failed channel or playlist call is rejected as 'unreadable', because it must not supersede a
    valid response. A call is 'incomplete' if its request lacks the required playlist or video id.
    Rows missing a call id, run id or timestamp are counted as 'unidentified' but not written.

    The load is idempotent: calls already in the target table are skipped, so a partially failed
    job can be completed by rerunning it.
    """
    spark = call_log.sparkSession
    with scratch_scope(spark):
        calls = stage(_classify_calls(deduplicate_by_key(call_log, "call_id")), "calls")
        reason = col("reason")
        for endpoint, table_name in PAGE_TABLES.items():
            pages = calls.filter(reason.isNull() & (col("endpoint") == endpoint))
            renames = {"call_id": "page_id", f"{table_name}_items": "page_items"}
            _append_new_rows(
                pages.select("*", "request.*").withColumnsRenamed(renames),
                landing,
                table_name,
            )
        _append_new_rows(
            calls.filter(reason != "unidentified"), landing, REJECTED_CALLS_TABLE
        )

        known_endpoint = when(col("endpoint").isin(*PAGE_TABLES), col("endpoint"))
        count_rows = calls.groupBy(known_endpoint, reason).count().collect()
    counts = sorted((CallCount(*row) for row in count_rows), key=str)
    logger.info("landed calls in %s: %s", landing, counts)
    return counts


def read_landed_calls(spark: SparkSession, landing: str) -> DataFrame:
    """Return each ingested call with its `page_table` and page details or rejection `reason`."""
    response_columns = ["http_status", length("body").alias("body_length")]
    content_details = col("page_items.content_details")
    columns_by_table = {
        "playlist_pages": [
            "playlist_id",
            "page_token",
            "next_page_token",
            content_details["video_id"].alias("item_ids"),
        ],
        "comment_pages": ["video_id", *response_columns],
        "video_pages": response_columns,
        "channel_pages": [
            content_details["related_playlists"]["uploads"].alias("item_ids")
        ],
    }
    page_dfs = [
        read_table(spark, landing, table_name).select(
            col("page_id").alias("call_id"),
            "run_id",
            lit(table_name).alias("page_table"),
            *columns,
        )
        for table_name, columns in columns_by_table.items()
    ]
    table_by_endpoint = map_from_arrays(
        lit([*PAGE_TABLES]), lit([*PAGE_TABLES.values()])
    )
    rejected_calls = read_table(spark, landing, REJECTED_CALLS_TABLE).select(
        "call_id",
        "run_id",
        table_by_endpoint[col("endpoint")].alias("page_table"),
        "reason",
    )
    calls = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        page_dfs,
        rejected_calls,
    )
    id_and_token_columns = ["playlist_id", "page_token", "video_id", "next_page_token"]
    return calls.select(
        *rejected_calls.columns,
        *id_and_token_columns,
        "http_status",
        "body_length",
        "item_ids",
    )


def _classify_calls(calls: DataFrame) -> DataFrame:
    """Parse channel and playlist responses and add a rejection `reason` to invalid calls."""

    def is_endpoint(endpoint: str) -> Column:
        return col("endpoint").eqNullSafe(endpoint)

    parsed_columns = {}
    for endpoint, item_schema in (
        ("channels", CHANNEL_ITEM_SCHEMA),
        ("playlistItems", PLAYLIST_ITEM_SCHEMA),
    ):
        table_name = PAGE_TABLES[endpoint]
        # Structs are cast by position, which renames their fields to snake_case.
        items = parse_body_items(col("body"), item_schema).cast(
            LANDING_TABLE_SCHEMAS[table_name]["page_items"].dataType
        )
        parsed_columns[f"{table_name}_items"] = when(is_endpoint(endpoint), items)

    reason = (
        when(isnull("call_id") | isnull("run_id") | isnull("landed_at"), "unidentified")
        .when(
            is_endpoint("playlistItems") & isnull("request.playlist_id"), "incomplete"
        )
        .when(is_endpoint("commentThreads") & isnull("request.video_id"), "incomplete")
        .when(is_endpoint("channels") & isnull("channel_pages_items"), "unreadable")
        .when(
            is_endpoint("playlistItems") & isnull("playlist_pages_items"), "unreadable"
        )
        .when(col("endpoint").isin(*PAGE_TABLES), None)
        .otherwise("unknown_endpoint")
    )
    next_token = when(
        is_endpoint("playlistItems"), get_json_object("body", "$.nextPageToken")
    )
    return calls.withColumns(parsed_columns).withColumns(
        {"reason": reason, "next_page_token": next_token}
    )


def _append_new_rows(df: DataFrame, landing: str, table_name: str) -> None:
    """Append the rows whose key (the table's first column) is not already in the table."""
    spark = df.sparkSession
    key = LANDING_TABLE_SCHEMAS[table_name].names[0]
    if has_table(spark, landing, table_name):
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        # Ids increase over time, so min/max file statistics let the scan skip nearly all older logs.
        existing_rows = read_table(spark, landing, table_name).filter(
            col(key).between(min_key, max_key)
        )
        new_keys = stage_lookup(
            df.select(key).join(existing_rows, key, "left_anti"), "new-calls"
        )
        if not new_keys.row_count:
            return
        df = df.join(new_keys.join_side, key, "left_semi")
    append_table(df, landing, table_name)


def land_snapshot(
    spark: SparkSession, snapshot_dir: str, landing: str, run_id: int
) -> None:
    """Append the CSV snapshot in `snapshot_dir` to the snapshot feed, tagged with `run_id`."""
    audit_columns = {"run_id": lit(run_id), "landed_at": current_timestamp()}
    append_table(
        read_snapshot(spark, snapshot_dir).withColumns(audit_columns),
        landing,
        "snapshot_feed",
    )
