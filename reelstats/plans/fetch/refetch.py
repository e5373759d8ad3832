"""Find videos whose detail requests all failed and batch them into retry requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    sort_array,
    when,
)

from reelstats.operators.ranking import add_row_numbers
from reelstats.operators.repeats import deduplicate_by_key
from reelstats.schemas import STRING, struct
from reelstats.sources.pages import parse_body_items
from reelstats.storage.scratch import stage
from reelstats.storage.table_set import replace_table

IDS_PER_REQUEST = 50


def get_request_outcomes(log: DataFrame) -> DataFrame:
    """Return the attempt counts, first successful call and `outcome` per run and requested video.

    A retry may request only a subset of a failed call's ids, so calls are matched per video id. A
    video is 'fetched' if its first attempt returned it and 'recovered' if only a later one did.
    Otherwise it is 'pending' if every attempt failed, or 'unavailable' if a valid response omitted it.
    """
    calls = deduplicate_by_key(log.filter(col("endpoint") == "videos"), "call_id")
    returned_ids = parse_body_items(col("body"), struct(id=STRING))["id"]
    attempts = calls.withColumn("answered", returned_ids).select(
        "run_id",
        "call_id",
        "answered",
        explode(array_distinct(array_compact("request.ids"))).alias("video_id"),
    )
    failure_count = count_if(col("answered").isNull())
    first_success_id = F.min(
        when(array_contains("answered", col("video_id")), col("call_id"))
    )
    return attempts.groupBy("run_id", "video_id").agg(
        count("*").alias("attempts"),
        failure_count.alias("failed_attempts"),
        first_success_id.alias("answer_call_id"),
        when(first_success_id == F.min("call_id"), "fetched")
        .when(first_success_id.isNotNull(), "recovered")
        .when(failure_count == count("*"), "pending")
        .otherwise("unavailable")
        .alias("outcome"),
    )


def plan_refetch(log: DataFrame, destination: str) -> DataFrame:
    """Write each run's pending videos to the `requests` table in batches of fifty, ordered by id.

    Return the result of `get_request_outcomes` with a `batch_no` for each pending video.
    """
    outcomes = stage(get_request_outcomes(log), "request-outcomes")
    is_pending = col("outcome") == "pending"
    pending_videos = add_row_numbers(
        outcomes.filter(is_pending), ["video_id"], "place", groups=["run_id"]
    )
    batch_no = floor(col("place") / IDS_PER_REQUEST) + 1
    batched_videos = pending_videos.withColumn("batch_no", batch_no).drop("place")
    video_ids = sort_array(collect_list("video_id")).alias("ids")
    replace_table(
        batched_videos.groupBy("run_id", "batch_no").agg(video_ids),
        destination,
        "requests",
    )
    return batched_videos.unionByName(
        outcomes.filter(~is_pending), allowMissingColumns=True
    )
