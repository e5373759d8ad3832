"""Test the physical plan properties needed to scale to large inputs."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from reelstats.operators import groups
from reelstats.operators.joins import lookup_join
from reelstats.plans.fetch import queries as fetch
from reelstats.plans.grains import TaggedVideos
from reelstats.plans.history.videos import detect_changes_between_runs
from reelstats.plans.insights import queries as insights
from reelstats.plans.snapshots.cleaning import clean_rows
from reelstats.plans.warehouse.jobs import load_snapshot
from reelstats.plans.warehouse.star import build_star, build_wide_view
from reelstats.schemas import SNAPSHOT_SCHEMA, SNAPSHOT_FEED_SCHEMA
from reelstats.sources.landing import read_table
from reelstats.sources.pages import deduplicate_pages
from tests.helpers import get_executed_plan, rows


@pytest.fixture(autouse=True)
def nothing_counts_as_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def scanned_columns(plan):
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"FileScan \w+ \[(.*?)]", plan)
    ]


def shuffle_keys(plan):
    """Return the partition keys of each executed hash shuffle, in reverse execution order."""
    return re.findall(
        r"- Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_landing):
    plan = get_executed_plan(insights.views_by_day_hour(spark, sample_landing))
    assert scanned_columns(plan) == [{"video_id", "published_at", "view_count"}]
    assert "PushedFilters: [IsNotNull(video_id)]" in plan


@pytest.mark.parametrize(
    "query",
    [
        insights.channel_top_videos,
        insights.channel_least_engaging,
        insights.channel_comment_words,
    ],
)
def test_top_n_queries_apply_group_limit_before_shuffle(spark, sample_landing, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_executed_plan(query(spark, sample_landing))
    )


def test_info_table_is_shuffled_only_for_deduplication(spark, sample_landing):
    star = build_star(clean_rows(read_table(spark, sample_landing, "video_snapshot")))
    plan = get_executed_plan(star["info"])
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "description" not in set().union(*scanned_columns(plan))


def test_only_extra_tags_of_conflicting_video_records_are_reshuffled(
    spark, sample_landing
):
    tagged = TaggedVideos(
        read_table(spark, sample_landing, "video_snapshot"), ["view_count"]
    )
    plan = get_executed_plan(tagged.tags())
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+", "", plan)
    ) == ["video_id, view_count, tag"]


def test_channel_totals_are_rolled_up_after_last_shuffle(spark, sample_landing):
    plan = get_executed_plan(insights.dashboard_filter_totals(spark, sample_landing))
    last_key, _, first_key = shuffle_keys(plan)
    assert (first_key, last_key) == ("video_id", "channel_title")
    assert plan.index("Generate") < plan.index("Exchange")
    assert len(scanned_columns(plan)) == 1 and "Broadcast" not in plan


def test_change_detection_uses_one_shuffle_and_one_sort(spark, sample_landing):
    plan = get_executed_plan(
        detect_changes_between_runs(read_table(spark, sample_landing, "snapshot_feed"))
    )
    assert shuffle_keys(plan) == ["video_id"]
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize(
    ("runs", "shuffles"),
    [(2, ["video_id", "video_id", "video_id, run_id"]), (100, ["video_id"])],
    ids=["copies", "long history"],
)
def test_only_heavily_duplicated_videos_are_preaggregated(
    spark, monkeypatch, runs, shuffles
):
    monkeypatch.setattr(groups, "LIGHT_GROUP_ROWS", 10)
    row_id = col("id")
    video_id = when(row_id < 100, "hot").otherwise(row_id.cast("string"))
    feed = spark.range(200).withColumns({"video_id": video_id, "run_id": row_id % runs})
    assert (
        shuffle_keys(
            get_executed_plan(
                detect_changes_between_runs(feed.to(SNAPSHOT_FEED_SCHEMA))
            )
        )
        == shuffles
    )


def test_only_duplicate_page_bodies_are_shuffled(spark, sample_landing):
    plan = get_executed_plan(
        deduplicate_pages(read_table(spark, sample_landing, "video_pages"))
    )
    unique_plan, duplicate_plan = plan.split("LeftAnti")
    assert "Exchange hashpartitioning" not in unique_plan
    assert duplicate_plan.count("Exchange hashpartitioning") == 1
    assert duplicate_plan.index("Exchange hashpartitioning") < duplicate_plan.index(
        "LeftSemi"
    )


def test_json_body_is_parsed_once_per_scan_without_python_udfs(spark, sample_landing):
    plan = get_executed_plan(fetch.video_features(spark, sample_landing))
    body_scans = sum("body" in columns for columns in scanned_columns(plan))
    assert sum("from_json" in node for node in plan.splitlines()) == body_scans
    assert "Python" not in plan


@pytest.mark.parametrize(
    "variants",
    [
        {"title": 60_000},
        {"description": 60_000},
        {"title": 40, "description": 40, "view_count": 40},
    ],
    ids=["info", "description", "product"],
)
def test_wide_view_distributes_hot_key_across_partitions(
    spark, tmp_path, settings, variants
):
    settings({"spark.sql.shuffle.partitions": "32"})
    constant_cols = {
        "video_id": lit("hot"),
        "definition": lit("hd"),
        "caption": lit(True),
    }
    varying_cols = {name: col("id") % count for name, count in variants.items()}
    snapshot = (
        spark.range(max(variants.values()))
        .withColumns(constant_cols | varying_cols)
        .to(SNAPSHOT_SCHEMA)
    )
    wide_df = build_wide_view(load_snapshot(snapshot, str(tmp_path)).read_all())
    result = wide_df.withColumn("task", spark_partition_id()).toArrow()
    assert (
        len(set(rows(result, *variants))) == len(result) == math.prod(variants.values())
    )
    assert max(Counter(rows(result, "task")).values()) < 0.3 * len(result)


def test_lookup_join_to_own_aggregate_uses_adaptive_skew_join(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        }
    )
    key = when(col("id") % 3 == 0, col("id"))
    facts = spark.range(30_000, numPartitions=8).withColumn("key", key)
    assert "skew=true" in get_executed_plan(
        lookup_join(facts, facts.groupBy("key").count(), ["key"])
    )
