"""Test every SQL-expressible query against its reference SQL on sample, messy and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelstats.operators import chains, groups, joins, pairs, products
from reelstats.plans.fetch import queries as fetch
from reelstats.plans.fetch import sql as fetch_sql
from reelstats.plans.history import queries as history
from reelstats.plans.history import sql as history_sql
from reelstats.plans.insights import queries as insights
from reelstats.plans.insights import sql as insights_sql
from reelstats.plans.snapshots import queries as snapshots
from reelstats.plans.snapshots import sql as snapshots_sql
from reelstats.plans.warehouse import queries as warehouse
from reelstats.plans.warehouse import sql as warehouse_sql
from reelstats.streaming import queries as streaming
from reelstats.streaming import sql as streaming_sql
from tests.helpers import assert_matches_sql

REFERENCE_SQL = {
    fetch.call_log_landing: fetch_sql.LANDED_CALLS,
    fetch.detail_refetch_job: fetch_sql.REFETCH_PLAN,
    fetch.fetch_snapshot_job: fetch_sql.FETCHED_SNAPSHOT,
    fetch.fetch_quota_snapshot_job: fetch_sql.FETCHED_QUOTA_SNAPSHOT,
    fetch.fetch_comments_job: fetch_sql.COMMENT_SAMPLE,
    fetch.fetch_run_report: fetch_sql.RUN_PROGRESS,
    fetch.api_call_failures: fetch_sql.CALL_FAILURES,
    fetch.channel_stats: fetch_sql.CHANNEL_STATS,
    fetch.channel_uploads_playlist: fetch_sql.WORK_LIST,
    fetch.playlist_video_ids: fetch_sql.PLAYLIST_VIDEOS,
    fetch.playlist_quota_ids: fetch_sql.QUOTA_SELECTION,
    fetch.playlist_quota_coverage: fetch_sql.QUOTA_COVERAGE,
    fetch.playlist_page_walk: fetch_sql.PAGINATION_STATUS,
    fetch.video_details: fetch_sql.VIDEO_DETAILS,
    fetch.video_features: fetch_sql.VIDEO_FEATURES,
    fetch.listed_video_lookup: fetch_sql.LISTED_VIDEOS,
    fetch.video_comment_lists: fetch_sql.COMMENT_LISTS,
    fetch.video_item_quarantine: fetch_sql.ITEM_VALIDATION_ERRORS,
    snapshots.snapshot_csv_read: snapshots_sql.CSV_SNAPSHOT,
    snapshots.snapshot_csv_rejects: snapshots_sql.CSV_REJECTS,
    snapshots.snapshot_csv_export: snapshots_sql.EXPORTED_SNAPSHOT,
    snapshots.snapshot_archive_append: snapshots_sql.ARCHIVE_INVENTORY,
    snapshots.snapshot_clean: snapshots_sql.CLEAN_SNAPSHOT,
    snapshots.snapshot_column_profile: snapshots_sql.COLUMN_PROFILE,
    snapshots.duplicate_video_audit: snapshots_sql.DUPLICATE_VIDEOS,
    snapshots.derived_column_repair: snapshots_sql.REPAIRED_ROWS,
    warehouse.star_load_job: warehouse_sql.LOADED_TABLE_SIZES,
    warehouse.pages_to_star_job: warehouse_sql.COUNTS_FROM_PAGES,
    warehouse.star_info: warehouse_sql.INFO_TABLE,
    warehouse.star_info_with_unknowns: warehouse_sql.INFO_TABLE_WITH_UNKNOWNS,
    warehouse.star_dimensions: warehouse_sql.DIMENSION_USAGE,
    warehouse.star_description: warehouse_sql.DESCRIPTION_TABLE,
    warehouse.star_count: warehouse_sql.COUNT_TABLE,
    warehouse.star_publish_info: warehouse_sql.PUBLISH_INFO_TABLE,
    warehouse.star_reassembly: warehouse_sql.WIDE_VIEW,
    warehouse.star_join_fanout: warehouse_sql.JOIN_FANOUT,
    warehouse.star_lost_videos: warehouse_sql.LOST_VIDEOS,
    warehouse.video_surrogate_keys: warehouse_sql.VIDEO_KEYS,
    warehouse.channel_keys_incremental: warehouse_sql.CHANNEL_KEYS,
    insights.dashboard_refresh_job: insights_sql.SCORECARD,
    insights.dashboard_filter_totals: insights_sql.FILTER_TOTALS,
    insights.channel_avg_views: insights_sql.AVERAGE_VIEWS,
    insights.channel_top_videos: insights_sql.TOP_VIDEOS,
    insights.channel_least_engaging: insights_sql.LEAST_ENGAGING,
    insights.channel_breakout_videos: insights_sql.BREAKOUT_VIDEOS,
    insights.channel_reach: insights_sql.CHANNEL_REACH,
    insights.video_view_ranking: insights_sql.VIEW_RANKING,
    insights.views_by_day_hour: insights_sql.VIEWS_BY_SLOT,
    insights.peak_publish_slots: insights_sql.PEAK_SLOTS,
    insights.channel_favorite_day: insights_sql.FAVORITE_DAYS,
    insights.channel_release_slot: insights_sql.RELEASE_SLOTS,
    insights.channel_upload_cadence: insights_sql.UPLOAD_CADENCE,
    insights.channel_monthly_trend: insights_sql.MONTHLY_TREND,
    insights.content_type_engagement: insights_sql.ENGAGEMENT_BY_TYPE,
    insights.duration_band_engagement: insights_sql.ENGAGEMENT_BY_DURATION,
    insights.feature_correlations: insights_sql.CORRELATIONS,
    insights.tag_performance: insights_sql.TAG_PERFORMANCE,
    insights.channel_best_tags: insights_sql.BEST_TAGS,
    insights.tag_pair_performance: insights_sql.TAG_PAIRS,
    insights.channel_comment_words: insights_sql.COMMENT_WORDS,
    history.video_state_upsert: history_sql.VIDEO_STATE,
    history.snapshot_changes: history_sql.CHANGES_BETWEEN_RUNS,
    history.video_view_growth: history_sql.VIEW_GROWTH,
    history.video_title_history: history_sql.TITLE_HISTORY,
    history.channel_growth: history_sql.CHANNEL_GROWTH,
    history.channel_name_groups: history_sql.CHANNEL_ALIAS_GROUPS,
    history.refresh_schedule_audit: history_sql.SCHEDULE_AUDIT,
    history.snapshot_health_report: history_sql.SNAPSHOT_HEALTH,
    streaming.scheduled_refresh_stream: streaming_sql.LATEST_COUNT_TABLE,
    streaming.video_pages_stream: streaming_sql.LATEST_VIDEO_DETAILS,
    streaming.channel_views_stream: streaming_sql.CHANNEL_VIEW_SERIES,
    streaming.trending_videos_stream: streaming_sql.TRENDING_VIDEOS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(
    spark, sample_landing, messy_landing, empty_landing, query
):
    def compare(landing):
        try:
            assert_matches_sql(query(spark, landing), REFERENCE_SQL[query], landing)
        except Exception as error:
            error.add_note(f"on the tables in {landing}")
            raise

    # Small jobs leave most cores idle, so run the three comparisons concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(compare, [sample_landing, messy_landing, empty_landing]))


SIZE_AWARE_QUERIES = [
    fetch.call_log_landing,
    fetch.detail_refetch_job,
    fetch.fetch_snapshot_job,
    fetch.channel_uploads_playlist,
    fetch.playlist_page_walk,
    snapshots.duplicate_video_audit,
    warehouse.star_info,
    warehouse.star_reassembly,
    insights.channel_avg_views,
    insights.channel_breakout_videos,
    insights.channel_upload_cadence,
    insights.duration_band_engagement,
    insights.tag_pair_performance,
    insights.video_view_ranking,
    history.snapshot_changes,
    history.channel_name_groups,
]


@pytest.mark.parametrize("query", SIZE_AWARE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_large_input_code_paths(
    spark, messy_landing, settings, monkeypatch, query
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "SMALL_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(groups, "LIGHT_GROUP_ROWS", 2)
    monkeypatch.setattr(chains, "SHORT_CHAIN_LINKS", 2)
    monkeypatch.setattr(pairs, "BLOCK_ITEMS", 2)
    monkeypatch.setattr(products, "ROWS_PER_CELL", 3)
    assert_matches_sql(query(spark, messy_landing), REFERENCE_SQL[query], messy_landing)
