"""Test null handling, tie-breaking and boundary conditions of each report on small datasets."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pytest import approx

from reelstats.operators import groups, joins
from reelstats.plans.fetch import queries as fetch
from reelstats.plans.history import queries as history
from reelstats.plans.insights import queries as insights
from reelstats.plans.snapshots import queries as snapshots
from reelstats.plans.warehouse import queries as warehouse

MONDAY_10_AM = "2024-01-01 10:00:00Z"
START_TIME = datetime(2024, 6, 2, 23, tzinfo=UTC)


def test_avg_views_ignores_missing_counts_and_ranks_ties_equally(report):
    assert report(
        insights.channel_avg_views,
        "video_id channel_title view_count",
        *[("a", "A", 0.0), ("b", "A", 5.0), ("b", "A", 20.0), ("b", "A", math.inf)],
        *[("c", "A", None), ("d", None, 10.0), ("e", "a", 1.0), ("f", "B", math.nan)],
        (None, "B", 7.0),
    ) == [
        (None, 1, 1, 10, 1),
        ("A", 3, 2, 10, 1),
        ("B", 1, 0, None, None),
        ("a", 1, 1, 1, 3),
    ]


def test_top_videos_limits_to_five_and_breaks_ties_by_video_id(report):
    views = [("A", 1.0)] * 5 + [("A", 2.0), ("A", None), (None, 0.0), ("B", None)]
    top_videos = report(insights.channel_top_videos, "channel_title view_count", *views)
    assert [row[:3] for row in top_videos] == [
        (None, 1, "v7"),
        *[
            ("A", rank, f"v{index}")
            for rank, index in enumerate([5, 0, 1, 2, 3], start=1)
        ],
    ]


def test_least_engaging_requires_views_and_treats_null_likes_as_zero(report):
    counts = [
        (500.0, 1.0, 2.0),
        (1000.0, None, 6.0),
        (9.0, None, None),
        (0.0, 1.0, 1.0),
    ]
    least_engaging = report(
        insights.channel_least_engaging,
        "view_count like_count comment_count",
        *counts,
        (None, 0.0, 0.0),
    )
    assert [(row[1], row[2], row[5]) for row in least_engaging] == [
        (1, "v2", 0),
        (2, "v0", 6),
        (3, "v1", 6),
    ]


def test_views_by_day_hour_uses_latest_valid_timestamp_in_utc(report):
    assert report(
        insights.views_by_day_hour,
        "video_id published_at view_count",
        *[("a", "2024-01-01 02:00:00+05:30", None), ("b", "2024-01-01 10:59:59Z", 4.0)],
        *[
            ("c", "2020-05-05 05:00:00Z", None),
            ("c", MONDAY_10_AM, None),
            ("c", "junk", None),
        ],
        ("d", "2023-02-30 10:00:00Z", 9.0),
    ) == [("Monday", 10, 2, 4), ("Sunday", 20, 1, None)]


def test_favorite_day_breaks_ties_by_day_name(report):
    days = [
        ("A", "Monday"),
        ("A", "Friday"),
        ("A", None),
        (None, "monday"),
        ("B", None),
    ]
    assert report(
        insights.channel_favorite_day, "channel_title publish_day_name", *days
    ) == [
        (None, "monday", 1, 1),
        ("A", "Friday", 1, 0.5),
    ]


def test_content_type_engagement_preserves_nulls_and_case_and_weights_by_views(report):
    assert report(
        insights.content_type_engagement,
        "definition caption view_count like_count",
        *[("hd", True, 100.0, 10.0), ("hd", True, 900.0, 0.0), ("hd", False, 0.0, 1.0)],
        ("HD", None, 10.0, None),
    ) == [("HD", None, 1, 10, 0, 0), ("hd", True, 2, 500, 50, 10)]


def test_peak_slots_limits_to_ten_and_has_null_lift_for_zero_views(report):
    videos = [
        (f"2024-01-0{day} {hour:02}:00:00Z", 0.0) for day in (1, 5) for hour in range(6)
    ]
    peak_slots = report(insights.peak_publish_slots, "published_at view_count", *videos)
    expected_slots = [("Friday", hour) for hour in range(6)] + [
        ("Monday", hour) for hour in range(4)
    ]
    assert peak_slots == [
        (rank, *slot, 1, 0, None) for rank, slot in enumerate(expected_slots, start=1)
    ]


def test_release_slot_requires_three_videos_and_breaks_near_ties_by_day_name(report):
    assert report(
        insights.channel_release_slot,
        "channel_title published_at view_count like_count",
        *[("A", MONDAY_10_AM, 1000.0, 1.0000001)] * 3,
        *[("A", "2024-01-05 23:00:00Z", 1000.0, 1.0)] * 3,
        *[("A", "2024-01-02 10:00:00Z", 1000.0, 9.0), ("B", MONDAY_10_AM, 1000.0, 9.0)]
        * 2,
    ) == [("A", "Friday", 23, 3, 1, approx(3))]


@pytest.mark.parametrize(
    ("views", "ranks"),
    [
        ([4.0, 4.0, 2.0, 0.0, None], [(1, 0.8), (1, 0.8), (3, 1), (4, 1)]),
        ([0.0], [(1, None)]),
    ],
)
def test_tied_videos_have_same_rank_and_cumulative_share(report, views, ranks):
    ranking = report(insights.video_view_ranking, "view_count", *zip(views))
    assert [row[3:] for row in ranking] == ranks


def test_duration_bands_include_their_upper_bound(report):
    durations = [None, 0.0, 60.0, 60.5, 240.0, 1200.0, 3600.0, 3600.5]
    videos = [
        (duration, 10.0 * views) for views, duration in enumerate(durations, start=1)
    ]
    bands = report(
        insights.duration_band_engagement, "duration_secs view_count", *videos
    )
    assert [(band, count, median) for band, count, _, median, _ in bands] == [
        ("clip", 1, 30),
        ("long", 1, 70),
        ("medium", 1, 60),
        ("short", 2, 45),
        ("unknown", 2, 15),
        ("very_long", 1, 80),
    ]


@pytest.mark.parametrize(
    ("videos", "likes_and_views", "tags_and_views"),
    [
        ([(1.0, 0, 3.0), (2.0, 0, 2.0), (3.0, 0, 1.0)], (3, approx(-1)), (3, None)),
        (
            [(0.1, 1, 1), (0.1, 3, 2), (None, 2, 3), (7.0, 9, None)],
            (2, None),
            (3, approx(0.5)),
        ),
        ([(1.0, 1, 1.0)], (1, None), (1, None)),
        ([], (0, None), (0, None)),
    ],
    ids=["constant measure", "constant within a pair", "one video", "no videos"],
)
def test_correlation_is_null_unless_both_measures_vary(
    report, videos, likes_and_views, tags_and_views
):
    result = report(
        insights.feature_correlations, "like_count tags_count view_count", *videos
    )
    stats_by_pair = {row[:2]: row[2:] for row in result}
    assert len(stats_by_pair) == 15
    assert stats_by_pair["like_count", "view_count"] == likes_and_views
    assert stats_by_pair["tags_count", "view_count"] == tags_and_views


def test_tag_performance_merges_and_deduplicates_tags_per_video(report):
    assert report(
        insights.tag_performance,
        "video_id channel_title tags view_count",
        *[("a", "A", "['X ', 'x', '']", 10.0), ("a", "A", "['c, d', 'x']", 10.0)],
        *[("b", None, "['x', 'y']", None), ("c", "C", None, 1.0)],
    ) == [("c, d", 1, 1, 10, 0), ("x", 2, 1, 10, 0), ("y", 1, 0, None, None)]


def test_tag_pair_requires_five_videos(report):
    tag_lists = ["['b', 'a', 'c']"] * 4 + ["['A', 'B']", "['a']", "['d']", "[]"]
    assert report(insights.tag_pair_performance, "tags", *zip(tag_lists)) == [
        ("a", "b", 5, approx(5 * 7 / (6 * 5)), None)
    ]


def test_best_tags_require_three_videos_and_have_null_lift_for_zero_engagement(report):
    assert report(
        insights.channel_best_tags,
        "channel_title tags view_count like_count",
        *[("A", "['d', 'c', 'b', 'a']", 1000.0, 2.0), ("B", "['a']", 1000.0, 0.0)] * 3,
        *[
            ("A", "['rare']", 1000.0, 9.0),
            ("A", "['rare']", 1000.0, 9.0),
            ("A", None, 1000.0, 0.0),
        ],
    ) == [
        *[("A", rank, tag, 3, 2, 0.5) for rank, tag in enumerate("abc", 1)],
        ("B", 1, "a", 3, 0, None),
    ]


def test_upload_gap_is_zero_for_equal_timestamps_and_null_for_single_upload(report):
    upload_times = ["10:00", "10:00", "10:30", "12:00", "18:00"]
    uploads = [("A", f"2024-01-01 {upload_time}:00Z") for upload_time in upload_times]
    cadence = report(
        insights.channel_upload_cadence,
        "channel_title published_at",
        *uploads,
        (None, MONDAY_10_AM),
    )
    gaps = [row[:2] + row[4:] for row in cadence]
    assert gaps == [(None, 1, None, None, None), ("A", 5, 2, 1, 6)]


def test_moving_average_spans_three_calendar_months_including_empty_months(report):
    monthly_views = [
        ("2023-11", 8.0),
        ("2024-01", 2.0),
        ("2024-02", None),
        ("2024-05", None),
    ]
    videos = [(f"{month}-15 10:00:00Z", views) for month, views in monthly_views]
    assert report(
        insights.channel_monthly_trend, "published_at view_count", *videos
    ) == [
        (None, date(2023, 11, 1), 1, 1, 8, 8),
        (None, date(2024, 1, 1), 1, 2, 2, 5),
        (None, date(2024, 2, 1), 1, 3, None, 2),
        (None, date(2024, 5, 1), 1, 4, None, None),
    ]


def test_breakout_requires_ten_times_a_positive_channel_median(report):
    views_by_channel = {
        "A": [1.0, 1.0, 2.0, 4.0, 29.0, 30.0],
        "B": [0.0, 0.0, 5.0],
        None: [1.0, 1.0, 99.0],
    }
    videos = [
        (channel, count)
        for channel, counts in views_by_channel.items()
        for count in counts
    ]
    assert report(
        insights.channel_breakout_videos, "channel_title view_count", *videos
    ) == [("v5", "A", None, 30, 3, 10)]


def test_channel_reach_uses_first_item_of_latest_run_and_avoids_division_by_zero(
    report, table
):
    def make_channel_item(subscriber_count, video_count):
        counts = {"subscriber_count": subscriber_count, "video_count": video_count}
        return {"snippet": {"title": "A"}, "statistics": counts}

    pages = (1, 1, [make_channel_item("5", "5")]), (
        2,
        2,
        [make_channel_item("0", "1"), make_channel_item("7", "7")],
    )
    table("channel_pages", "page_id run_id page_items", *pages)
    videos = ("A", 10.0), ("A", None), ("B", 1.0)
    assert report(insights.channel_reach, "channel_title view_count", *videos) == [
        ("A", 2, 10, 0, 1, None, 2),
        ("B", 1, 1, None, None, None, None),
    ]


def test_filter_totals_distinguish_null_values_from_rollup_nulls(report):
    totals = report(
        insights.dashboard_filter_totals, "channel_title view_count", (None, None)
    )
    assert totals == [(level, *[None] * 4, 1, None, None, 0, 0) for level in range(16)]


def test_filter_totals_count_each_video_once_per_grouping_level(report):
    totals = report(
        insights.dashboard_filter_totals,
        "video_id channel_title definition caption publish_day_name view_count like_count",
        *[("a", "A", "hd", True, "Monday", 10.0, 1.0)] * 2,
        ("a", "A", "hd", False, "Monday", math.inf, 2.0),
        ("b", "A", None, True, "Friday", math.nan, None),
        ("c", None, "hd", None, "Monday", 20.0, 4.0),
        (None, "A", "hd", True, "Monday", 99.0, 9.0),
    )

    def get_level_rows(level):
        return [row[1:] for row in totals if row[0] == level]

    assert [sum(row[4] for row in get_level_rows(level)) for level in range(16)] == [
        3
    ] * 16
    assert get_level_rows(3) == [
        (None, "hd", None, None, 1, 20, 20, 4, 0),
        ("A", None, None, None, 1, None, None, 0, 0),
        ("A", "hd", None, None, 1, 10, 10, 2, 0),
    ]
    assert get_level_rows(5) == [
        (*[None] * 4, 1, 20, 20, 4, 0),
        ("A", None, True, None, 2, 10, 10, 2, 0),
    ]
    assert get_level_rows(14) == [
        (None, None, None, "Friday", 1, None, None, 0, 0),
        (None, None, None, "Monday", 2, 30, 15, 6, 0),
    ]
    assert get_level_rows(15) == [(*[None] * 4, 3, 30, 15, 6, 0)]


def test_filter_totals_without_videos_have_no_grand_total(report):
    assert (
        report(insights.dashboard_filter_totals, "video_id view_count", (None, 1.0))
        == []
    )


def test_videos_missing_a_dimension_are_dropped_or_mapped_to_null_member(report, table):
    table(
        "video_snapshot",
        "video_id definition caption",
        *[("a", "hd", None), ("b", None, True), ("c", None, None), ("d", "hd", None)],
        *[("d", None, True), ("e", "hd", True)],
    )
    assert [row[:2] for row in report(warehouse.star_lost_videos)] == [
        ("a", "no_caption"),
        ("b", "no_definition"),
        ("c", "neither"),
        ("d", "split"),
    ]
    assert [
        (row[0], *row[3:5]) for row in report(warehouse.star_info_with_unknowns)
    ] == [
        *[("a", 1, 0), ("b", 0, 1), ("c", 0, 0)],
        *[("d", 0, 1), ("d", 1, 0), ("e", 1, 1)],
    ]


def test_join_fanout_matches_denormalized_row_count(report, table):
    table(
        "video_snapshot",
        "video_id definition caption title view_count",
        *[
            ("a", "hd", True, "x", 1.0),
            ("a", "hd", True, "y", 2.0),
            ("a", "hd", True, "y", 3.0),
        ],
        *[("lost", "hd", None, "x", 1.0), ("lost", "hd", None, "y", 2.0)],
        *[("once", "hd", True, "x", 1.0)] * 2,
    )
    assert report(warehouse.star_join_fanout) == [("a", 2, 1, 3, 1, 6)]
    assert [row[0] for row in report(warehouse.star_reassembly)] == ["a"] * 6 + ["once"]


def test_duplicate_audit_compares_cleaned_values(report):
    assert report(
        snapshots.duplicate_video_audit,
        "video_id description view_count like_count",
        *[("a", "", 1.0, None), ("a", None, 1.0, math.nan), ("c", "x", 1.0, 1.0)],
        *[("b", "x", None, 1.0), ("b", "X", math.nan, 1.0)],
    ) == [("a", 2, 1, ""), ("b", 2, 2, "description,view_count")]


def test_playlist_quota_covers_five_items_of_first_page_and_four_more_pages(
    report, table
):
    def make_page(page_id):
        items = [
            {"content_details": {"video_id": f"{page_id}-{position}"}}
            for position in range(7)
        ]
        return (
            page_id,
            1,
            "list",
            str(page_id) if page_id else None,
            str(page_id + 1),
            items,
        )

    columns = "page_id run_id playlist_id page_token next_page_token page_items"
    table("playlist_pages", columns, *map(make_page, range(6)))
    assert report(fetch.playlist_quota_coverage) == [(1, "list", 42, 5 + 4 * 7, 2)]


def test_view_growth_skips_missed_runs_and_has_null_rate_without_elapsed_time(
    report, table
):
    later_time = START_TIME + timedelta(minutes=30)
    table(
        "fetch_runs",
        "run_id triggered_at",
        (1, START_TIME),
        (3, later_time),
        (4, later_time),
    )
    counts = [
        (1, 10.0, 1.0),
        (2, None, 2.0),
        (3, 7.0, 4.0),
        (4, 9.0, None),
        (5, 9.0, 1.0),
    ]
    table(
        "snapshot_feed",
        "video_id run_id view_count like_count",
        *[("a", *c) for c in counts],
    )
    assert report(history.video_view_growth) == [
        ("a", 3, 1, -3, 3, 1800, -6),
        ("a", 4, 3, 2, None, 0, None),
        ("a", 5, 4, 0, None, None, None),
    ]


def test_changes_and_title_history_track_removed_and_readded_video(report, table):
    records = [
        ("a", 1, "x"),
        ("b", 2, "x"),
        ("a", 4, "x"),
        ("a", 5, None),
        ("a", 6, "x"),
    ]
    table("snapshot_feed", "video_id run_id title", *records)
    assert report(history.snapshot_changes) == [
        *[(2, "a", 1, "removed", None), (2, "b", 1, "added", None)],
        *[(4, "a", 2, "added", None), (4, "b", 2, "removed", None)],
        *[(5, "a", 4, "changed", "title"), (6, "a", 5, "changed", "title")],
    ]
    assert [(*row[:3], *row[4:6]) for row in report(history.video_title_history)] == [
        *[("a", 1, "x", 1, 5), ("a", 2, None, 5, 6), ("a", 3, "x", 6, None)],
        ("b", 1, "x", 2, None),
    ]


@pytest.mark.parametrize(
    ("light_rows", "small_bytes"),
    [(groups.LIGHT_GROUP_ROWS, joins.SMALL_BYTES), (2, joins.SMALL_BYTES), (2, 0)],
    ids=["no heavy videos", "few", "too many to broadcast"],
)
def test_snapshot_changes_handles_duplicates_and_nulls(
    report, table, monkeypatch, light_rows, small_bytes
):
    monkeypatch.setattr(groups, "LIGHT_GROUP_ROWS", light_rows)
    monkeypatch.setattr(joins, "SMALL_BYTES", small_bytes)
    min_text = "x" * 80 + "a"
    max_text = "x" * 80 + "b"
    table(
        "snapshot_feed",
        "video_id run_id description view_count",
        *[("hot", 1, min_text, 5.0), ("hot", 1, max_text, math.inf)] * 5,
        *[("hot", 2, max_text, 5.0), ("hot", 3, min_text, 6.0)],
        *[("a", 1, None, math.nan), ("a", 2, None, None), *[("a", 3, "", None)] * 2],
        *[("b", 2, min_text, 1.0), ("b", 2, max_text, None), ("b", 3, max_text, 1.0)],
        ("c", None, None, None),
        *[(None, 4, min_text, 1.0)] * 10,
    )
    assert report(history.snapshot_changes) == [
        (1, "c", None, "removed", None),
        (2, "b", 1, "added", None),
        (3, "a", 2, "changed", "description"),
        (3, "hot", 2, "changed", "description,view_count"),
        *[(4, video_id, 3, "removed", None) for video_id in ("a", "b", "hot")],
    ]


def test_snapshot_health_compares_each_run_with_previous_run(report, table):
    table(
        "snapshot_feed",
        "run_id video_id view_count definition caption",
        *[
            (1, "a", 1.0, "hd", True),
            (1, "a", None, None, None),
            (1, "b", math.nan, "hd", True),
        ],
        *[
            (3, "a", 1.0, "hd", None),
            (3, "a", 1.0, None, True),
            (3, None, 1.0, "hd", True),
        ],
    )
    assert report(history.snapshot_health_report) == [
        (1, 2, 0, 0.5, 0, None),
        (3, 1, 0, 0, 1, 0.5),
    ]


def test_schedule_audit_counts_whole_missed_intervals_and_strictly_late_rows(
    report, table
):
    def make_run_timestamps(*run_offsets):
        return [
            (run_id, START_TIME + timedelta(seconds=seconds))
            for run_id, seconds in run_offsets
        ]

    table(
        "fetch_runs",
        "run_id triggered_at",
        *make_run_timestamps((1, 0), (2, 299), (3, 900)),
    )
    table(
        "snapshot_feed",
        "run_id landed_at",
        *make_run_timestamps((1, 901), (1, 901.5), (3, 901)),
    )
    assert report(history.refresh_schedule_audit) == [
        (1, None, 2, 2, 901.5, 1),
        (2, 0, 0, 0, None, 0),
        (3, 2, 1, 1, 1, 0),
    ]


def test_channel_titles_are_grouped_transitively_by_shared_videos(report, table):
    table(
        "snapshot_feed",
        "video_id channel_title",
        ("x", "B"),
        ("y", "A"),
        ("y", "B"),
        ("y", "D"),
    )
    snapshot_rows = ("x", "C"), ("z", "C"), ("z", "C"), ("alone", "c"), ("x", None)
    assert report(
        history.channel_name_groups, "video_id channel_title", *snapshot_rows
    ) == [
        *[(title, "A", 4, 3) for title in "ABCD"],
        ("c", "c", 1, 1),
    ]


def test_null_dimension_member_has_id_but_no_info_rows(report):
    assert report(
        warehouse.star_dimensions,
        "video_id definition caption",
        *[("a", "hd", True), ("a", "hd", True), (None, "hd", False), ("b", "HD", None)],
    ) == [
        *[
            ("caption", None, 0, 0),
            ("caption", "false", 1, 1),
            ("caption", "true", 2, 1),
        ],
        *[("definition", "HD", 0, 0), ("definition", "hd", 1, 2)],
    ]


def test_video_surrogate_keys_follow_code_point_order_including_non_bmp(report):
    sorted_ids = ["", " a", "B", "a", "\uff5e", "\U0001f600"]
    keys = report(
        warehouse.video_surrogate_keys, "video_id", *zip([*sorted_ids[::-1], "a", None])
    )
    assert keys == [(video_id, key) for key, video_id in enumerate(sorted_ids)]


def test_new_channel_keys_are_assigned_by_first_run_then_title(report, table):
    titles = (7, "a"), (7, "z"), (3, "z"), (3, "m"), (3, "Z"), (3, None)
    table("snapshot_feed", "run_id channel_title", *titles)
    keys = report(warehouse.channel_keys_incremental, "channel_title", ("m",), (None,))
    assert keys == [("Z", 1, 3), ("a", 3, 7), ("m", 0, None), ("z", 2, 3)]


def test_cleaning_preserves_whitespace_and_null_views_and_parses_timestamps_after_dedup(
    report,
):
    cleaned_rows = report(
        snapshots.snapshot_clean,
        "video_id description tags published_at like_count duration",
        *[
            ("a", "", None, MONDAY_10_AM, math.nan, "PT1S"),
            ("a", None, "", MONDAY_10_AM, None, None),
        ],
        ("a", None, None, "2024-01-01 11:00:00+01:00", 0.0, None),
        (None, " ", "[]", "2024-01-01 10:00:00.5Z", 2.0, None),
    )
    assert [(row[0], *row[3:8]) for row in cleaned_rows] == [
        (None, " ", "[]", None, None, 2),
        *[("a", "N/A", "N/A", datetime(2024, 1, 1, 10), None, 0)] * 2,
    ]


def test_column_profile_counts_nulls_nans_and_empty_strings_separately(report):
    values = (
        (None, None),
        ("", math.nan),
        (" ", math.inf),
        ("a", 1.0),
        ("a", 1.0),
        ("A", None),
    )
    result = report(snapshots.snapshot_column_profile, "title view_count", *values)
    profile = {name: counts for name, *counts in result}
    assert len(profile) == 19
    assert profile["title"] == [6, 1, 0, 1, 3]
    assert profile["view_count"] == [6, 2, 1, 0, 2]
    assert profile["caption"] == [6, 6, 0, 0, 0]


def test_repair_ignores_differences_within_tolerance_and_never_overwrites_with_null(
    report,
):
    assert report(
        snapshots.derived_column_repair,
        "view_count like_count like_ratio tags tags_count published_at",
        *[
            (1000.0, 2.0, 2.000001, None, 0, None),
            (1000.0, 2.0, 2.00001, None, 0, "junk"),
        ],
        (0.0, 2.0, 7.0, "['a', 'a', '']", 2, "2024-01-01 02:00:00+05:30"),
    ) == [
        ("v1", None, None, 0, 2, None, None, "like_ratio"),
        ("v2", "Monday", None, 3, 7, None, None, "publish_day_name,tags_count"),
    ]


def test_upsert_replaces_entire_row_with_latest_record_including_nulls(report, table):
    records = ("a", 2, None, 1.0), ("a", 2, None, math.inf), ("a", 1, "x", 9.0)
    table(
        "snapshot_feed",
        "video_id run_id title view_count",
        *records,
        ("c", 1, "x", None),
    )
    state = report(
        history.video_state_upsert, "video_id title", ("a", "old"), ("b", "old")
    )
    assert [(*row[:2], *row[3:5], row[7]) for row in state] == [
        ("a", 2, None, 1, "updated"),
        ("b", None, "old", None, "kept"),
        ("c", 1, "x", None, "inserted"),
    ]
