"""Test the handling of retries, duplicates and failed calls on small, handwritten API responses."""

import json
from datetime import datetime

from reelstats.plans.fetch import queries as fetch
from reelstats.plans.history import queries as history
from reelstats.plans.insights import queries as insights

CHANNEL_PAGES = "channel_pages", "page_id run_id page_items"
PLAYLIST_PAGES = (
    "playlist_pages",
    "page_id run_id playlist_id page_token next_page_token page_items",
)
VIDEO_PAGES = "video_pages", "page_id run_id body"
COMMENT_PAGES = "comment_pages", "page_id run_id video_id body"
TRUNCATED_JSON = '{"items": [{"id": "cut"}'


def make_channel_item(
    title, uploads=None, *, channel_id=None, subscribers=None, views=None
):
    return {
        "id": channel_id,
        "snippet": {"title": title},
        "statistics": {"subscriber_count": subscribers, "view_count": views},
        "content_details": {"related_playlists": {"uploads": uploads}},
    }


def make_playlist_items(*video_ids):
    return [{"content_details": {"video_id": video_id}} for video_id in video_ids]


def make_response_body(*items):
    return json.dumps({"items": items})


def make_comment_threads_body(*texts):
    comments = [{"snippet": {"textOriginal": text}} for text in texts]
    return make_response_body(
        *[{"snippet": {"topLevelComment": comment}} for comment in comments]
    )


def test_channel_stats_deduplicates_pages_and_keeps_empty_items(report, table):
    page = 1, 1, [{}, make_channel_item("A", "p", subscribers=" 2.5e3 ", views="1,204")]
    table(*CHANNEL_PAGES, page, page, (2, 1, None), (3, 1, []))
    assert report(fetch.channel_stats) == [
        (1, 1, 1, *[None] * 6),
        (1, 2, 1, None, "A", 2500, None, None, "p"),
    ]


def test_uploads_playlist_uses_first_value_per_title_even_if_null(report, table):
    later_items = [
        make_channel_item("A", "r"),
        make_channel_item("B", "p"),
        make_channel_item("B", "q"),
    ]
    table(
        *CHANNEL_PAGES,
        (2, 1, later_items),
        (1, 1, [make_channel_item(None, "x"), make_channel_item("B")]),
        (3, 2, later_items),
    )
    assert report(fetch.channel_uploads_playlist) == [
        *[(1, "A", "r", 2, 1), (1, "B", None, 1, 2)],
        *[(2, "A", "r", 1, 1), (2, "B", "p", 2, 2)],
    ]


def test_channel_growth_skips_null_and_unparseable_values_per_metric(report, table):
    def make_page(page_id, run_id, title, subscribers, views):
        item = make_channel_item(
            title, channel_id="c", subscribers=subscribers, views=views
        )
        return page_id, run_id, [item]

    table(
        *CHANNEL_PAGES,
        *[make_page(1, 1, "Old", "99", "1"), make_page(2, 1, "Old", "10", "12K")],
        *[make_page(3, 2, "New", "7", None), make_page(4, 3, None, None, "5")],
    )
    assert report(history.channel_growth) == [("c", "New", 3, -3, 0, None)]


def test_playlist_video_ids_uses_latest_retry_and_includes_unreachable_pages(
    report, table
):
    table(
        *PLAYLIST_PAGES,
        (1, 1, "p", None, None, make_playlist_items("superseded")),
        *[(2, 1, "p", None, None, make_playlist_items("a", None))] * 2,
        (3, 1, "p", "stray", None, make_playlist_items("a", "A")),
    )
    assert report(fetch.playlist_video_ids) == [
        (1, "p", "A", 1, False),
        (1, "p", "a", 2, True),
    ]


def test_pagination_status_is_complete_broken_loop_or_no_start(report, table):
    table(
        *PLAYLIST_PAGES,
        *[
            (1, 1, "p", "y", None, make_playlist_items("c")),
            (2, 1, "p", "x", "y", None),
        ],
        (3, 1, "p", None, "x", make_playlist_items("a", None)),
        *[(4, 1, "q", None, "x", []), (5, 1, "q", "X", None, [])],
        *[
            (6, 1, "r", None, "x", []),
            (7, 1, "r", "x", "x", []),
            (8, 1, "s", "x", None, []),
        ],
    )
    assert [row[3:] for row in report(fetch.playlist_page_walk)] == [
        *[(3, 2, "complete"), (2, 2, "complete"), (1, 0, "complete")],
        *[(1, 0, "broken"), (None, None, "broken")],
        *[(1, 0, "loop"), (2, 0, "loop"), (None, None, "no_start")],
    ]


def test_failed_comment_call_is_recovered_only_within_same_run(report, table):
    table(
        *VIDEO_PAGES,
        *[(1, 1, TRUNCATED_JSON)] * 2,
        (2, 1, '{"items": {}}'),
        (3, 1, make_response_body()),
    )
    calls = (
        (1, 1, "a", make_comment_threads_body()),
        (2, 1, "a", None),
        (3, 1, "b", ""),
        (4, 2, "b", make_comment_threads_body("x")),
    )
    table(*COMMENT_PAGES, *calls)
    assert report(fetch.api_call_failures) == [
        ("comments", 1, None, 3, 2, 1, 1),
        ("comments", 2, None, 1, 0, 0, 0),
        ("videos", 1, None, 3, 2, 1, None),
    ]


def test_listed_video_lookup_uses_entire_latest_item_and_min_playlist_id(report, table):
    first = {"id": "a", "snippet": {"title": "early"}, "statistics": {"viewCount": "1"}}
    last = {"id": "a", "statistics": {"viewCount": "2"}}
    table(
        *VIDEO_PAGES,
        (1, 1, make_response_body({"id": "A"}, first)),
        (2, 1, make_response_body(last, {})),
        (3, 1, TRUNCATED_JSON),
    )
    pages = (1, 1, "p", None, None, make_playlist_items("a", "cut")), (
        2,
        1,
        "Q",
        None,
        None,
        make_playlist_items("a"),
    )
    table(*PLAYLIST_PAGES, *pages)
    assert report(fetch.listed_video_lookup) == [
        (1, "A", "unlisted", None, None, None),
        (1, "a", "found", "Q", None, 2),
        (1, "cut", "missing", "p", None, None),
    ]


def test_null_comment_text_invalidates_page_only_in_first_ten_threads(report, table):
    first_ten = ["", *"aabcdefgh"]
    table(
        *COMMENT_PAGES,
        *[
            (1, 1, "a", make_comment_threads_body(*first_ten, None)),
            (2, 2, "a", make_comment_threads_body("x", None)),
            (3, 2, "a", TRUNCATED_JSON),
        ],
        *[
            (5, 1, "b", make_comment_threads_body("old")),
            (4, 2, "b", make_comment_threads_body()),
            (6, 1, "c", None),
        ],
    )
    assert report(fetch.video_comment_lists) == [
        ("a", 1, 11, first_ten),
        ("b", 2, 0, []),
    ]


def test_comment_sample_uses_first_four_playlist_positions_counting_nulls(
    report, table
):
    table(*CHANNEL_PAGES, (1, 1, [make_channel_item("A", "p")]))
    table(
        *PLAYLIST_PAGES,
        (1, 1, "p", None, None, make_playlist_items("a", None, "b", "c", "fifth")),
    )
    table(
        *COMMENT_PAGES,
        *[
            (1, 1, "a", make_comment_threads_body("x")),
            (2, 1, "a", TRUNCATED_JSON),
            (3, 1, "b", make_comment_threads_body("x")),
        ],
        *[
            (4, 1, "b", make_comment_threads_body(None)),
            (5, 2, "c", make_comment_threads_body("x")),
            (6, 1, "fifth", make_comment_threads_body("x")),
        ],
    )
    assert [row[2:] for row in report(fetch.fetch_comments_job)] == [
        (1, "a", True, ["x"]),
        (3, "b", False, None),
        (4, "c", False, None),
    ]


def test_run_report_covers_runs_with_playlist_pages_and_defaults_counts_to_zero(
    report, table
):
    channels = [make_channel_item("A", "p"), make_channel_item("B")]
    table(*CHANNEL_PAGES, (1, 1, channels), (2, 2, channels))
    table(
        *PLAYLIST_PAGES,
        (1, 1, "p", None, None, make_playlist_items("a", "a", "b", "cut", None)),
    )
    table(
        *VIDEO_PAGES,
        (1, 1, make_response_body({"id": "a"})),
        (2, 2, make_response_body({"id": "b"})),
        (3, 1, TRUNCATED_JSON),
    )
    table(
        *COMMENT_PAGES,
        (1, 1, "a", None),
        (2, 1, "b", make_comment_threads_body()),
        (3, 1, "cut", make_comment_threads_body(None)),
    )
    assert report(fetch.fetch_run_report) == [
        (1, "A", "p", 3, 1, 2),
        (1, "B", None, 0, 0, 0),
    ]


def test_comment_words_preserve_combining_marks_and_are_limited_to_top_twenty(
    report, table
):
    channel_videos = [
        {"id": video_id, "snippet": {"channelTitle": "A"}} for video_id in "ab"
    ]
    table(*VIDEO_PAGES, (1, 1, make_response_body(*channel_videos, {"id": "nameless"})))
    letters = "abcdefghijklmnopqrstuvwxyz"
    table(
        *COMMENT_PAGES,
        *[
            (1, 1, "a", make_comment_threads_body("old old old old")),
            (2, 1, "a", make_comment_threads_body("ZÉ, zé2z")),
        ],
        *[
            (3, 1, "b", make_comment_threads_body(None, "zé", *letters)),
            (4, 1, "nameless", make_comment_threads_body("x")),
        ],
    )
    assert [row[1:] for row in report(insights.channel_comment_words)] == [
        *[(1, "zé", 3, 2), (2, "z", 2, 2)],
        *[(rank, letter, 1, 1) for rank, letter in enumerate(letters[:18], start=3)],
    ]


def test_video_features_preserve_fractional_seconds_and_local_weekday(report, table):
    timestamp = "2024-01-01T02:00:00.25+05:30"
    item = {
        "snippet": {
            "title": " \U0001f600",
            "tags": ["x", "x"],
            "publishedAt": timestamp,
        },
        "statistics": {"viewCount": "0", "likeCount": "3", "commentCount": "NaN"},
        "contentDetails": {"duration": "P1DT2H", "caption": "TRUE"},
    }
    table(*VIDEO_PAGES, *[(1, 1, make_response_body(item, {}))] * 2)
    published_utc = datetime(2023, 12, 31, 20, 30, 0, 250_000)
    assert [row[3:] for row in report(fetch.video_features)] == [
        (0, 3, None, True, published_utc, "Monday", 93_600, 2, None, None, 2),
        (*[None] * 7, 0, None, None, None),
    ]


def test_quarantine_flags_empty_counts_but_allows_missing_counts(report, table):
    item = {
        "snippet": {"title": "", "publishedAt": "2023-02-30T10:00:00Z"},
        "statistics": {"likeCount": "", "favoriteCount": "many"},
        "contentDetails": {"duration": "P1M", "caption": "False"},
    }
    table(*VIDEO_PAGES, *[(1, 1, make_response_body(item))] * 2)
    assert [(row[2], *row[4:]) for row in report(fetch.video_item_quarantine)] == [
        ("duration", "unreadable", "P1M"),
        ("id", "missing", None),
        ("likeCount", "unreadable", ""),
        ("publishedAt", "unreadable", "2023-02-30T10:00:00Z"),
    ]
