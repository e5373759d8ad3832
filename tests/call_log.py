"""A synthetic API call log for one small run, with channels, videos, comments and failed calls."""

import json
from pathlib import Path

RUN_ID = 7


def write_call_log(path: Path) -> str:
    """Write the log as JSON Lines with a truncated final record, and return its path."""
    calls = [
        _make_call(
            "channels",
            [_make_channel("Cooks", "cooks"), _make_channel("Cooks", "hidden twin")],
        ),
        _make_call(
            "playlistItems",
            _make_listings("abcdef"),
            {"playlist_id": "cooks"},
            nextPageToken="2",
        ),
        _make_call(
            "playlistItems",
            _make_listings("g"),
            {"playlist_id": "cooks", "page_token": "2"},
        ),
        _make_failed_call("playlistItems", {"playlist_id": "cooks", "page_token": "2"}),
        _make_call(
            "playlistItems", _make_listings("z"), {"playlist_id": "hidden twin"}
        ),
        _make_call(
            "videos",
            [
                _make_video("a"),
                _make_video("b", "12K", "P1M"),
                _make_video("f"),
                _make_video("z"),
            ],
        ),
        _make_call("videos", [_make_video("g", "0")]),
        _make_failed_call("videos", {}),
        _make_call(
            "commentThreads",
            [_make_comment_thread(f"text {i}") for i in range(12)],
            {"video_id": "a"},
        ),
        _make_failed_call("commentThreads", {"video_id": "b"}),
        _make_call("commentThreads", [], {"video_id": "c"}),
    ]
    lines = [
        json.dumps(
            {"call_id": call_id, "run_id": RUN_ID, "landed_at": "2024-06-02T23:00:01Z"}
            | call
        )
        for call_id, call in enumerate(calls)
    ]
    path.write_text("\n".join([*lines, '{"call_id": 99, "run_']))
    return str(path)


def _make_call(endpoint, items, request=None, **extra_fields):
    body = json.dumps({"kind": "list", "items": items, **extra_fields}, indent=1)
    return {"endpoint": endpoint, "request": request, "http_status": 200, "body": body}


def _make_failed_call(endpoint, request):
    return {
        "endpoint": endpoint,
        "request": request,
        "http_status": 403,
        "body": '{"error": {}}',
    }


def _make_channel(title, uploads_playlist_id):
    return {
        "id": f"id of {uploads_playlist_id}",
        "snippet": {"title": title},
        "statistics": {"videoCount": "7", "viewCount": "9000", "subscriberCount": "50"},
        "contentDetails": {
            "relatedPlaylists": {"likes": "", "uploads": uploads_playlist_id}
        },
    }


def _make_listings(video_ids):
    return [{"contentDetails": {"videoId": video_id}} for video_id in video_ids]


def _make_video(video_id, view_count="2000", duration="PT10M5S"):
    return {
        "id": video_id,
        "snippet": {
            "channelTitle": "Cooks",
            "title": "Soup \U0001f372",
            "description": 'Stir, then\n"taste"',
            "tags": ["soup", "cook's", '12" vinyl', "a\\b\tc", "6' 2\""],
            "publishedAt": "2024-01-01T02:00:00.5+05:30",
        },
        "statistics": {
            "viewCount": view_count,
            "likeCount": "50",
            "favoriteCount": "0",
        },
        "contentDetails": {
            "duration": duration,
            "definition": "hd",
            "caption": "false",
        },
    }


def _make_comment_thread(text):
    return {"snippet": {"topLevelComment": {"snippet": {"textOriginal": text}}}}
