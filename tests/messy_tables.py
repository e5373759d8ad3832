"""Generate small landing tables in which nearly every row contains an edge case.

All data is synthetic, including the malformed JSON and CSV. Values are sampled from short
lists so that ties, duplicates and conflicts are common.
"""

import json
import math
from datetime import UTC, datetime, timedelta
from random import Random

from reelstats.schemas import SNAPSHOT_SCHEMA, STRING
from reelstats.sources.snapshot_csv import HEADER

START_TIME = datetime(2024, 6, 2, 23, tzinfo=UTC)
RUN_IDS = [2**40 + offset for offset in (1, 2, 4, 5, 9)]

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
CHANNELS = [
    None,
    "",
    "Alpha",
    "alpha",
    "Alpha ",
    'Be "Live"',
    "\uff21 wide",
    "\U0001f4ca chart",
]
VIDEO_IDS = [None, "", "V0", " v0", *[f"v{i}" for i in range(160)]]
PAGE_VIDEO_IDS = VIDEO_IDS[:30]
PLAYLISTS = [f"list{i}" for i in range(9)]
TEXTS = [
    None,
    "",
    " ",
    "null",
    "N/A",
    "plain Words words",
    ' a,"b"\n\nc\\ ',
    "line\r\nbreak\r",
    '""',
    "cafe\u0301 CAFÉ \U0001f680 слово x1y",
]
STRINGIFIED_LISTS = [
    None,
    "",
    "[]",
    "['a', 'b', 'c, d']",
    "[' A ', \"b's\", 'a', '', ' ']",
    "['B', 'É', 'é', 'say \"hi\"', 'a']",
    "['c, d', 'b', 'open]",
]
SNAPSHOT_TIMES = [
    None,
    "junk",
    "2023-02-30 10:00:00+00:00",
    "2024-01-01 10:00:00.5+00:00",
    "2024-01-01 10:00:00",
    "2024-01-01 10:00:00+00:00\n",
    "2024-01-01 10:00:00+00:00",
    "2024-01-01 10:00:00Z",
    "2024-01-01 02:00:00+05:30",
    "2023-12-31 23:30:00-08:00",
    "2023-09-04 10:59:59+00:00",
    "2023-10-31 10:00:00+00:00",
    "1969-12-31 23:59:59Z",
]
PAGE_TIMES = [
    None,
    "",
    "2023-02-30T10:00:00Z",
    "2024-01-01 10:00:00Z",
    "2024-01-01T10:00:00.1234567Z",
    "2024-01-01T10:00:00Z",
    "2024-01-01T00:10:00.999999+05:30",
    "2023-12-31T23:59:59.5-08:00",
]
DURATIONS = [
    None,
    "",
    "P",
    "PT",
    "P1M",
    "10:05",
    "P0D",
    "P2W",
    "P1DT2H",
    "PT1H2M3S",
    "PT4.5S",
]
SECONDS = [None, math.nan, -1.0, 0.0, 4.5, 60.0, 240.0, 1200.0, 3600.0, 3723.0]
COUNTS = [None, math.nan, math.inf, 0.0, 1.0, 2.0, 7.0, 7.0, 40.0, 20000001.0, 2.0**33]
UNPARSEABLE_NUMBERS = ["1,204", "12K", "inf", "NaN", "3d", "5."]
NUMERIC_STRINGS = [None, "", "0", "12", " 12 ", "2.5e3", "+7", *UNPARSEABLE_NUMBERS]
BOOLEAN_STRINGS = [None, "", "true", "false", "True", "FALSE", "yes", "1", " true"]
DEFINITIONS = [None, "", "hd", "hd", "HD", "sd"]
INVALID_BODIES = [
    None,
    "",
    "<html>gateway</html>",
    '{"error": {"code": 403}}',
    '{"items": null}',
    '{"items": {"id": "v1"}}',
    '[{"items": [{"id": "v1"}]}]',
    '{"items": [{"id": "v1"}, {"id": "v',
    '{"items": [{"id": "v1"}]',
    '{"items": [{"id": "v1"}]} and more',
    '{"items": [{"id": "v1"}]}, "more": 1',
    "{'items': [{'id': 'v1'}]}",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every landing table, keyed by table name."""
    random = Random(seed)
    minute_offsets = [0, 5, 5, 24, 15, 45]
    return {
        "video_snapshot": _with_duplicates(
            random, [_random_snapshot_row(random, VIDEO_IDS) for _ in range(240)]
        ),
        "snapshot_feed": _with_duplicates(
            random,
            [
                _random_landing_metadata(random)
                | _random_snapshot_row(random, PAGE_VIDEO_IDS)
                for _ in range(200)
            ],
        ),
        "snapshot_files": [
            {
                "file_id": i,
                "landed_at": START_TIME,
                "csv_text": _random_csv_text(random, records=i),
            }
            for i in range(14)
        ],
        "fetch_runs": [
            {
                "run_id": run_id,
                "triggered_at": START_TIME
                + timedelta(minutes=offset, seconds=random.random()),
            }
            for run_id, offset in zip(
                [RUN_IDS[0] - 1, *RUN_IDS[:-1], RUN_IDS[-1] + 1],
                minute_offsets,
                strict=True,
            )
        ],
        "channel_pages": _random_pages(random, 40, _random_channel_page),
        "playlist_pages": _random_pages(random, 260, _random_playlist_page),
        "video_pages": _random_pages(random, 70, _random_video_page),
        "comment_pages": _random_pages(random, 150, _random_comment_page),
        "call_log": _with_duplicates(
            random, [_random_api_call(random, call_id) for call_id in range(150)]
        ),
    }


def _with_duplicates(random, records):
    records = records + random.choices(records, k=len(records) // 5)
    random.shuffle(records)
    return records


def _random_landing_metadata(random, run_ids=RUN_IDS):
    landed_at = START_TIME + timedelta(seconds=random.randrange(0, 3600, 60) + 0.25)
    return {"run_id": random.choice(run_ids), "landed_at": landed_at}


def _random_pages(random, count, make_page):
    run_ids = RUN_IDS if make_page is _random_channel_page else RUN_IDS[-2:]
    page_ids = random.sample(range(2**35, 2**35 + 10 * count), count)
    pages = [
        {"page_id": page_id}
        | _random_landing_metadata(random, run_ids)
        | make_page(random)
        for page_id in page_ids
    ]
    return _with_duplicates(random, pages)


def _maybe_null(random, value):
    return value if random.random() < 0.9 else None


def _random_items(random, max_items, make_item):
    return _maybe_null(
        random,
        [_maybe_null(random, make_item()) for _ in range(random.randint(0, max_items))],
    )


def _random_snapshot_row(random, video_ids):
    choice = random.choice
    count_columns = ("view_count", "like_count", "favourite_count", "comment_count")
    return {
        "video_id": choice(video_ids),
        "channel_title": choice(CHANNELS),
        "title": choice(TEXTS),
        "description": choice(TEXTS),
        "tags": choice(STRINGIFIED_LISTS),
        "published_at": choice(SNAPSHOT_TIMES),
        **{
            name: choice(COUNTS)
            for name in (*count_columns, "like_ratio", "comment_ratio")
        },
        "duration": choice(DURATIONS),
        "definition": choice(DEFINITIONS),
        "caption": choice([None, True, False, False]),
        "publish_day_name": choice([None, "Monday", "Friday", "Sunday", "monday"]),
        "duration_secs": choice(SECONDS),
        "tags_count": choice([None, 0, 3, 5]),
        "title_length": choice([None, 0, 1, 4, 17]),
    }


def _random_csv_text(random, records):
    def make_field(column, value):
        if column.dataType != STRING:
            value = random.choice(
                BOOLEAN_STRINGS if column.name == "caption" else NUMERIC_STRINGS[:8]
            )
        text = value or ""
        if random.random() < 0.1 or any(char in text for char in ',"\n\r'):
            return '"' + text.replace('"', '""') + '"'
        return text

    lines = [",".join(HEADER)]
    for _ in range(records):
        row = _random_snapshot_row(random, PAGE_VIDEO_IDS)
        fields = [
            make_field(column, row[column.name]) for column in SNAPSHOT_SCHEMA
        ] + ["", "extra"]
        line = ",".join(fields[: random.choice([0, 2, 13, 18, 19, 19, 19, 19, 20, 21])])
        lines += [line] * random.choice([1, 1, 2])
    return "\n".join(lines) + random.choice(["", "\n", "\n\n"])


def _random_channel_page(random):
    def make_item():
        count_fields = ("subscriber_count", "view_count", "video_count")
        uploads = _maybe_null(
            random, {"uploads": random.choice([None, "unlanded", *PLAYLISTS])}
        )
        return {
            "id": random.choice([None, "c1", "C1", "c2", "c3", "c4", "c5", "c6"]),
            "snippet": _maybe_null(random, {"title": random.choice(CHANNELS)}),
            "statistics": _maybe_null(
                random, {name: random.choice(NUMERIC_STRINGS) for name in count_fields}
            ),
            "content_details": _maybe_null(random, {"related_playlists": uploads}),
        }

    return {"page_items": _random_items(random, 8, make_item)}


def _random_playlist_page(random):
    def make_item():
        return {
            "content_details": _maybe_null(
                random, {"video_id": random.choice(PAGE_VIDEO_IDS)}
            )
        }

    tokens = [None, "", "a", "A", "b", "c", "d", None]
    token_index = random.randrange(len(tokens) - 1)
    random_token = random.choice([*tokens, "nowhere"])
    return {
        "playlist_id": random.choice(PLAYLISTS),
        "page_token": tokens[token_index],
        "next_page_token": (
            tokens[token_index + 1] if random.random() < 0.85 else random_token
        ),
        "page_items": _random_items(random, 8, make_item),
    }


def _random_response(random, items):
    if items is None or random.random() < 0.15:
        body = random.choice(INVALID_BODIES)
    else:
        json_options = {
            "indent": random.choice([None, 1]),
            "ensure_ascii": random.random() < 0.5,
        }
        body = json.dumps(
            {"kind": "list", "items": items, "pageInfo": {"items": 1}}, **json_options
        )
    return {"http_status": random.choice([200, 200, 200, 403, None]), "body": body}


def _random_json_object(random, **choices):
    return {
        key: random.choice(values)
        for key, values in choices.items()
        if random.random() < 0.93
    }


def _random_video_page(random):
    def make_item():
        tag_lists = [
            None,
            [],
            ["a", "a", ""],
            ["b's", 'say "hi"', "c, d", "end\\"],
            "not a list",
        ]
        snippet = _random_json_object(
            random,
            channelTitle=CHANNELS,
            title=TEXTS,
            description=TEXTS,
            tags=tag_lists,
            publishedAt=PAGE_TIMES,
        )
        count_fields = (
            "viewCount",
            "likeCount",
            "favouriteCount",
            "favoriteCount",
            "commentCount",
        )
        details = _random_json_object(
            random, duration=DURATIONS, definition=DEFINITIONS, caption=BOOLEAN_STRINGS
        )
        video = _random_json_object(
            random,
            id=VIDEO_IDS[:36],
            snippet=[snippet],
            statistics=[
                _random_json_object(
                    random, **dict.fromkeys(count_fields, NUMERIC_STRINGS)
                )
            ],
            contentDetails=[details],
        )
        return video if random.random() < 0.98 else 5

    return _random_response(random, _random_items(random, 6, make_item))


def _random_comment_page(random):
    def make_thread():
        text = random.choice(TEXTS[1:]) if random.random() < 0.96 else None
        return {
            "snippet": {"topLevelComment": {"snippet": {"textOriginal": text}}},
            "replies": {"comments": [{"snippet": {"textOriginal": "a reply"}}]},
        }

    threads = [make_thread() for _ in range(random.choice([0, 1, 3, 10, 14]))]
    return {"video_id": random.choice(PAGE_VIDEO_IDS[1:])} | _random_response(
        random, threads
    )


def _random_api_call(random, call_id):
    def make_item():
        uploads = _random_json_object(random, uploads=PLAYLISTS)
        details = _random_json_object(
            random, videoId=PAGE_VIDEO_IDS, relatedPlaylists=[uploads]
        )
        return _random_json_object(random, id=PAGE_VIDEO_IDS, contentDetails=[details])

    endpoints = [
        None,
        "Videos",
        "channels",
        "playlistItems",
        "commentThreads",
        *["videos"] * 3,
    ]
    request = {
        "ids": _random_items(random, 9, lambda: random.choice(VIDEO_IDS[:50])),
        "playlist_id": _maybe_null(random, random.choice(PLAYLISTS)),
        "page_token": random.choice([None, "a"]),
        "video_id": _maybe_null(random, random.choice(PAGE_VIDEO_IDS)),
    }
    call = {
        "call_id": call_id,
        "endpoint": random.choice(endpoints),
    } | _random_landing_metadata(random, RUN_IDS[-2:])
    return (
        call
        | {"request": _maybe_null(random, request)}
        | _random_response(random, _random_items(random, 20, make_item))
    )
