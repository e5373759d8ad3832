"""Schemas for all job inputs and the six warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The wide row: thirteen fields fetched for a video, then six derived from them.
SNAPSHOT_SCHEMA = struct(
    video_id=STRING,
    channel_title=STRING,
    title=STRING,
    description=STRING,
    tags=STRING,
    published_at=STRING,
    view_count=DOUBLE,
    like_count=DOUBLE,
    favourite_count=DOUBLE,
    comment_count=DOUBLE,
    duration=STRING,
    definition=STRING,
    caption=BOOLEAN,
    publish_day_name=STRING,
    duration_secs=DOUBLE,
    tags_count=INT,
    like_ratio=DOUBLE,
    comment_ratio=DOUBLE,
    title_length=INT,
)

SNAPSHOT_FEED_SCHEMA = StructType(
    [*struct(run_id=BIGINT, landed_at=TIMESTAMP), *SNAPSHOT_SCHEMA]
)

_PAGE_FIELDS = {"page_id": BIGINT, "run_id": BIGINT, "landed_at": TIMESTAMP}

_LANDED_CHANNEL_SCHEMA = struct(
    id=STRING,
    snippet=struct(title=STRING),
    statistics=struct(subscriber_count=STRING, view_count=STRING, video_count=STRING),
    content_details=struct(related_playlists=struct(uploads=STRING)),
)

_LANDED_LISTING_SCHEMA = struct(content_details=struct(video_id=STRING))

# One API call in a fetcher's log. `endpoint` is channels, playlistItems, videos or commentThreads,
# and `request` holds the parameters that are not echoed in the response.
API_CALL_SCHEMA = struct(
    call_id=BIGINT,
    run_id=BIGINT,
    landed_at=TIMESTAMP,
    endpoint=STRING,
    request=struct(
        ids=ArrayType(STRING), playlist_id=STRING, page_token=STRING, video_id=STRING
    ),
    http_status=INT,
    body=STRING,
)

# Landing table schemas, by table name.
LANDING_TABLE_SCHEMAS = {
    "video_snapshot": SNAPSHOT_SCHEMA,
    "snapshot_feed": SNAPSHOT_FEED_SCHEMA,
    "snapshot_files": struct(file_id=BIGINT, landed_at=TIMESTAMP, csv_text=STRING),
    "fetch_runs": struct(run_id=BIGINT, triggered_at=TIMESTAMP),
    "channel_pages": struct(
        **_PAGE_FIELDS, page_items=ArrayType(_LANDED_CHANNEL_SCHEMA)
    ),
    "playlist_pages": struct(
        **_PAGE_FIELDS,
        playlist_id=STRING,
        page_token=STRING,
        next_page_token=STRING,
        page_items=ArrayType(_LANDED_LISTING_SCHEMA),
    ),
    "video_pages": struct(**_PAGE_FIELDS, http_status=INT, body=STRING),
    "comment_pages": struct(
        **_PAGE_FIELDS, video_id=STRING, http_status=INT, body=STRING
    ),
    "call_log": API_CALL_SCHEMA,
    "rejected_calls": StructType([*API_CALL_SCHEMA, *struct(reason=STRING)]),
}

# Fields extracted from the items of each response type, named as in the API's JSON.
CHANNEL_ITEM_SCHEMA = struct(
    id=STRING,
    snippet=struct(title=STRING),
    statistics=struct(subscriberCount=STRING, viewCount=STRING, videoCount=STRING),
    contentDetails=struct(relatedPlaylists=struct(uploads=STRING)),
)

PLAYLIST_ITEM_SCHEMA = struct(contentDetails=struct(videoId=STRING))

VIDEO_ITEM_SCHEMA = struct(
    id=STRING,
    snippet=struct(
        channelTitle=STRING,
        title=STRING,
        description=STRING,
        tags=ArrayType(STRING),
        publishedAt=STRING,
    ),
    statistics=struct(
        viewCount=STRING, likeCount=STRING, favouriteCount=STRING, commentCount=STRING
    ),
    contentDetails=struct(duration=STRING, definition=STRING, caption=STRING),
)

COMMENT_THREAD_SCHEMA = struct(
    snippet=struct(topLevelComment=struct(snippet=struct(textOriginal=STRING)))
)

# The target schemas of the warehouse, by table name.
STAR_TABLE_SCHEMAS = {
    "info": struct(
        video_id=STRING,
        channel_title=STRING,
        title=STRING,
        definition_id=BIGINT,
        caption_id=BIGINT,
    ),
    "description": struct(video_id=STRING, description=STRING, tags=STRING),
    "count": struct(
        video_id=STRING,
        duration_secs=DOUBLE,
        view_count=DOUBLE,
        like_count=DOUBLE,
        comment_count=DOUBLE,
        tags_count=BIGINT,
        like_ratio=DOUBLE,
        comment_ratio=DOUBLE,
        title_length=BIGINT,
    ),
    "publish_info": struct(
        video_id=STRING, published_at=TIMESTAMP, publish_day_name=STRING
    ),
    "definition": struct(definition=STRING, definition_id=BIGINT),
    "caption": struct(caption=BOOLEAN, caption_id=BIGINT),
}
