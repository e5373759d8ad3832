"""DuckDB SQL equivalents of the fetch queries."""

from reelstats.plans.sql import (
    CHANNEL_ITEMS_CTE,
    COMMENT_RESPONSES_CTE,
    VIDEO_ITEMS_CTE,
    parse_pages_sql,
    duration,
    flag,
    number,
    page_time,
    local_weekday_sql,
)

_WORK_LIST_CTE = f"""{CHANNEL_ITEMS_CTE}, work_list AS (
    SELECT run_id, channel_title, playlist_id, page_id, item_no,
           count(DISTINCT playlist_id) OVER (PARTITION BY run_id, channel_title) AS playlists
    FROM channel_items WHERE channel_title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, channel_title ORDER BY page_id, item_no) = 1)"""

_LISTINGS_CTE = """listings AS (
    SELECT page_id, run_id, playlist_id, page_token, item_no::INT AS item_no,
           item.content_details.video_id AS video_id
    FROM (SELECT *, unnest(page_items) AS item, generate_subscripts(page_items, 1) AS item_no
          FROM (SELECT DISTINCT * FROM playlist_pages))
    WHERE video_id IS NOT NULL)"""

_LATEST_PAGES_CTE = """last_pages AS (
    SELECT *, coalesce(len(page_items), 0) AS item_count FROM playlist_pages
    QUALIFY row_number() OVER (PARTITION BY run_id, playlist_id, page_token
                               ORDER BY page_id DESC) = 1)"""

_PAGINATION_CTE = f"""{_LATEST_PAGES_CTE}, walk AS (
    SELECT run_id, playlist_id, page_id, next_page_token, item_count,
           1 AS page_no, 0::BIGINT AS items_before, [page_id] AS visited
    FROM last_pages WHERE page_token IS NULL
    UNION ALL
    SELECT p.run_id, p.playlist_id, p.page_id, p.next_page_token, p.item_count,
           w.page_no + 1, w.items_before + w.item_count, list_append(w.visited, p.page_id)
    FROM walk w JOIN last_pages p
      ON p.run_id = w.run_id AND p.playlist_id = w.playlist_id AND p.page_token = w.next_page_token
    WHERE NOT list_contains(w.visited, p.page_id))"""

_QUOTA_SELECTION_CTE = f"""{_LISTINGS_CTE}, {_PAGINATION_CTE}, picks AS (
    SELECT run_id, playlist_id,
           row_number() OVER (PARTITION BY run_id, playlist_id
                              ORDER BY page_no, item_no)::INT AS pick_no,
           page_no, video_id
    FROM walk JOIN listings USING (run_id, playlist_id, page_id)
    WHERE page_no <= 5 AND (page_no > 1 OR item_no <= 5))"""

_FEATURES_CTE = f"""{VIDEO_ITEMS_CTE}, features AS (
    SELECT *, like_count / nullif(view_count, 0) * 1000 AS like_ratio,
           comment_count / nullif(view_count, 0) * 1000 AS comment_ratio
    FROM (SELECT * REPLACE ({number("view_count")} AS view_count,
                            {number("like_count")} AS like_count,
                            {number("favourite_count")} AS favourite_count,
                            {number("comment_count")} AS comment_count,
                            {flag("caption")} AS caption,
                            {page_time("published_at")} AS published_at),
                 {local_weekday_sql("published_at", page_time("published_at"))} AS publish_day_name,
                 {duration("duration")} AS duration_secs,
                 coalesce(len(tags), 0)::INT AS tags_count, length(title)::INT AS title_length
          FROM video_items))"""

_TAG_REPR_SQL = r"""
    CASE WHEN tag IS NULL THEN 'None'
         WHEN NOT contains(tag, '''') THEN '''' || tag || ''''
         WHEN NOT contains(tag, '"') THEN '"' || tag || '"'
         ELSE 'e''' || replace(replace(tag, '\', '\x5c'), '''', '\x27') || '''' END"""

FETCHED_SNAPSHOT = f"""
WITH {_WORK_LIST_CTE}, {_LISTINGS_CTE}, {_FEATURES_CTE}
SELECT nullif(video_id, '') AS video_id, nullif(channel_title, '') AS channel_title,
       nullif(title, '') AS title, nullif(description, '') AS description,
       CASE WHEN len(tags) = 0 THEN '[]'
            ELSE '[' || array_to_string([{_TAG_REPR_SQL} FOR tag IN tags], ', ') || ']' END AS tags,
       date_trunc('second', published_at) AS published_at,
       view_count, like_count, favourite_count, comment_count, nullif(duration, '') AS duration,
       nullif(definition, '') AS definition, caption, publish_day_name, duration_secs,
       tags_count, like_ratio, comment_ratio, title_length
FROM features
SEMI JOIN (SELECT run_id, video_id FROM listings JOIN work_list USING (run_id, playlist_id))
    USING (run_id, video_id)
WHERE run_id = (SELECT max(run_id) FROM video_pages)
"""

FETCHED_QUOTA_SNAPSHOT = f"""
SELECT *, coalesce(video_id IN (
    WITH RECURSIVE {_WORK_LIST_CTE}, {_QUOTA_SELECTION_CTE}
    SELECT video_id FROM picks JOIN work_list USING (run_id, playlist_id)
    WHERE run_id = (SELECT max(run_id) FROM video_pages)), false) AS in_quota
FROM ({FETCHED_SNAPSHOT})
"""

LANDED_CALLS = f"""
WITH routed AS (
    SELECT *, CASE endpoint WHEN 'channels' THEN 'channel_pages' WHEN 'videos' THEN 'video_pages'
                            WHEN 'playlistItems' THEN 'playlist_pages'
                            WHEN 'commentThreads' THEN 'comment_pages' END AS page_table,
           CASE WHEN page_table IS NULL THEN 'unknown_endpoint'
                WHEN endpoint = 'playlistItems' AND request.playlist_id IS NULL
                  OR endpoint = 'commentThreads' AND request.video_id IS NULL THEN 'incomplete'
                WHEN endpoint IN ('channels', 'playlistItems') AND items IS NULL THEN 'unreadable'
           END AS reason,
           CASE WHEN reason IS NULL THEN endpoint END AS landed
    FROM {parse_pages_sql("call_log")})
SELECT call_id, run_id, page_table, reason,
       CASE landed WHEN 'playlistItems' THEN request.playlist_id END AS playlist_id,
       CASE landed WHEN 'playlistItems' THEN request.page_token END AS page_token,
       CASE landed WHEN 'commentThreads' THEN request.video_id END AS video_id,
       CASE landed WHEN 'playlistItems' THEN document ->> '$.nextPageToken' END AS next_page_token,
       CASE WHEN landed IN ('videos', 'commentThreads') THEN http_status END AS http_status,
       CASE WHEN landed IN ('videos', 'commentThreads') THEN length(body)::INT END AS body_length,
       CASE landed
           WHEN 'channels' THEN [i ->> '$.contentDetails.relatedPlaylists.uploads' FOR i IN items]
           WHEN 'playlistItems' THEN [i ->> '$.contentDetails.videoId' FOR i IN items]
       END AS item_ids
FROM routed
"""

REFETCH_PLAN = f"""
WITH asked AS (
    SELECT call_id, run_id, unnest(list_distinct(request.ids)) AS video_id,
           [item ->> '$.id' FOR item IN items] AS answered
    FROM {parse_pages_sql("call_log")} WHERE endpoint = 'videos'
), outcomes AS (
    SELECT run_id, video_id, count(*) AS attempts,
           count(*) FILTER (answered IS NULL) AS failed_attempts,
           min(call_id) FILTER (list_contains(answered, video_id)) AS answer_call_id,
           CASE WHEN answer_call_id = min(call_id) THEN 'fetched'
                WHEN answer_call_id IS NOT NULL THEN 'recovered'
                WHEN failed_attempts = attempts THEN 'pending' ELSE 'unavailable' END AS outcome
    FROM asked GROUP BY run_id, video_id)
SELECT *, CASE WHEN outcome = 'pending'
               THEN (row_number() OVER (PARTITION BY run_id, outcome ORDER BY video_id) + 49) // 50
          END AS batch_no
FROM outcomes
"""

COMMENT_SAMPLE = f"""
WITH {_WORK_LIST_CTE}, {_LISTINGS_CTE}, {_LATEST_PAGES_CTE}, {COMMENT_RESPONSES_CTE}, newest AS (
    SELECT run_id, video_id,
           CASE WHEN list_count(texts[:10]) = len(texts[:10]) THEN texts[:10] END AS comments
    FROM comment_answers
    QUALIFY row_number() OVER (PARTITION BY run_id, video_id ORDER BY page_id DESC) = 1)
SELECT run_id, channel_title, l.item_no, video_id, comments IS NOT NULL AS fetched, comments
FROM work_list JOIN listings l USING (run_id, playlist_id) LEFT JOIN newest USING (run_id, video_id)
WHERE l.item_no <= 4 AND l.page_id IN (SELECT page_id FROM last_pages WHERE page_token IS NULL)
"""

RUN_PROGRESS = f"""
WITH {_WORK_LIST_CTE}, {_LISTINGS_CTE}, {VIDEO_ITEMS_CTE}, {COMMENT_RESPONSES_CTE}
SELECT w.run_id, w.channel_title, w.playlist_id, count(DISTINCT l.video_id) AS listed_videos,
       count(DISTINCT v.video_id) AS detailed_videos, count(DISTINCT c.video_id) AS commented_videos
FROM work_list w
LEFT JOIN listings l ON l.run_id = w.run_id AND l.playlist_id = w.playlist_id
LEFT JOIN video_items v ON v.run_id = w.run_id AND v.video_id = l.video_id
LEFT JOIN comment_answers c ON c.run_id = w.run_id AND c.video_id = l.video_id
WHERE w.run_id IN (SELECT run_id FROM playlist_pages)
GROUP BY ALL
"""

CALL_FAILURES = f"""
WITH {COMMENT_RESPONSES_CTE}, answered AS (
    SELECT 'videos' AS endpoint, run_id, http_status, items, false AS made_good
    FROM {parse_pages_sql("video_pages")}
    UNION ALL
    SELECT 'comments', run_id, http_status, items,
           EXISTS (FROM comment_answers a WHERE a.run_id = p.run_id AND a.video_id = p.video_id)
    FROM {parse_pages_sql("comment_pages")} p)
SELECT endpoint, run_id, http_status, count(*) AS calls,
       count(*) FILTER (items IS NULL) AS failed_calls,
       count(*) FILTER (len(items) = 0) AS empty_calls,
       CASE WHEN endpoint = 'comments' THEN count(*) FILTER (items IS NULL AND made_good)
       END AS recovered_calls
FROM answered GROUP BY endpoint, run_id, http_status
"""

CHANNEL_STATS = f"WITH {CHANNEL_ITEMS_CTE} SELECT * FROM channel_items"

WORK_LIST = f"""
WITH {_WORK_LIST_CTE}
SELECT run_id, channel_title, playlist_id,
       row_number() OVER (PARTITION BY run_id ORDER BY page_id, item_no) AS visit_no, playlists
FROM work_list
"""

PLAYLIST_VIDEOS = f"""
WITH {_LISTINGS_CTE}, {_LATEST_PAGES_CTE}
SELECT run_id, playlist_id, video_id, count(*) AS listings,
       bool_or(page_token IS NULL) AS on_first_page
FROM listings WHERE page_id IN (SELECT page_id FROM last_pages) GROUP BY ALL
"""

QUOTA_SELECTION = f"WITH RECURSIVE {_QUOTA_SELECTION_CTE} SELECT * FROM picks"

QUOTA_COVERAGE = f"""
SELECT run_id, playlist_id, count(DISTINCT video_id) AS listed_videos,
       count(DISTINCT video_id) FILTER (pick_no IS NOT NULL) AS picked_videos,
       count(*) FILTER (pick_no IS NULL AND on_first_page) AS missed_on_first_page
FROM ({PLAYLIST_VIDEOS}) LEFT JOIN ({QUOTA_SELECTION}) USING (run_id, playlist_id, video_id)
GROUP BY ALL
"""

PAGINATION_STATUS = f"""
WITH RECURSIVE {_PAGINATION_CTE}, endings AS (
    SELECT run_id, playlist_id,
           CASE WHEN next_page_token IS NULL THEN 'complete'
                WHEN EXISTS (FROM last_pages p
                             WHERE p.run_id = w.run_id AND p.playlist_id = w.playlist_id
                               AND p.page_token = w.next_page_token) THEN 'loop'
                ELSE 'broken' END AS walk_end
    FROM walk w QUALIFY page_no = max(page_no) OVER (PARTITION BY run_id, playlist_id))
SELECT page_id, run_id, playlist_id, page_no, items_before,
       coalesce(walk_end, 'no_start') AS walk_end
FROM last_pages
LEFT JOIN walk USING (run_id, playlist_id, page_id) LEFT JOIN endings USING (run_id, playlist_id)
"""

VIDEO_DETAILS = f"WITH {VIDEO_ITEMS_CTE} SELECT * FROM video_items"

VIDEO_FEATURES = f"""
WITH {_FEATURES_CTE}
SELECT page_id, item_no, video_id, view_count, like_count, comment_count, caption, published_at,
       publish_day_name, duration_secs, tags_count, like_ratio, comment_ratio, title_length
FROM features
"""

LISTED_VIDEOS = f"""
WITH {_LISTINGS_CTE}, {VIDEO_ITEMS_CTE}, listed AS (
    SELECT run_id, video_id, min(playlist_id) AS playlist_id FROM listings GROUP BY ALL
), detailed AS (
    SELECT * FROM video_items WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, video_id
                               ORDER BY page_id DESC, item_no DESC) = 1)
SELECT run_id, video_id,
       CASE WHEN page_id IS NULL THEN 'missing' WHEN playlist_id IS NULL THEN 'unlisted'
            ELSE 'found' END AS outcome,
       playlist_id, title, {number("view_count")} AS view_count
FROM listed FULL JOIN detailed USING (run_id, video_id)
"""

COMMENT_LISTS = f"""
WITH {COMMENT_RESPONSES_CTE}
SELECT video_id, run_id, len(texts)::INT AS threads, texts[:10] AS comments
FROM comment_answers WHERE list_count(texts[:10]) = len(texts[:10])
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY run_id DESC, page_id DESC) = 1
"""

_REQUIRED_FIELDS = {
    "id": "video_id",
    "title": "title",
    "publishedAt": "published_at",
    "duration": "duration",
}
_FIELD_PARSERS = {
    "viewCount": ("view_count", number),
    "likeCount": ("like_count", number),
    "favouriteCount": ("favourite_count", number),
    "commentCount": ("comment_count", number),
    "publishedAt": ("published_at", page_time),
    "duration": ("duration", duration),
    "caption": ("caption", flag),
}
_VALIDATION_RULES = [
    *[
        (key, name, "missing", f"{name} IS NULL")
        for key, name in _REQUIRED_FIELDS.items()
    ],
    *[
        (key, name, "unreadable", f"{name} IS NOT NULL AND {parser(name)} IS NULL")
        for key, (name, parser) in _FIELD_PARSERS.items()
    ],
]

ITEM_VALIDATION_ERRORS = f"WITH {VIDEO_ITEMS_CTE}" + " UNION ALL ".join(
    f"""
    SELECT page_id, item_no, '{key}' AS field_name, video_id, '{error_type}' AS problem,
           {name} AS raw_value
    FROM video_items WHERE {is_invalid}"""
    for key, name, error_type, is_invalid in _VALIDATION_RULES
)
