"""Shared DuckDB SQL parsing expressions and CTEs.

The `sql` modules are reference implementations of each query, written for clarity rather than
scale. The tests compare the Spark jobs against them.
"""

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d%s([01]\d|2[0-3]):[0-5]\d:[0-5]\d%s(Z|[+-]\d\d:\d\d)"
)
_DURATION_PATTERN = r"P(\d+W)?(\d+D)?(T(\d+H)?(\d+M)?(\d+(\.\d+)?S)?)?"


def number(text: str) -> str:
    """Build SQL that parses a string as DOUBLE, or null if invalid."""
    pattern = r" *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


def integer(text: str) -> str:
    """Build SQL that parses a string as INT, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN try_cast({text} AS INT) END"


def flag(text: str) -> str:
    """Build SQL that parses a string as BOOLEAN, or null if invalid."""
    return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def snapshot_time_sql(text: str) -> str:
    """Build SQL that parses a snapshot timestamp as a UTC TIMESTAMP, or null if invalid."""
    return _parse_timestamp_sql(text, _TIMESTAMP_PATTERN % (" ", ""))


def page_time(text: str) -> str:
    """Build SQL that parses an API page timestamp as a UTC TIMESTAMP, or null if invalid."""
    return _parse_timestamp_sql(text, _TIMESTAMP_PATTERN % ("T", r"(\.\d{1,6})?"))


def _parse_timestamp_sql(text: str, pattern: str) -> str:
    micros = f"epoch_us(try_cast({text} AS TIMESTAMPTZ))"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN make_timestamp({micros}) END"


def local_weekday_sql(text: str, parsed_time: str) -> str:
    """Build SQL for the weekday of a valid timestamp's local date, without converting to UTC."""
    return f"CASE WHEN {parsed_time} IS NOT NULL THEN dayname(try_cast(left({text}, 10) AS DATE)) END"


def duration(text: str) -> str:
    """Build SQL that parses an ISO 8601 duration into seconds, or null if invalid."""
    units = {"W": 604800, "D": 86400, "H": 3600, "M": 60, "S": 1}
    total = " + ".join(
        f"coalesce(try_cast(regexp_extract({text}, '([0-9.]+){unit}', 1) AS DOUBLE), 0) * {seconds}"
        for unit, seconds in units.items()
    )
    is_valid = f"regexp_full_match({text}, '{_DURATION_PATTERN}') AND {text} NOT IN ('P', 'PT')"
    return f"CASE WHEN {is_valid} THEN {total} END"


def finite_or_null_sql(value: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def extract_quoted_tags_sql(serialized_tags: str) -> str:
    """Build SQL that extracts the quoted elements of a serialized list."""
    return f"""regexp_extract_all({serialized_tags}, '''[^'']*''|"[^"]*"')"""


def fill_missing_sql(table: str) -> str:
    """Build a subquery that fills a snapshot's missing values and drops the unused columns."""
    numeric_cols = ("like_count", "comment_count", "like_ratio", "comment_ratio")
    numeric_fills = [
        f"CASE WHEN NOT isnan({name}) THEN {name} ELSE 0 END AS {name}"
        for name in numeric_cols
    ]
    string_fills = [
        f"coalesce(nullif({name}, ''), 'N/A') AS {name}"
        for name in ("description", "tags")
    ]
    replacements = ", ".join(numeric_fills + string_fills)
    return f"(SELECT * EXCLUDE (favourite_count, duration) REPLACE ({replacements}) FROM {table})"


def matching_names_sql(conditions: dict[str, str]) -> str:
    """Build SQL for a comma-separated list of the names whose condition is true."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {cases})"


def parse_pages_sql(table: str) -> str:
    """Build a subquery of deduplicated pages, with `items` as a JSON list or null if malformed."""
    return f"""(
    SELECT *, CASE WHEN json_type(document, '$.items') = 'ARRAY'
                   THEN json_extract(document, '$.items[*]') END AS items
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM {table}))"""


_MAX_AGGREGATES = f"""
    max(channel_title) AS channel_title, max(title) AS title, max(description) AS description,
    max(tags) AS tags, max({snapshot_time_sql("published_at")}) AS published_at,
    max({finite_or_null_sql("view_count")}) AS view_count, max({finite_or_null_sql("like_count")}) AS like_count,
    max({finite_or_null_sql("comment_count")}) AS comment_count, max(definition) AS definition,
    max(caption) AS caption, max(publish_day_name) AS publish_day_name,
    max({finite_or_null_sql("duration_secs")}) AS duration_secs, max(tags_count) AS tags_count,
    max(title_length) AS title_length"""

VIDEOS_CTE = f"""videos AS (
    SELECT *, dayname(published_at) AS day_name, hour(published_at)::INT AS publish_hour,
           CASE WHEN view_count > 0
                THEN (coalesce(like_count, 0) + coalesce(comment_count, 0)) * 1000 / view_count
           END AS engagement
    FROM (SELECT video_id, {_MAX_AGGREGATES}
          FROM video_snapshot WHERE video_id IS NOT NULL GROUP BY video_id))"""

READINGS_CTE = f"""readings AS (
    SELECT run_id, video_id, {_MAX_AGGREGATES}
    FROM snapshot_feed WHERE video_id IS NOT NULL GROUP BY run_id, video_id)"""

VIDEO_TAGS_CTE = f"""video_tags AS (
    SELECT DISTINCT video_id, lower(trim(quoted[2:-2], ' ')) AS tag
    FROM (SELECT video_id, unnest({extract_quoted_tags_sql("tags")}) AS quoted FROM video_snapshot)
    WHERE video_id IS NOT NULL AND tag <> '')"""

CHANNEL_ITEMS_CTE = f"""channel_items AS (
    SELECT page_id, item_no::INT AS item_no, run_id, item.id AS channel_id,
           item.snippet.title AS channel_title,
           {number("item.statistics.subscriber_count")} AS subscribers,
           {number("item.statistics.view_count")} AS total_views,
           {number("item.statistics.video_count")} AS total_videos,
           item.content_details.related_playlists.uploads AS playlist_id
    FROM (SELECT page_id, run_id, unnest(page_items) AS item,
                 generate_subscripts(page_items, 1) AS item_no
          FROM (SELECT DISTINCT * FROM channel_pages)))"""

VIDEO_ITEMS_CTE = f"""video_items AS (
    SELECT page_id, item_no::INT AS item_no, run_id, item ->> '$.id' AS video_id,
           item ->> '$.snippet.channelTitle' AS channel_title,
           item ->> '$.snippet.title' AS title,
           item ->> '$.snippet.description' AS description,
           CASE WHEN json_type(item, '$.snippet.tags') = 'ARRAY'
                THEN json_extract_string(item, '$.snippet.tags[*]') END AS tags,
           item ->> '$.snippet.publishedAt' AS published_at,
           item ->> '$.statistics.viewCount' AS view_count,
           item ->> '$.statistics.likeCount' AS like_count,
           item ->> '$.statistics.favouriteCount' AS favourite_count,
           item ->> '$.statistics.commentCount' AS comment_count,
           item ->> '$.contentDetails.duration' AS duration,
           item ->> '$.contentDetails.definition' AS definition,
           item ->> '$.contentDetails.caption' AS caption
    FROM (SELECT page_id, run_id, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
          FROM {parse_pages_sql("video_pages")}))"""

COMMENT_RESPONSES_CTE = f"""comment_answers AS (
    SELECT page_id, run_id, video_id,
           [thread ->> '$.snippet.topLevelComment.snippet.textOriginal' FOR thread IN items]
               AS texts
    FROM {parse_pages_sql("comment_pages")} WHERE items IS NOT NULL)"""

# Quote-aware splitting: a record or field delimiter applies only after an even number of quotes.
CSV_RECORDS_CTE = r"""csv_records AS (
    SELECT file_id,
           [nullif(CASE WHEN field LIKE ',"%' THEN replace(field[3:-2], '""', '"')
                        ELSE field[2:] END, '')
            FOR field IN regexp_extract_all(',' || record, ',("[^"]*"|[^",])*')] AS fields
    FROM (SELECT file_id,
                 unnest(regexp_extract_all(csv_text, '("[^"]*"|[^"\n])+')[2:]) AS record
          FROM snapshot_files))"""

CSV_ROWS_CTE = f"""{CSV_RECORDS_CTE}, csv_rows AS (
    SELECT file_id, fields[1] AS video_id, fields[2] AS channel_title, fields[3] AS title,
           fields[4] AS description, fields[5] AS tags, fields[6] AS published_at,
           {number("fields[7]")} AS view_count, {number("fields[8]")} AS like_count,
           {number("fields[9]")} AS favourite_count, {number("fields[10]")} AS comment_count,
           fields[11] AS duration, fields[12] AS definition, {flag("fields[13]")} AS caption,
           fields[14] AS publish_day_name, {number("fields[15]")} AS duration_secs,
           {integer("fields[16]")} AS tags_count, {number("fields[17]")} AS like_ratio,
           {number("fields[18]")} AS comment_ratio, {integer("fields[19]")} AS title_length
    FROM csv_records)"""
