"""DuckDB SQL equivalents of the warehouse queries."""

from reelstats.plans.sql import (
    CSV_ROWS_CTE,
    VIDEO_ITEMS_CTE,
    duration,
    fill_missing_sql,
    finite_or_null_sql,
    flag,
    number,
    snapshot_time_sql,
)


def _build_star_ctes(
    source_table: str,
    info_filter: str = "definition IS NOT NULL AND caption IS NOT NULL",
) -> str:
    return f"""clean AS {fill_missing_sql(source_table)},
    definition_table AS (
        SELECT definition, row_number() OVER (ORDER BY definition NULLS FIRST) - 1 AS definition_id
        FROM (SELECT DISTINCT definition FROM clean)),
    caption_table AS (
        SELECT caption, row_number() OVER (ORDER BY caption NULLS FIRST) - 1 AS caption_id
        FROM (SELECT DISTINCT caption FROM clean)),
    info_table AS (
        SELECT DISTINCT video_id, channel_title, title, definition_id, caption_id,
                        d.definition, c.caption
        FROM (FROM clean WHERE {info_filter}) v
        JOIN definition_table d ON v.definition IS NOT DISTINCT FROM d.definition
        JOIN caption_table c ON v.caption IS NOT DISTINCT FROM c.caption),
    description_table AS (SELECT DISTINCT video_id, description, tags FROM clean),
    count_table AS (
        SELECT DISTINCT video_id, duration_secs, view_count, like_count, comment_count,
                        tags_count::BIGINT AS tags_count, like_ratio, comment_ratio,
                        title_length::BIGINT AS title_length
        FROM clean),
    publish_info_table AS (
        SELECT DISTINCT video_id, {snapshot_time_sql("published_at")} AS published_at, publish_day_name
        FROM clean)"""


_STAR_CTES = _build_star_ctes("video_snapshot")

LOADED_TABLE_SIZES = f"""
WITH {CSV_ROWS_CTE}, {_build_star_ctes("csv_rows")}
SELECT 'info' AS table_name, count(*) AS row_count, 5 AS column_count FROM info_table
UNION ALL SELECT 'description', count(*), 3 FROM description_table
UNION ALL SELECT 'count', count(*), 9 FROM count_table
UNION ALL SELECT 'publish_info', count(*), 3 FROM publish_info_table
UNION ALL SELECT 'definition', count(*), 2 FROM definition_table
UNION ALL SELECT 'caption', count(*), 2 FROM caption_table
"""

# An empty id becomes null after a round trip through the CSV snapshot.
COUNTS_FROM_PAGES = f"""
WITH {VIDEO_ITEMS_CTE}, typed AS (
    SELECT * REPLACE (nullif(video_id, '') AS video_id),
           {number("view_count")} AS views, coalesce({number("like_count")}, 0) AS likes,
           coalesce({number("comment_count")}, 0) AS comments,
           coalesce(definition <> '' AND {flag("caption")} IS NOT NULL, false) AS has_dimensions
    FROM video_items WHERE run_id = (SELECT max(run_id) FROM video_pages))
SELECT DISTINCT video_id, {duration("duration")} AS duration_secs, views AS view_count,
       likes AS like_count, comments AS comment_count, coalesce(len(tags), 0) AS tags_count,
       coalesce(likes / nullif(views, 0) * 1000, 0) AS like_ratio,
       coalesce(comments / nullif(views, 0) * 1000, 0) AS comment_ratio,
       length(title) AS title_length,
       video_id IS NOT NULL AND bool_or(has_dimensions) OVER (PARTITION BY video_id) AS in_info
FROM typed
"""

INFO_TABLE = f"WITH {_STAR_CTES} SELECT * FROM info_table"

INFO_TABLE_WITH_UNKNOWNS = (
    f"WITH {_build_star_ctes('video_snapshot', 'true')} SELECT * FROM info_table"
)

DESCRIPTION_TABLE = f"WITH {_STAR_CTES} SELECT * FROM description_table"

COUNT_TABLE = f"WITH {_STAR_CTES} SELECT * FROM count_table"

PUBLISH_INFO_TABLE = f"WITH {_STAR_CTES} SELECT * FROM publish_info_table"

DIMENSION_USAGE = f"""
WITH {_STAR_CTES}
SELECT 'definition' AS dimension_name, definition AS member_value, definition_id AS member_id,
       (SELECT count(*) FROM info_table i WHERE i.definition = d.definition) AS info_rows
FROM definition_table d
UNION ALL
SELECT 'caption', caption::VARCHAR, caption_id,
       (SELECT count(*) FROM info_table i WHERE i.caption = c.caption)
FROM caption_table c
"""

WIDE_VIEW = f"""
WITH {_STAR_CTES}
SELECT video_id, channel_title, title, description, tags, published_at, view_count, like_count,
       comment_count, definition, caption, publish_day_name, duration_secs, tags_count, like_ratio,
       comment_ratio, title_length
FROM info_table JOIN description_table USING (video_id)
JOIN publish_info_table USING (video_id) JOIN count_table USING (video_id)
"""

JOIN_FANOUT = f"""
WITH {_STAR_CTES}, repeated AS (
    SELECT video_id AS id, count(*)::DOUBLE AS joined_rows
    FROM info_table JOIN description_table USING (video_id)
    JOIN publish_info_table USING (video_id) JOIN count_table USING (video_id)
    GROUP BY video_id HAVING count(*) > 1)
SELECT id AS video_id,
       (SELECT count(*) FROM info_table WHERE video_id = id) AS info_rows,
       (SELECT count(*) FROM description_table WHERE video_id = id) AS description_rows,
       (SELECT count(*) FROM count_table WHERE video_id = id) AS count_rows,
       (SELECT count(*) FROM publish_info_table WHERE video_id = id) AS publish_info_rows,
       joined_rows
FROM repeated
"""

LOST_VIDEOS = f"""
SELECT video_id,
       CASE WHEN count(definition) = 0 AND count(caption) = 0 THEN 'neither'
            WHEN count(caption) = 0 THEN 'no_caption'
            WHEN count(definition) = 0 THEN 'no_definition' ELSE 'split' END AS reason,
       max(channel_title) AS channel_title, max({finite_or_null_sql("view_count")}) AS view_count
FROM video_snapshot WHERE video_id IS NOT NULL GROUP BY video_id
HAVING count(*) FILTER (definition IS NOT NULL AND caption IS NOT NULL) = 0
"""

VIDEO_KEYS = """
SELECT video_id, row_number() OVER (ORDER BY video_id) - 1 AS video_key
FROM (SELECT DISTINCT video_id FROM video_snapshot WHERE video_id IS NOT NULL)
"""

CHANNEL_KEYS = """
SELECT channel_title,
       row_number() OVER (ORDER BY first_run_id NULLS FIRST, channel_title) - 1 AS channel_key,
       first_run_id
FROM (SELECT channel_title, CASE WHEN count(run_id) = count(*) THEN min(run_id) END AS first_run_id
      FROM (FROM video_snapshot UNION ALL BY NAME FROM snapshot_feed)
      WHERE channel_title IS NOT NULL GROUP BY channel_title)
"""
