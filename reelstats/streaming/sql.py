"""DuckDB reference queries for the live tables' contents once all input has been processed."""

from reelstats.plans.sql import READINGS_CTE, VIDEO_ITEMS_CTE, fill_missing_sql, number

LATEST_COUNT_TABLE = f"""
SELECT DISTINCT run_id, video_id, duration_secs, view_count, like_count, comment_count,
       tags_count::BIGINT AS tags_count, like_ratio, comment_ratio,
       title_length::BIGINT AS title_length
FROM {fill_missing_sql("snapshot_feed")} WHERE run_id = (SELECT max(run_id) FROM snapshot_feed)
"""

LATEST_VIDEO_DETAILS = f"""
WITH {VIDEO_ITEMS_CTE}
SELECT video_id, run_id, page_id, channel_title, title, {number("view_count")} AS view_count,
       {number("like_count")} AS like_count, {number("comment_count")} AS comment_count
FROM video_items WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id
                           ORDER BY run_id DESC, page_id DESC, item_no DESC) = 1
"""

CHANNEL_VIEW_SERIES = f"""
WITH {READINGS_CTE}
SELECT run_id, channel_title, count(*) AS videos, sum(view_count) AS total_views,
       avg(view_count) AS avg_views
FROM readings GROUP BY ALL
"""

TRENDING_VIDEOS = f"""
WITH {READINGS_CTE}, gains AS (
    SELECT last(channel_title ORDER BY run_id) AS channel_title, video_id,
           min(run_id) AS first_run_id, max(run_id) AS last_run_id,
           arg_max(view_count, run_id) - arg_min(view_count, run_id) AS views_gained
    FROM readings WHERE view_count IS NOT NULL GROUP BY video_id)
SELECT channel_title,
       row_number() OVER (PARTITION BY channel_title
                          ORDER BY views_gained DESC, video_id)::INT AS rank_no,
       video_id, first_run_id, last_run_id, views_gained
FROM gains WHERE views_gained > 0 QUALIFY rank_no <= 3
"""
