"""DuckDB SQL equivalents of the history queries."""

from reelstats.plans.sql import (
    CHANNEL_ITEMS_CTE,
    READINGS_CTE,
    VIDEOS_CTE,
    matching_names_sql,
)

VIDEO_STATE = f"""
WITH {VIDEOS_CTE}, {READINGS_CTE}
SELECT video_id, run_id, channel_title, title, view_count, like_count, comment_count,
       CASE WHEN run_id IS NULL THEN 'kept'
            WHEN video_id IN (SELECT video_id FROM videos) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (FROM videos UNION ALL BY NAME FROM readings)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY run_id DESC NULLS LAST) = 1
"""

_TRACKED_COLUMNS = "channel_title title description tags view_count like_count comment_count definition caption"
_CHANGE_CONDITIONS = {
    name: f"n.{name} IS DISTINCT FROM o.{name}" for name in _TRACKED_COLUMNS.split()
}

CHANGES_BETWEEN_RUNS = f"""
WITH {READINGS_CTE}, steps AS (
    SELECT run_id AS this_run, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT run_id FROM snapshot_feed) QUALIFY previous_run_id IS NOT NULL)
SELECT this_run AS run_id, video_id, previous_run_id,
       CASE WHEN o.run_id IS NULL THEN 'added' WHEN n.run_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN {matching_names_sql(_CHANGE_CONDITIONS)} END AS changed_columns
FROM (FROM steps JOIN readings ON run_id = this_run) n
FULL JOIN (FROM steps JOIN readings ON run_id = previous_run_id) o
USING (this_run, previous_run_id, video_id)
WHERE changed_columns IS DISTINCT FROM ''
"""

VIEW_GROWTH = f"""
WITH {READINGS_CTE}
SELECT *, CASE WHEN elapsed_secs > 0 THEN views_gained * 3600 / elapsed_secs END AS views_per_hour
FROM (SELECT video_id, run_id, lag(run_id) OVER history AS previous_run_id,
             view_count - lag(view_count) OVER history AS views_gained,
             like_count - lag(like_count) OVER history AS likes_gained,
             (epoch_us(triggered_at) - lag(epoch_us(triggered_at)) OVER history) / 1e6
                 AS elapsed_secs
      FROM readings LEFT JOIN fetch_runs USING (run_id) WHERE view_count IS NOT NULL
      WINDOW history AS (PARTITION BY video_id ORDER BY run_id))
WHERE previous_run_id IS NOT NULL
"""

TITLE_HISTORY = f"""
WITH {READINGS_CTE}, starts AS (
    FROM readings
    QUALIFY [title, channel_title] IS DISTINCT FROM
            lag([title, channel_title]) OVER (PARTITION BY video_id ORDER BY run_id))
SELECT video_id, (row_number() OVER history)::INT AS version_no, title, channel_title,
       run_id AS from_run_id, lead(run_id) OVER history AS to_run_id, view_count AS views_at_start
FROM starts WINDOW history AS (PARTITION BY video_id ORDER BY run_id)
"""

CHANNEL_GROWTH = f"""
WITH {CHANNEL_ITEMS_CTE}
SELECT channel_id, arg_max(channel_title, run_id) AS channel_title, count(*) AS runs,
       arg_max(subscribers, run_id) - arg_min(subscribers, run_id) AS subscribers_gained,
       arg_max(total_views, run_id) - arg_min(total_views, run_id) AS views_gained,
       arg_max(total_videos, run_id) - arg_min(total_videos, run_id) AS videos_gained
FROM (FROM channel_items WHERE channel_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY run_id, channel_id
                                 ORDER BY page_id DESC, item_no DESC) = 1)
GROUP BY channel_id
"""

CHANNEL_ALIAS_GROUPS = """
WITH RECURSIVE named AS (
    SELECT DISTINCT video_id, channel_title
    FROM (FROM video_snapshot UNION ALL BY NAME FROM snapshot_feed)
    WHERE video_id IS NOT NULL AND channel_title IS NOT NULL
), links AS (
    SELECT DISTINCT a.channel_title, b.channel_title AS other
    FROM named a JOIN named b USING (video_id)
), reachable AS (
    FROM links
    UNION
    SELECT r.channel_title, l.other FROM reachable r JOIN links l ON l.channel_title = r.other
), members AS (
    SELECT channel_title, min(other) AS group_title, count(*) AS group_titles
    FROM reachable GROUP BY channel_title)
SELECT members.*, group_videos
FROM members
JOIN (SELECT group_title, count(DISTINCT video_id) AS group_videos
      FROM members JOIN named USING (channel_title) GROUP BY group_title)
USING (group_title)
"""

SCHEDULE_AUDIT = """
WITH ticks AS (
    SELECT *, tick - lag(tick) OVER (ORDER BY run_id) AS step
    FROM (SELECT *, floor(epoch(triggered_at) / 300)::BIGINT AS tick FROM fetch_runs)
), landed AS (
    SELECT run_id, video_id, landed_at,
           landed_at > (SELECT min(g.landed_at) FROM snapshot_feed g WHERE g.run_id > f.run_id)
               AS overtaken
    FROM snapshot_feed f)
SELECT run_id, CASE WHEN step > 0 THEN step - 1 WHEN step <= 0 THEN 0 END AS missed_ticks,
       count(landed_at) AS row_count, count(DISTINCT video_id) AS videos,
       (epoch_us(max(landed_at)) - epoch_us(triggered_at)) / 1e6 AS lag_secs,
       count(*) FILTER (overtaken) AS overtaken_rows
FROM ticks LEFT JOIN landed USING (run_id) GROUP BY run_id, step, triggered_at
"""

SNAPSHOT_HEALTH = f"""
WITH {READINGS_CTE}, in_info AS (
    SELECT run_id, count(DISTINCT video_id) AS kept FROM snapshot_feed
    WHERE definition IS NOT NULL AND caption IS NOT NULL GROUP BY run_id)
SELECT run_id, count(*) AS videos, count(DISTINCT channel_title) AS channels,
       1 - count(view_count) / count(*) AS viewless_share,
       1 - coalesce(max(kept), 0) / count(*) AS lost_share,
       count(*) / lag(count(*)) OVER (ORDER BY run_id) AS size_ratio
FROM readings LEFT JOIN in_info USING (run_id) GROUP BY run_id
"""
