"""DuckDB SQL equivalents of the exact (non-approximate) reports."""

from itertools import combinations

from reelstats.plans.sql import (
    CHANNEL_ITEMS_CTE,
    COMMENT_RESPONSES_CTE,
    VIDEO_ITEMS_CTE,
    VIDEO_TAGS_CTE,
    VIDEOS_CTE,
)

SCORECARD = f"""
WITH {VIDEOS_CTE}, named AS (
    SELECT videos.* EXCLUDE (channel_title), info.channel_title,
           count(*) OVER (PARTITION BY info.channel_title, publish_day_name) AS day_uploads
    FROM videos JOIN (
        SELECT video_id, max(channel_title) AS channel_title FROM video_snapshot
        WHERE definition IS NOT NULL AND caption IS NOT NULL GROUP BY video_id) info
    USING (video_id))
SELECT channel_title, count(*) AS videos, avg(view_count) AS avg_views,
       first(video_id ORDER BY view_count DESC, video_id)
           FILTER (view_count IS NOT NULL) AS top_video_id,
       first(video_id ORDER BY engagement, video_id)
           FILTER (engagement IS NOT NULL) AS least_engaging_video_id,
       first(publish_day_name ORDER BY day_uploads DESC, publish_day_name)
           FILTER (publish_day_name IS NOT NULL) AS favorite_day
FROM named GROUP BY channel_title
"""

FILTER_TOTALS = f"""
WITH {VIDEOS_CTE}
SELECT grouping(channel_title, definition, caption, publish_day_name)::INT AS rolled_up,
       channel_title, definition, caption, publish_day_name, count(*) AS videos,
       sum(view_count) AS total_views, avg(view_count) AS avg_views,
       sum(coalesce(like_count, 0)) AS total_likes,
       sum(coalesce(comment_count, 0)) AS total_comments
FROM videos GROUP BY CUBE (channel_title, definition, caption, publish_day_name)
HAVING count(*) > 0
"""

AVERAGE_VIEWS = f"""
WITH {VIDEOS_CTE}
SELECT *, CASE WHEN avg_views IS NOT NULL THEN rank() OVER (ORDER BY avg_views DESC NULLS LAST)
          END AS rank_no
FROM (SELECT channel_title, count(*) AS videos, count(view_count) AS viewed_videos,
             avg(view_count) AS avg_views
      FROM videos GROUP BY channel_title)
"""

TOP_VIDEOS = f"""
WITH {VIDEOS_CTE}
SELECT channel_title,
       row_number() OVER (PARTITION BY channel_title
                          ORDER BY view_count DESC, video_id)::INT AS rank_no,
       video_id, title, view_count
FROM videos WHERE view_count IS NOT NULL QUALIFY rank_no <= 5
"""

LEAST_ENGAGING = f"""
WITH {VIDEOS_CTE}
SELECT channel_title,
       row_number() OVER (PARTITION BY channel_title ORDER BY engagement, video_id)::INT AS rank_no,
       video_id, title, view_count, engagement
FROM videos WHERE engagement IS NOT NULL QUALIFY rank_no <= 5
"""

BREAKOUT_VIDEOS = f"""
WITH {VIDEOS_CTE}
SELECT *, view_count / median_views AS times_median
FROM (SELECT video_id, channel_title, title, view_count,
             median(view_count) OVER (PARTITION BY channel_title) AS median_views
      FROM videos WHERE channel_title IS NOT NULL)
WHERE median_views > 0 AND view_count >= 10 * median_views
"""

CHANNEL_REACH = f"""
WITH {VIDEOS_CTE}, {CHANNEL_ITEMS_CTE}
SELECT *, avg_views / nullif(subscribers, 0) AS views_per_subscriber,
       videos / nullif(total_videos, 0) AS coverage
FROM (SELECT channel_title, count(*) AS videos, avg(view_count) AS avg_views
      FROM videos WHERE channel_title IS NOT NULL GROUP BY channel_title)
LEFT JOIN (SELECT channel_title, subscribers, total_videos FROM channel_items
           QUALIFY row_number() OVER (PARTITION BY channel_title
                                      ORDER BY run_id DESC, page_id, item_no) = 1)
USING (channel_title)
"""

VIEW_RANKING = f"""
WITH {VIDEOS_CTE}
SELECT video_id, channel_title, view_count, rank() OVER (ORDER BY view_count DESC) AS rank_no,
       sum(view_count) OVER (ORDER BY view_count DESC) / nullif(sum(view_count) OVER (), 0)
           AS cumulative_share
FROM videos WHERE view_count IS NOT NULL
"""

VIEWS_BY_SLOT = f"""
WITH {VIDEOS_CTE}
SELECT day_name, publish_hour, count(*) AS videos, avg(view_count) AS avg_views
FROM videos WHERE published_at IS NOT NULL GROUP BY ALL
"""

PEAK_SLOTS = f"""
WITH {VIDEOS_CTE}, counted AS (FROM videos WHERE published_at IS NOT NULL AND view_count IS NOT NULL)
SELECT row_number() OVER (ORDER BY avg_views DESC, day_name, publish_hour)::INT AS rank_no, *,
       avg_views / nullif((SELECT avg(view_count) FROM counted), 0) AS lift
FROM (SELECT day_name, publish_hour, count(*) AS videos, avg(view_count) AS avg_views
      FROM counted GROUP BY ALL)
QUALIFY rank_no <= 10
"""

FAVORITE_DAYS = f"""
WITH {VIDEOS_CTE}
SELECT *, uploads / sum(uploads) OVER (PARTITION BY channel_title) AS upload_share
FROM (SELECT channel_title, publish_day_name AS favorite_day, count(*) AS uploads
      FROM videos WHERE publish_day_name IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY channel_title ORDER BY uploads DESC, favorite_day) = 1
"""

RELEASE_SLOTS = f"""
WITH {VIDEOS_CTE}, counted AS (
    FROM videos
    WHERE channel_title IS NOT NULL AND published_at IS NOT NULL AND engagement IS NOT NULL)
SELECT *
FROM (SELECT channel_title, day_name, publish_hour, count(*) AS videos,
             avg(engagement) AS slot_engagement
      FROM counted GROUP BY ALL HAVING count(*) >= 3)
JOIN (SELECT channel_title, avg(engagement) AS channel_engagement FROM counted GROUP BY ALL)
USING (channel_title)
QUALIFY row_number() OVER (PARTITION BY channel_title
                           ORDER BY round(slot_engagement, 6) DESC, day_name, publish_hour) = 1
"""

UPLOAD_CADENCE = f"""
WITH {VIDEOS_CTE}
SELECT channel_title, count(*) AS uploads, min(published_at) AS first_upload,
       max(published_at) AS last_upload, avg(gap) AS avg_gap_hours, median(gap) AS median_gap_hours,
       max(gap) AS max_gap_hours
FROM (SELECT *, (epoch(published_at) - lag(epoch(published_at))
                     OVER (PARTITION BY channel_title ORDER BY published_at)) / 3600 AS gap
      FROM videos WHERE published_at IS NOT NULL)
GROUP BY channel_title
"""

MONTHLY_TREND = f"""
WITH {VIDEOS_CTE}, dated AS (
    SELECT *, date_trunc('month', published_at)::DATE AS publish_month
    FROM videos WHERE published_at IS NOT NULL)
SELECT m.channel_title, m.publish_month,
       count(*) FILTER (v.publish_month = m.publish_month) AS uploads, count(*) AS uploads_to_date,
       avg(view_count) FILTER (v.publish_month = m.publish_month) AS avg_views,
       avg(view_count) FILTER (v.publish_month >= m.publish_month - INTERVAL 2 MONTH)
           AS avg_views_3m
FROM (SELECT DISTINCT channel_title, publish_month FROM dated) m
JOIN dated v
  ON v.channel_title IS NOT DISTINCT FROM m.channel_title AND v.publish_month <= m.publish_month
GROUP BY m.channel_title, m.publish_month
"""

ENGAGEMENT_BY_TYPE = f"""
WITH {VIDEOS_CTE}
SELECT definition, caption, count(*) AS videos, avg(view_count) AS avg_views,
       avg(engagement) AS avg_engagement,
       sum(engagement * view_count) / sum(view_count) AS pooled_engagement
FROM videos WHERE engagement IS NOT NULL GROUP BY ALL
"""

ENGAGEMENT_BY_DURATION = f"""
WITH {VIDEOS_CTE}
SELECT CASE WHEN duration_secs > 3600 THEN 'very_long' WHEN duration_secs > 1200 THEN 'long'
            WHEN duration_secs > 240 THEN 'medium' WHEN duration_secs > 60 THEN 'short'
            WHEN duration_secs > 0 THEN 'clip' ELSE 'unknown' END AS band,
       count(*) AS videos, avg(view_count) AS avg_views, median(view_count) AS median_views,
       avg(engagement) AS avg_engagement
FROM videos WHERE engagement IS NOT NULL GROUP BY band
"""

_MEASURES = (
    "comment_count duration_secs like_count tags_count title_length view_count".split()
)

CORRELATIONS = f"WITH {VIDEOS_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS videos,
           CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b})
           END AS correlation
    FROM videos WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(_MEASURES, 2)
)

TAG_PERFORMANCE = f"""
WITH {VIDEOS_CTE}, {VIDEO_TAGS_CTE}
SELECT tag, count(*) AS videos, count(DISTINCT channel_title) AS channels,
       avg(view_count) AS avg_views, avg(engagement) AS avg_engagement
FROM video_tags JOIN videos USING (video_id) GROUP BY tag
"""

BEST_TAGS = f"""
WITH {VIDEOS_CTE}, {VIDEO_TAGS_CTE}, tried AS (
    SELECT channel_title, tag, count(*) AS videos, avg(engagement) AS tag_engagement
    FROM video_tags JOIN videos USING (video_id)
    WHERE engagement IS NOT NULL GROUP BY ALL HAVING count(*) >= 3)
SELECT channel_title,
       row_number() OVER (PARTITION BY channel_title
                          ORDER BY tag_engagement::FLOAT DESC, tag)::INT AS rank_no,
       tag, videos, tag_engagement, tag_engagement / nullif(usual, 0) AS lift
FROM tried
JOIN (SELECT channel_title, avg(engagement) AS usual FROM videos GROUP BY ALL) USING (channel_title)
QUALIFY rank_no <= 3
"""

TAG_PAIRS = f"""
WITH {VIDEOS_CTE}, {VIDEO_TAGS_CTE}, counted AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS uses FROM video_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos,
       count(*) * (SELECT count(DISTINCT video_id) FROM video_tags) / (a.uses * b.uses) AS lift,
       avg(view_count) AS avg_views
FROM counted a JOIN counted b USING (video_id) JOIN videos USING (video_id)
WHERE a.tag < b.tag GROUP BY a.tag, b.tag, a.uses, b.uses HAVING count(*) >= 5
"""

COMMENT_WORDS = rf"""
WITH {COMMENT_RESPONSES_CTE}, {VIDEO_ITEMS_CTE}, newest AS (
    SELECT video_id, texts FROM comment_answers
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY run_id DESC, page_id DESC) = 1
), words AS (
    SELECT video_id, lower(unnest(regexp_extract_all(comment, '[\p{{L}}\p{{M}}]+'))) AS word
    FROM (SELECT video_id, unnest(texts) AS comment FROM newest)
), counts AS (
    SELECT channel_title, word, count(*) AS occurrences, count(DISTINCT video_id) AS videos
    FROM words
    JOIN (SELECT video_id, max(channel_title) AS channel_title FROM video_items GROUP BY video_id)
    USING (video_id)
    WHERE channel_title IS NOT NULL GROUP BY ALL)
SELECT channel_title,
       row_number() OVER (PARTITION BY channel_title
                          ORDER BY occurrences DESC, word)::INT AS rank_no,
       word, occurrences, videos
FROM counts QUALIFY rank_no <= 20
"""
