"""DuckDB reference SQL for the snapshot queries."""

from reelstats.plans.sql import (
    CSV_RECORDS_CTE,
    CSV_ROWS_CTE,
    duration,
    fill_missing_sql,
    finite_or_null_sql,
    flag,
    integer,
    matching_names_sql,
    number,
    extract_quoted_tags_sql,
    snapshot_time_sql,
    local_weekday_sql,
)
from reelstats.schemas import BOOLEAN, DOUBLE, INT, SNAPSHOT_SCHEMA, STRING

_STRING_COLUMNS = [field.name for field in SNAPSHOT_SCHEMA if field.dataType == STRING]
_DOUBLE_COLUMNS = [field.name for field in SNAPSHOT_SCHEMA if field.dataType == DOUBLE]

CSV_SNAPSHOT = f"WITH {CSV_ROWS_CTE} SELECT * FROM csv_rows"

_TYPE_PARSERS = {DOUBLE: number, INT: integer, BOOLEAN: flag}
_INVALID_FIELD_CONDITIONS = {
    field.name: f"fields[{index}] IS NOT NULL AND {_TYPE_PARSERS[field.dataType](f'fields[{index}]')} IS NULL"
    for index, field in enumerate(SNAPSHOT_SCHEMA, start=1)
    if field.dataType in _TYPE_PARSERS
}

CSV_REJECTS = f"""
WITH {CSV_RECORDS_CTE}
SELECT file_id, fields[1] AS video_id, len(fields)::INT AS field_count,
       {matching_names_sql(_INVALID_FIELD_CONDITIONS)} AS bad_columns
FROM csv_records WHERE field_count <> 19 OR bad_columns <> ''
"""

EXPORTED_SNAPSHOT = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _STRING_COLUMNS)},
                  {", ".join(f"{finite_or_null_sql(name)} AS {name}" for name in _DOUBLE_COLUMNS)})
FROM video_snapshot
"""

ARCHIVE_INVENTORY = """
SELECT run_id, channel_title, count(*) AS row_count, count(DISTINCT video_id) AS videos,
       make_timestamp(epoch_us(max(landed_at))) AS last_landed_at
FROM (FROM video_snapshot UNION ALL BY NAME FROM snapshot_feed) GROUP BY ALL
"""

CLEAN_SNAPSHOT = f"""
SELECT * REPLACE ({snapshot_time_sql("published_at")} AS published_at)
FROM (SELECT DISTINCT * FROM {fill_missing_sql("video_snapshot")})
"""


def _build_profile_sql(name: str) -> str:
    is_nan = f"isnan({name})" if name in _DOUBLE_COLUMNS else "false"
    is_empty = f"{name} = ''" if name in _STRING_COLUMNS else "false"
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({is_nan}) AS nan_count, count(*) FILTER ({is_empty}) AS empty_count,
           count(DISTINCT {name}) FILTER (NOT ({is_nan} OR {is_empty})) AS distinct_count
    FROM video_snapshot"""


COLUMN_PROFILE = " UNION ALL ".join(map(_build_profile_sql, SNAPSHOT_SCHEMA.names))

_CONFLICT_CONDITIONS = {
    name: f"count(DISTINCT {name}) + max(({name} IS NULL)::INT) > 1"
    for name in SNAPSHOT_SCHEMA.names
    if name not in ("video_id", "favourite_count", "duration")
}

DUPLICATE_VIDEOS = f"""
SELECT video_id, count(*) AS raw_rows, count(DISTINCT cleaned) AS clean_rows,
       {matching_names_sql(_CONFLICT_CONDITIONS)} AS differing_columns
FROM {fill_missing_sql("video_snapshot")} cleaned
WHERE video_id IS NOT NULL GROUP BY video_id HAVING count(*) > 1
"""

_STALE_CONDITIONS = {
    "publish_day_name": "new_publish_day_name IS NOT NULL"
    " AND publish_day_name IS DISTINCT FROM new_publish_day_name",
    **{
        name: f"new_{name} IS NOT NULL AND ({name} IS NULL OR isnan({name}::DOUBLE)"
        f" OR abs({name}::DOUBLE - new_{name}) > abs(new_{name}) / 1e6)"
        for name in (
            "duration_secs",
            "tags_count",
            "like_ratio",
            "comment_ratio",
            "title_length",
        )
    },
}

REPAIRED_ROWS = f"""
SELECT video_id,
       {", ".join(f"if({stale}, new_{name}, {name}) AS {name}" for name, stale in _STALE_CONDITIONS.items())},
       {matching_names_sql(_STALE_CONDITIONS)} AS repaired
FROM (SELECT *,
             {local_weekday_sql("published_at", snapshot_time_sql("published_at"))} AS new_publish_day_name,
             {duration("duration")} AS new_duration_secs,
             coalesce(len({extract_quoted_tags_sql("tags")}), 0)::INT AS new_tags_count,
             nullif({finite_or_null_sql("view_count")}, 0) AS views,
             {finite_or_null_sql("like_count")} / views * 1000 AS new_like_ratio,
             {finite_or_null_sql("comment_count")} / views * 1000 AS new_comment_ratio,
             length(title)::INT AS new_title_length
      FROM video_snapshot)
WHERE repaired <> ''
"""
