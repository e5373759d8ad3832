"""Track video changes across runs.

The feed is first deduplicated to one reading per run and video. Each video's window partition
therefore holds at most one row per run, regardless of how many input rows the video has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    count,
    grouping,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from reelstats.functions.text import fingerprint, concat_matching_names
from reelstats.functions.times import SECONDS_PER_HOUR, seconds_between
from reelstats.operators import groups
from reelstats.operators.joins import (
    StagedLookup,
    broadcast_if_small,
    lookup_join,
    stage_lookup,
)
from reelstats.plans.grains import aggregate_readings
from reelstats.storage.scratch import stage
from reelstats.storage.table_set import replace_table

TRACKED_COLUMNS = (
    "channel_title",
    "title",
    "description",
    "tags",
    "view_count",
    "like_count",
    "comment_count",
    "definition",
    "caption",
)


def detect_changes_between_runs(feed: DataFrame) -> DataFrame:
    """Return the videos 'added', 'removed' or 'changed' in each run since the previous run.

    Deduplication and comparison share one shuffle on `video_id`. Only skewed videos need two
    shuffles, so that their rows are deduplicated before reaching a single task.
    """
    runs, skewed_videos = _get_runs_and_skewed_videos(feed)
    if not skewed_videos.row_count:
        return _detect_changes(_repartition_by_video(feed), runs)
    if not skewed_videos.small:
        # Too many skewed videos to broadcast, so splitting them out would itself shuffle the feed.
        return _detect_changes(feed, runs)
    non_skewed_rows = lookup_join(
        feed, skewed_videos.join_side, ["video_id"], "left_anti"
    )
    skewed_rows = lookup_join(feed, skewed_videos.join_side, ["video_id"], "left_semi")
    return _detect_changes(_repartition_by_video(non_skewed_rows), runs).union(
        _detect_changes(skewed_rows, runs)
    )


def _get_runs_and_skewed_videos(feed: DataFrame) -> tuple[StagedLookup, StagedLookup]:
    """Build lookups of adjacent runs and of videos with far more rows than runs, in one scan."""
    group_counts = feed.groupingSets(
        [["run_id"], ["video_id"]], "run_id", "video_id"
    ).agg(count("*").alias("rows"), (grouping("video_id") == 1).alias("is_run"))
    run_id = col("run_id")
    row_count = col("rows")
    is_run = col("is_run")
    staged_counts = stage(
        group_counts.filter(is_run | (row_count > groups.LIGHT_GROUP_ROWS)),
        "feed-sizes",
    )
    run_window = Window.orderBy("run_id")
    adjacent_runs = {
        "run_before": lag(run_id).over(run_window),
        "run_after": lead(run_id).over(run_window),
    }
    runs = stage_lookup(
        staged_counts.filter(is_run).select("run_id").withColumns(adjacent_runs), "runs"
    )
    # A video's task gets one row per run either way, so a long history does not count as skew.
    skewed_videos = (
        staged_counts.filter(row_count > runs.row_count + groups.LIGHT_GROUP_ROWS)
        .select("video_id")
        .dropna()
    )
    return runs, stage_lookup(skewed_videos, "heavy-videos")


def _detect_changes(feed: DataFrame, runs: StagedLookup) -> DataFrame:
    """Return change records for the videos in `feed`, which must contain all their rows.

    Additions and updates are detected with `lag` and removals with `lead`, which avoids a
    self-join between runs.
    """
    current_run_id = col("run_id")
    readings = aggregate_readings(feed, TRACKED_COLUMNS).withColumns(
        {name: fingerprint(col(name)) for name in ("description", "tags")}
    )
    compared = lookup_join(readings, runs.join_side, ["run_id"]).withColumns(
        {
            "was_there": _previous_value("run_id").eqNullSafe(col("run_before")),
            "stays": lead(current_run_id)
            .over(_video_history_window())
            .eqNullSafe(col("run_after")),
            "differences": concat_matching_names(
                {name: _has_changed(name) for name in TRACKED_COLUMNS}
            ),
        }
    )

    def build_change(
        run_id_col: str,
        previous_run_id_col: str,
        change_type: str,
        changed_columns: Column,
    ) -> Column:
        return struct(
            col(run_id_col).alias("run_id"),
            "video_id",
            col(previous_run_id_col).alias("previous_run_id"),
            lit(change_type).alias("change_type"),
            changed_columns.alias("changed_columns"),
        )

    differences = col("differences")
    null_string = lit(None).cast("string")
    addition_or_update = (
        when(col("run_before").isNull(), None)
        .when(
            ~col("was_there"),
            build_change("run_id", "run_before", "added", null_string),
        )
        .when(
            differences != "",
            build_change("run_id", "run_before", "changed", differences),
        )
    )
    removal = when(
        ~col("stays"), build_change("run_after", "run_id", "removed", null_string)
    )
    return compared.select(inline(array(addition_or_update, removal))).filter(
        col("change_type").isNotNull()
    )


def compute_view_growth(feed: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Compute view and like deltas between a video's consecutive readings with non-null views."""
    readings = aggregate_readings(feed, ["view_count", "like_count"]).dropna(
        subset=["view_count"]
    )
    elapsed = col("elapsed_secs")
    return (
        lookup_join(readings, broadcast_if_small(fetch_runs), ["run_id"], "left")
        .select(
            "video_id",
            "run_id",
            _previous_value("run_id").alias("previous_run_id"),
            (col("view_count") - _previous_value("view_count")).alias("views_gained"),
            (col("like_count") - _previous_value("like_count")).alias("likes_gained"),
            seconds_between(_previous_value("triggered_at"), col("triggered_at")).alias(
                "elapsed_secs"
            ),
        )
        .filter(col("previous_run_id").isNotNull())
        .withColumn(
            "views_per_hour",
            when(elapsed > 0, col("views_gained") * SECONDS_PER_HOUR / elapsed),
        )
    )


def build_title_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each video's title and channel title, versioned by run."""
    is_new_version = (
        _previous_value("run_id").isNull()
        | _has_changed("title")
        | _has_changed("channel_title")
    )
    return (
        aggregate_readings(feed, ["title", "channel_title", "view_count"])
        .withColumn("starts_version", is_new_version)
        .filter("starts_version")
        .select(
            "video_id",
            row_number().over(_video_history_window()).alias("version_no"),
            "title",
            "channel_title",
            col("run_id").alias("from_run_id"),
            lead("run_id").over(_video_history_window()).alias("to_run_id"),
            col("view_count").alias("views_at_start"),
        )
    )


def store_title_history(feed: DataFrame, destination: str) -> DataFrame:
    """Rebuild and overwrite the `title_history` table, and return it."""
    return replace_table(build_title_history(feed), destination, "title_history")


def _repartition_by_video(feed: DataFrame) -> DataFrame:
    # Repeated text compresses well, so partitions coalesced by size would be expensive to sort.
    num_partitions = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return feed.repartition(num_partitions, "video_id")


def _video_history_window() -> WindowSpec:
    return Window.partitionBy("video_id").orderBy("run_id")


def _previous_value(name: str) -> Column:
    return lag(name).over(_video_history_window())


def _has_changed(name: str) -> Column:
    return ~col(name).eqNullSafe(_previous_value(name))
