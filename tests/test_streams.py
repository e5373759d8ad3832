"""Test that live tables reach the same state regardless of arrival order, batching and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelstats.plans.sql import parse_pages_sql
from reelstats.schemas import STAR_TABLE_SCHEMAS
from reelstats.streaming import sql
from reelstats.streaming.channel_views import LiveChannelViews
from reelstats.streaming.trending import LiveTrending
from reelstats.streaming.video_details import LiveVideoDetails
from reelstats.streaming.warehouse import LiveWarehouse
from tests.helpers import assert_matches_sql, write_landing_file, rows

FINAL_STATE_SQL = {
    LiveWarehouse: sql.LATEST_COUNT_TABLE,
    LiveVideoDetails: sql.LATEST_VIDEO_DETAILS,
    LiveChannelViews: sql.CHANNEL_VIEW_SERIES,
    LiveTrending: sql.TRENDING_VIDEOS,
}


def read_landed_records(landing_path, table_name):
    return pq.read_table(Path(landing_path, f"{table_name}.parquet")).to_pylist()


@pytest.mark.parametrize(
    "live_table", FINAL_STATE_SQL, ids=lambda table_cls: table_cls.__name__
)
def test_final_state_matches_sql_after_out_of_order_rows_and_crash(
    spark, messy_landing, tmp_path, live_table
):
    class CrashingLiveTable(live_table):
        def apply(self, batch_df):
            super().apply(batch_df)
            raise OSError("made-up crash before the batch is committed")

    records = read_landed_records(messy_landing, live_table.source)
    landing_path = tmp_path / "landing"
    output_path = str(tmp_path / "output")

    live_table(spark, output_path).catch_up(
        write_landing_file(landing_path, live_table.source, records[0::4])
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        CrashingLiveTable(spark, output_path).catch_up(
            write_landing_file(landing_path, live_table.source, records[1::4])
        )
    write_landing_file(landing_path, live_table.source, records[2::4])
    write_landing_file(landing_path, live_table.source, records[3::4])
    result_df = live_table(spark, output_path).catch_up(
        str(landing_path), files_per_batch=1
    )

    assert_matches_sql(result_df, FINAL_STATE_SQL[live_table], messy_landing)


def test_warehouse_loads_newer_snapshots_and_ignores_stale_snapshots(spark, tmp_path):
    warehouse = LiveWarehouse(spark, str(tmp_path / "warehouse"))

    def ingest_snapshot(run_id, video_id):
        record = {
            "run_id": run_id,
            "video_id": video_id,
            "definition": "hd",
            "caption": True,
        }
        landing_path = write_landing_file(
            tmp_path / "landing", "snapshot_feed", [record]
        )
        return rows(warehouse.catch_up(landing_path), "run_id", "video_id")

    assert ingest_snapshot(1, "a") == [(1, "a")]
    assert ingest_snapshot(3, "c") == [(3, "c")]
    assert ingest_snapshot(2, "b") == [(3, "c")]
    assert list(warehouse.tables.read_all()) == list(STAR_TABLE_SCHEMAS)
    assert rows(warehouse.tables.read("info"), "video_id") == [("c",)]


def test_each_malformed_page_is_quarantined_once(spark, messy_landing, tmp_path):
    for _ in range(2):
        landing_path = write_landing_file(
            tmp_path, "video_pages", read_landed_records(messy_landing, "video_pages")
        )
    video_details = LiveVideoDetails(spark, str(tmp_path / "output"))
    video_details.catch_up(landing_path, files_per_batch=1)
    malformed_pages_sql = f"SELECT page_id, body FROM {parse_pages_sql('video_pages')} WHERE items IS NULL"
    assert_matches_sql(
        video_details.quarantine.read().select("page_id", "body"),
        malformed_pages_sql,
        landing_path,
    )


def test_late_arriving_file_with_old_mtime_is_processed(spark, tmp_path):
    channel_views = LiveChannelViews(spark, str(tmp_path / "output"))
    channel_views.catch_up(
        write_landing_file(tmp_path, "snapshot_feed", [{"run_id": 1, "video_id": "a"}])
    )
    processed_files = set(tmp_path.glob("snapshot_feed.parquet/*"))
    write_landing_file(tmp_path, "snapshot_feed", [{"run_id": 1, "video_id": "b"}])
    (late_file,) = set(tmp_path.glob("snapshot_feed.parquet/*")) - processed_files
    os.utime(late_file, (0, 0))
    assert rows(channel_views.catch_up(str(tmp_path)), "videos") == [(2,)]


def test_scheduled_stream_processes_existing_files_and_stays_active(spark, tmp_path):
    landing_path = write_landing_file(
        tmp_path, "snapshot_feed", [{"run_id": 1, "video_id": "a", "view_count": 5.0}]
    )
    channel_views = LiveChannelViews(spark, str(tmp_path / "output"))
    query = channel_views.start(landing_path)
    try:
        while query.lastProgress is None:
            assert not query.awaitTermination(1)
        assert rows(channel_views.read()) == [(1, None, 1, 5, 5)]
    finally:
        query.stop()
