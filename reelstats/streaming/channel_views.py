"""A live time series of video and view counts per channel, with one data point per snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from reelstats.plans.grains import aggregate_readings
from reelstats.schemas import BIGINT, DOUBLE, STRING, struct
from reelstats.storage.run_table import RunTable
from reelstats.streaming.live_table import LiveTable

_ROW_SCHEMA = struct(
    run_id=BIGINT, video_id=STRING, channel_title=STRING, view_count=DOUBLE
)
_SERIES_SCHEMA = struct(
    run_id=BIGINT,
    channel_title=STRING,
    videos=BIGINT,
    total_views=DOUBLE,
    avg_views=DOUBLE,
)


class LiveChannelViews(LiveTable):
    """Video count, total views and average views per run and channel.

    A late row may duplicate a video or change its channel, so aggregates are not additive across
    batches. The projected rows are stored by run, and each batch recomputes only the affected runs.
    """

    source = "snapshot_feed"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._rows = RunTable(spark, f"{path}/rows", _ROW_SCHEMA)
        self._series = RunTable(spark, f"{path}/series", _SERIES_SCHEMA)

    def prepare(self, rows: DataFrame) -> DataFrame:
        return rows.select(*_ROW_SCHEMA.names)

    def apply(self, batch_df: DataFrame) -> None:
        affected_run_ids = self._rows.append(batch_df)
        readings_df = aggregate_readings(
            self._rows.read_runs(affected_run_ids), ["channel_title", "view_count"]
        )
        self._series.replace_runs(
            readings_df.groupBy("run_id", "channel_title").agg(
                count("*").alias("videos"),
                F.sum("view_count").alias("total_views"),
                avg("view_count").alias("avg_views"),
            )
        )

    def read(self) -> DataFrame:
        return self._series.read()
