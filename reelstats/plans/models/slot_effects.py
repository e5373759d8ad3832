"""Estimate the effect of publish slot (hour of the week) on views, controlling for channel size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, log1p, weekday

from reelstats.functions.times import DAY_NAMES, HOURS_PER_DAY, utc_date, utc_hour
from reelstats.schemas import BIGINT, DOUBLE, INT, STRING, struct

NUM_SLOTS = len(DAY_NAMES) * HOURS_PER_DAY
# Ridge penalty that shrinks each slot effect towards 0, equivalent to this many average videos.
SLOT_PENALTY = 10.0

_RESULT_SCHEMA = struct(
    day_name=STRING, publish_hour=INT, videos=BIGINT, view_factor=DOUBLE
)


def fit_slot_effects(videos: DataFrame, penalty: float = SLOT_PENALTY) -> DataFrame:
    """Estimate the multiplier on a channel's baseline views for each UTC weekday and hour.

    Fits ln(1 + views) = channel effect + slot effect by least squares, with a ridge penalty on the
    slots. The optimal channel effect is the mean residual after slot effects, so it can be
    eliminated. Each channel then contributes to one system of 168 normal equations, which is
    solved in closed form after a single pass over the videos.
    """
    published_at = col("published_at")
    slot = weekday(utc_date(published_at)) * HOURS_PER_DAY + utc_hour(published_at)
    channels = (
        videos.dropna(subset=["channel_title", "published_at"])
        .filter(col("view_count") >= 0)
        .groupBy("channel_title", slot.alias("slot"))
        .agg(count("*").alias("videos"), F.sum(log1p("view_count")).alias("log_views"))
        .groupBy("channel_title")
        .agg(collect_list(F.struct("slot", "videos", "log_views")).alias("slots"))
    )
    equations = _build_normal_equations(channels.select("slots"))
    cross_terms = equations[:, :NUM_SLOTS]
    rhs = equations[:, NUM_SLOTS]
    counts = equations[:, NUM_SLOTS + 1]
    effects = np.linalg.solve(np.diag(counts + penalty) - cross_terms, rhs)

    observed_slots = np.flatnonzero(counts)
    days, hours = np.divmod(observed_slots, HOURS_PER_DAY)
    columns = [
        np.array(DAY_NAMES)[days],
        hours,
        counts[observed_slots],
        np.exp(effects[observed_slots]),
    ]
    return videos.sparkSession.createDataFrame(
        pa.table(columns, names=_RESULT_SCHEMA.names), _RESULT_SCHEMA
    )


def _build_normal_equations(channels: DataFrame) -> np.ndarray:
    """Return one row per slot: within-channel cross terms, right-hand side and video count."""
    width = NUM_SLOTS + 2

    # Nested so that it is pickled by value and executors do not need to import this package.
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((NUM_SLOTS, width))
        for batch in batches:
            slot_stats = batch["slots"].flatten()
            channel_indices = np.repeat(
                np.arange(len(batch)), batch["slots"].value_lengths()
            )
            counts, log_views = np.zeros((2, len(batch), NUM_SLOTS))
            counts[channel_indices, slot_stats.field("slot")] = slot_stats.field(
                "videos"
            )
            log_views[channel_indices, slot_stats.field("slot")] = slot_stats.field(
                "log_views"
            )
            shares = counts / counts.sum(axis=1, keepdims=True)
            rhs = log_views.sum(axis=0) - shares.T @ log_views.sum(axis=1)
            total += np.column_stack([shares.T @ counts, rhs, counts.sum(axis=0)])
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"entry": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums = channels.mapInArrow(
        aggregate_partition, struct(entry=BIGINT, value=DOUBLE)
    )
    sums = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    equations = np.zeros(NUM_SLOTS * width)
    equations[sums["entry"].to_numpy()] = sums["value"].to_numpy()
    return equations.reshape(NUM_SLOTS, width)
