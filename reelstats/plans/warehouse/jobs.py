"""Full-refresh load jobs for the warehouse tables.

The warehouse is a `TableSet`. Its six tables are replaced atomically, so their ids are always
consistent, and a failed load is recovered by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans.fetch.jobs import FetchReport, fetch_snapshot
from reelstats.plans.snapshots.cleaning import UNUSED_COLUMNS, clean_rows
from reelstats.plans.warehouse.audits import get_table_sizes
from reelstats.plans.warehouse.star import build_star
from reelstats.sources.snapshot_csv import read_snapshot
from reelstats.storage.scratch import scratch_scope, stage
from reelstats.storage.table_set import TableSet

logger = logging.getLogger(__name__)

OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
# Overhead added to each CSV file's size when packing files into partitions. It limits a 128 MB
# split to about 2,000 files, however small they are.
CSV_OPEN_COST_BYTES = 64 * 1024


@dataclass(frozen=True)
class LoadedTableStats:
    """Row and column counts of a warehouse table, measured after loading."""

    table_name: str
    row_count: int
    column_count: int


def load_snapshot(
    snapshot: DataFrame,
    destination: str,
    run_id: int | None = None,
    *,
    resume: bool = False,
) -> TableSet:
    """Clean a snapshot that is stored as a table and rebuild the six warehouse tables from it.

    Raises `TableLoadError` listing any tables that could not be written. With `resume`, a retry of
    the same run writes only the failed tables.
    """
    warehouse = TableSet(snapshot.sparkSession, destination)
    with scratch_scope(warehouse.spark):
        warehouse.replace(build_star(clean_rows(snapshot)), run_id, resume=resume)
    return warehouse


def load_snapshot_folder(
    spark: SparkSession,
    folder: str,
    destination: str,
    run_id: int | None = None,
    *,
    resume: bool = False,
) -> list[LoadedTableStats]:
    """Run `load_snapshot` on the CSV snapshot in `folder` and return the loaded table sizes."""
    with scratch_scope(spark):
        # Stage the rows so the CSV is parsed once. Each table then reads only the columns it needs.
        with _small_file_packing(spark):
            snapshot = stage(
                read_snapshot(spark, folder).drop(*UNUSED_COLUMNS), "snapshot"
            )
        warehouse = load_snapshot(snapshot, destination, run_id, resume=resume)
    table_stats = [
        LoadedTableStats(*row)
        for row in get_table_sizes(warehouse.read_all()).collect()
    ]
    logger.info("loaded %s: %s", destination, table_stats)
    return table_stats


def fetch_and_load(
    spark: SparkSession,
    landing: str,
    folder: str,
    destination: str,
    run_id: int | None = None,
    *,
    allow_empty: bool = False,
) -> tuple[FetchReport, list[LoadedTableStats]]:
    """Write all videos in a run's API responses as the CSV snapshot in `folder`, then load it.

    The two steps share only that folder, so `load_snapshot_folder` can be rerun independently.
    A run without videos raises an error and changes nothing, unless `allow_empty` is set.
    """
    fetch_report = fetch_snapshot(
        spark, landing, folder, run_id, listed_only=False, allow_empty=allow_empty
    )
    return fetch_report, load_snapshot_folder(
        spark, folder, destination, fetch_report.run_id
    )


@contextmanager
def _small_file_packing(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost so small files share a task, unless it is already set.

    Spark's default open cost is 4 MB per file. A folder of small files would then be staged as
    many tiny files, which every table's scan has to reopen.
    """
    if spark.conf.get(OPEN_COST_SETTING, None) is not None:
        yield
        return
    spark.conf.set(OPEN_COST_SETTING, CSV_OPEN_COST_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_COST_SETTING)
