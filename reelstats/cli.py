"""Run the reelstats jobs. Paths can be on any file system that Spark can access."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelstats.catalog import QUERIES
from reelstats.plans.fetch.intake import land_calls, land_snapshot
from reelstats.plans.fetch.jobs import (
    fetch_snapshot,
    screen_videos,
    store_comment_lists,
    store_video_details,
)
from reelstats.plans.fetch.refetch import plan_refetch
from reelstats.plans.history.state import merge_into_state
from reelstats.plans.history.videos import store_title_history
from reelstats.plans.insights.dashboard import refresh_dashboards
from reelstats.plans.snapshots.archive import archive_snapshots
from reelstats.plans.snapshots.cleaning import store_clean_snapshot
from reelstats.plans.snapshots.quality import validate_files
from reelstats.plans.snapshots.repair import store_repaired_snapshot
from reelstats.plans.warehouse.jobs import fetch_and_load, load_snapshot_folder
from reelstats.plans.warehouse.keys import extend_channel_dimension
from reelstats.schemas import API_CALL_SCHEMA, LANDING_TABLE_SCHEMAS
from reelstats.session import build_session
from reelstats.sources.landing import read_table
from reelstats.sources.snapshot_csv import export_run, unpack_files, write_snapshot
from reelstats.storage.scratch import scratch_scope
from reelstats.storage.table_set import TableSet
from reelstats.streaming.channel_views import LiveChannelViews
from reelstats.streaming.trending import LiveTrending
from reelstats.streaming.video_details import LiveVideoDetails
from reelstats.streaming.warehouse import LiveWarehouse

_SNAPSHOT_TABLES = ("snapshot_feed", "video_snapshot")

# Jobs called as job(df, output), with the landing tables each accepts. The first is the default.
TABLE_JOBS = {
    "details": (store_video_details, ("video_pages",)),
    "screen": (screen_videos, ("video_pages",)),
    "comments": (store_comment_lists, ("comment_pages",)),
    "refetch": (plan_refetch, ("call_log",)),
    "validate": (validate_files, ("snapshot_files",)),
    "unpack": (unpack_files, ("snapshot_files",)),
    "export": (write_snapshot, ("video_snapshot",)),
    "clean": (store_clean_snapshot, ("video_snapshot",)),
    "repair": (store_repaired_snapshot, ("video_snapshot",)),
    "archive": (archive_snapshots, _SNAPSHOT_TABLES),
    "merge-state": (merge_into_state, _SNAPSHOT_TABLES),
    "key-channels": (extend_channel_dimension, _SNAPSHOT_TABLES),
    "title-history": (store_title_history, ("snapshot_feed",)),
}

LIVE_TABLES = {
    "warehouse": LiveWarehouse,
    "video-details": LiveVideoDetails,
    "channel-views": LiveChannelViews,
    "trending": LiveTrending,
}

_PATH_ARG_HELP = {
    "log": "file or folder of the fetcher's call log",
    "landing": "folder of the landed Parquet tables",
    "snapshot": "folder of the CSV snapshot",
    "warehouse": "folder of the six warehouse tables",
    "tables": "folder of a warehouse, of dashboards or of another set of tables",
    "output": "folder that the result is kept in",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Jobs report their counts through the `reelstats` logger."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:26} {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelstats").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        options.run(spark, options)


def _run_land_calls(spark: SparkSession, options: Namespace) -> None:
    """Ingest a fetcher's raw API call log into the four page tables."""
    land_calls(
        spark.read.load(options.log, options.format, API_CALL_SCHEMA), options.landing
    )


def _run_land_snapshot(spark: SparkSession, options: Namespace) -> None:
    """Ingest a CSV snapshot into the feed read by the history jobs and live tables."""
    land_snapshot(spark, options.snapshot, options.landing, options.run_id)


def _run_fetch(spark: SparkSession, options: Namespace) -> None:
    """Build the CSV snapshot from a run's landed API pages."""
    fetch_snapshot(spark, options.landing, options.snapshot, options.run_id)


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Export one run of the snapshot feed as a CSV snapshot."""
    feed_df = read_table(spark, options.landing, "snapshot_feed")
    export_run(feed_df, options.run_id, options.snapshot)


def _run_load(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the six warehouse tables with data from a CSV snapshot."""
    load_snapshot_folder(
        spark,
        options.snapshot,
        options.warehouse,
        options.run_id,
        resume=options.resume,
    )


def _run_fetch_and_load(spark: SparkSession, options: Namespace) -> None:
    """Write all videos the API returned in a run to a CSV snapshot, then load it."""
    fetch_and_load(
        spark, options.landing, options.snapshot, options.warehouse, options.run_id
    )


def _run_dashboards(spark: SparkSession, options: Namespace) -> None:
    """Refresh the five dashboard datasets from the warehouse."""
    refresh_dashboards(TableSet(spark, options.warehouse), options.output)


def _run_publish(spark: SparkSession, options: Namespace) -> None:
    """Publish stored tables to a persistent catalog as views that reflect each refresh."""
    TableSet(spark, options.tables).publish(options.database)


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement against stored tables by name, without requiring a catalog."""
    TableSet(spark, options.tables).attach()
    _write_or_show(spark.sql(options.statement), options.output)


def _run_table_job(spark: SparkSession, options: Namespace) -> None:
    df = read_table(spark, options.landing, options.table)
    if options.run_id is not None:
        df = df.filter(col("run_id") == options.run_id)
    options.job(df, options.output)


def _run_live_table(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming query that updates a live table every five minutes."""
    stream = LIVE_TABLES[options.table](spark, options.output).start(
        options.landing, once=options.once, files_per_batch=options.files_per_batch
    )
    stream.awaitTermination()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a query, and write its result or show its first rows."""
    _write_or_show(QUERIES[options.name](spark, options.landing), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reelstats", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str, job: Callable | None = None
    ) -> ArgumentParser:
        summary = _get_docstring_summary(job or handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler, job=job, run_id=None)
        for arg in path_args:
            subparser.add_argument(
                f"--{arg}", required=True, metavar="PATH", help=_PATH_ARG_HELP[arg]
            )
        return subparser

    land_calls_parser = add_command("land-calls", _run_land_calls, "log", "landing")
    land_calls_parser.add_argument(
        "--format", choices=("json", "parquet"), default="json"
    )
    land_snapshot_parser = add_command(
        "land-snapshot", _run_land_snapshot, "snapshot", "landing"
    )
    for subparser in (
        land_snapshot_parser,
        add_command("export-run", _run_export, "landing", "snapshot"),
    ):
        subparser.add_argument(
            "--run-id", type=int, required=True, help="the snapshot's run"
        )

    fetch_parser = add_command("fetch", _run_fetch, "landing", "snapshot")
    load_parser = add_command("load", _run_load, "snapshot", "warehouse")
    load_parser.add_argument(
        "--run-id", type=int, help="the run that took the snapshot"
    )
    load_parser.add_argument(
        "--resume", action="store_true", help="finish a failed load of that run"
    )
    fetch_and_load_parser = add_command(
        "fetch-and-load", _run_fetch_and_load, "landing", "snapshot", "warehouse"
    )
    for subparser in (fetch_parser, fetch_and_load_parser):
        subparser.add_argument("--run-id", type=int, help="default: the newest run")
    add_command("dashboards", _run_dashboards, "warehouse", "output")
    add_command("publish", _run_publish, "tables").add_argument(
        "--database", required=True
    )

    for name, (job, tables) in TABLE_JOBS.items():
        subparser = add_command(name, _run_table_job, "landing", "output", job=job)
        subparser.add_argument("--table", choices=tables, default=tables[0])
        if "run_id" in LANDING_TABLE_SCHEMAS[tables[0]].names:
            subparser.add_argument("--run-id", type=int, help="default: all runs")

    follow_parser = add_command("follow", _run_live_table, "landing", "output")
    follow_parser.add_argument("table", choices=LIVE_TABLES)
    follow_parser.add_argument(
        "--once", action="store_true", help="take in what has landed, then stop"
    )
    follow_parser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="pace work on a backlog"
    )

    query_parser = add_command("query", _run_query, "landing")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see `reelstats list`"
    )
    sql_parser = add_command("sql", _run_sql, "tables")
    sql_parser.add_argument("statement")
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--output", metavar="PATH", help="new Parquet folder for the result"
        )
    subparsers.add_parser("list", help="List the queries.")
    return parser
