"""Run one corpus operator on a corpus directory and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelstats.llm import queries
from reelstats.session import build_session
from reelstats.storage.scratch import scratch_scope

JOBS = (
    queries.main_text,
    queries.warc_revisits,
    queries.language_id,
    queries.license_scan,
    queries.exact_dedup,
    queries.near_dedup,
    queries.line_dedup,
    queries.decontamination,
    queries.token_counts,
    queries.retrieval_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(prog="python -m reelstats.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--corpus", required=True, metavar="PATH", help="folder of the tables"
        )
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="new result folder"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        options.job(spark, options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
