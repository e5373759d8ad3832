"""Shared fixtures for the Spark session and landing directories."""

import os
from pathlib import Path

import pytest

from reelstats.schemas import LANDING_TABLE_SCHEMAS
from reelstats.session import build_session
from tests.helpers import write_landing_file, rows
from tests.messy_tables import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset with DST to verify that results are time zone independent.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_landing():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_landing(tmp_path_factory):
    folder = tmp_path_factory.mktemp("messy")
    for name, records in generate_messy_tables(seed=7).items():
        write_landing_file(folder, name, records)
    return str(folder)


@pytest.fixture(scope="session")
def empty_landing(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in LANDING_TABLE_SCHEMAS:
        write_landing_file(folder, name, [])
    return str(folder)


@pytest.fixture(params=["sample", "messy", "empty"])
def any_landing(request):
    return request.getfixturevalue(f"{request.param}_landing")


@pytest.fixture
def table(tmp_path):
    """Append tuples to a landing table, given a space-separated string of column names."""

    def append_records(name, columns, *records):
        row_dicts = [
            dict(zip(columns.split(), record, strict=True)) for record in records
        ]
        write_landing_file(
            tmp_path,
            name,
            [{"video_id": f"v{i}"} | row for i, row in enumerate(row_dicts)],
        )

    return append_records


@pytest.fixture
def report(spark, tmp_path, table):
    """Write any tuples to `video_snapshot`, then run a query. Video IDs default to v0, v1, ..."""

    def run_query(query, columns=None, *records):
        if columns:
            table("video_snapshot", columns, *records)
        return rows(query(spark, str(tmp_path)))

    return run_query
