"""Fixtures for the sample corpus and for running tests with both broadcast and salted joins."""

import pyarrow.parquet as pq
import pytest

from reelstats.operators import joins


@pytest.fixture(scope="session")
def sample_texts(sample_landing):
    table = pq.read_table(f"{sample_landing}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch, settings):
    if request.param == "salted":
        monkeypatch.setattr(joins, "SMALL_BYTES", -1)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return request.param
