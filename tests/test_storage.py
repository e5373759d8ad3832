"""Test that stored tables stay consistent after failed, repeated and interrupted writes."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.storage.files import OwnedFolder
from reelstats.storage.merged_table import MergedTable
from reelstats.storage.run_table import RunTable
from reelstats.storage.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    scratch_scope,
    stage,
)
from reelstats.storage.table_set import TableLoadError, TableSet
from tests.helpers import make_failing_df, make_df, rows


def get_row_counts(tables):
    return {name: df.count() for name, df in tables.read_all().items()}


def test_replace_is_atomic_and_reports_failed_table(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.replace({"a": spark.range(1), "b": spark.range(1)}, run_id=1)

    with pytest.raises(TableLoadError, match="could not load a;"):
        tables.replace({"a": make_failing_df(spark), "b": spark.range(2)}, run_id=2)

    assert (tables.release().run_id, get_row_counts(tables)) == (1, {"a": 1, "b": 1})
    assert (tmp_path / "green" / "b" / "_SUCCESS").exists()
    tables.replace({"a": spark.range(2), "b": spark.range(2)}, run_id=2)
    assert (tables.release().run_id, get_row_counts(tables)) == (2, {"a": 2, "b": 2})


@pytest.mark.parametrize(
    ("failed_run", "resumed_run", "rows_of_b"), [(2, 2, 2), (2, 3, 3), (None, None, 3)]
)
def test_resume_reuses_only_tables_written_by_same_run(
    spark, tmp_path, failed_run, resumed_run, rows_of_b
):
    tables = TableSet(spark, str(tmp_path))
    for _ in range(2):
        tables.replace(
            {"a": spark.range(1), "b": spark.range(1), "c": spark.range(1)}, failed_run
        )
    with pytest.raises(TableLoadError):
        tables.replace({"a": make_failing_df(spark), "b": spark.range(2)}, failed_run)

    tables.replace(dict.fromkeys("abc", spark.range(3)), resumed_run, resume=True)

    assert get_row_counts(tables) == {"a": 3, "b": rows_of_b, "c": 3}


def test_partially_written_release_manifest_is_ignored(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.replace({"a": spark.range(1)})
    (tmp_path / "green").mkdir()
    (tmp_path / "green" / "release.json").write_text('{"number": 1, "run')
    assert get_row_counts(tables) == {"a": 1}
    tables.replace({"a": spark.range(2)})
    assert get_row_counts(tables) == {"a": 2}


def test_read_raises_before_first_load(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TableSet(spark, str(tmp_path)).read("a")


def test_published_views_reflect_every_refresh(spark, tmp_path):
    TableSet(spark, str(tmp_path)).replace({"count": spark.range(1)})
    TableSet(spark, str(tmp_path)).publish("followed")
    for row_count in (2, 3, 4):
        TableSet(spark, str(tmp_path)).replace({"count": spark.range(row_count)})
        assert spark.sql("SELECT * FROM followed.count").count() == row_count
    assert (
        f"file:{tmp_path}" in spark.sql("SHOW CREATE TABLE followed.count").first()[0]
    )


def test_refresh_and_attach_do_not_require_publisher_catalog(spark, tmp_path, caplog):
    TableSet(spark, str(tmp_path)).replace({"count": spark.range(1)})
    TableSet(spark, str(tmp_path)).publish("forgotten")
    assert "end with this application" in caplog.text
    spark.sql("DROP DATABASE forgotten CASCADE")

    reader_session = spark.newSession()
    TableSet(reader_session, str(tmp_path)).attach()
    assert reader_session.sql("SELECT * FROM count").count() == 1

    TableSet(spark.newSession(), str(tmp_path)).replace({"count": spark.range(2)})
    TableSet(reader_session, str(tmp_path)).attach()
    assert (
        reader_session.table("count").count()
        == reader_session.table("forgotten.count").count()
        == 2
    )


def test_merged_table_upserts_are_order_independent_idempotent_and_compacted(
    spark, tmp_path
):
    def get_latest_versions(df):
        return df.groupBy("key").agg(F.max("version").alias("version"))

    table = MergedTable(spark, str(tmp_path), get_latest_versions)
    table.upsert(
        make_df(spark, [(key, 0) for key in range(500)], "key INT, version INT")
    )
    for version in (3, 1, 3, 2, 1, 2):
        table.upsert(make_df(spark, [(0, version)], "key INT, version INT"))
        assert rows(table.read()) == [(0, 3), *[(key, 0) for key in range(1, 500)]]
    assert 0 < TableSet(spark, str(tmp_path)).release().number < 3


def test_run_table_rejects_columns_not_in_schema(spark, tmp_path):
    table = RunTable(
        spark, str(tmp_path), StructType.fromDDL("run_id BIGINT, title STRING")
    )
    with pytest.raises(ValueError, match="surprise"):
        table.replace_runs(make_df(spark, [(1, "x")], "run_id BIGINT, surprise STRING"))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = stage(spark.range(2), "outside")
    with scratch_scope(spark):
        scoped_path = Path(
            stage(spark.range(3), "inside").inputFiles()[0].removeprefix("file://")
        )
        assert scoped_path.exists() and scoped_path.is_relative_to(
            spark.conf.get(CHECKPOINT_SETTING)
        )
    assert not scoped_path.exists()
    assert unscoped_df.count() == 2


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_scratch_path(cluster_session, "table")


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))
