"""Test loading the six star schema tables from a hand-written snapshot with synthetic errors."""

from datetime import datetime

import pytest

from reelstats.operators import joins
from reelstats.plans.insights.dashboard import DATASETS, refresh_dashboards
from reelstats.plans.snapshots.cleaning import clean_rows, store_clean_snapshot
from reelstats.plans.snapshots.repair import store_repaired_snapshot
from reelstats.plans.warehouse import jobs
from reelstats.plans.warehouse.star import build_info, build_star, join_info_dimensions
from reelstats.schemas import SNAPSHOT_SCHEMA, STAR_TABLE_SCHEMAS
from reelstats.sources.snapshot_csv import HEADER, read_snapshot
from reelstats.storage.table_set import TableLoadError, TableSet
from tests.helpers import make_failing_df, make_df, rows

CSV_RECORDS = """\
twice,C,T,"a\n""b""\\",['x'],2024-01-01 10:00:00+00:00,20000001,4,,2,PT5S,hd,True,Monday,5,1,1,1,1
twice,C,T,"a\n""b""\\",['x'],2024-01-01 10:00:00+00:00,20000001,4,9,2,PT5S,hd,True,Monday,5,1,1,1,1
twice,C,T,"a\n""b""\\",['x'],2024-01-01 15:30:00+05:30,20000001,5,,2,PT5S,hd,True,Monday,5,1,1,1,1
gaps,C,T,,,junk,,abc,,,PT5S,sd,false,,0 days 00:00:05,0,inf,,1
lost,C,T, ,[],2024-01-01 10:00:00.5+00:00,0,2,,0,PT5S,hd,weird,Monday,5,0,,,1
"""


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("snapshot")
    (path / "data.csv").write_text(",".join(HEADER) + "\n" + CSV_RECORDS)
    return str(path)


def make_single_video_df(spark, video_id, definition):
    record = {
        "video_id": video_id,
        "definition": definition,
        "caption": True,
        "view_count": 10.0,
        "published_at": "2024-01-01 10:00:00Z",
        "publish_day_name": "Monday",
    }
    return make_df(spark, [record], SNAPSHOT_SCHEMA)


def test_star_schema_load_is_idempotent(spark, folder, tmp_path):
    expected = {
        "info": [("gaps", "C", "T", 1, 1), ("twice", "C", "T", 0, 2)],
        "description": [
            ("gaps", "N/A", "N/A"),
            ("lost", " ", "[]"),
            ("twice", 'a\n"b"\\', "['x']"),
        ],
        "count": [
            ("gaps", None, None, 0, 0, 0, 0, 0, 1),
            ("lost", 5, 0, 2, 0, 0, 0, 0, 1),
            ("twice", 5, 20_000_001, 4, 2, 1, 1, 1, 1),
            ("twice", 5, 20_000_001, 5, 2, 1, 1, 1, 1),
        ],
        "publish_info": [
            ("gaps", None, None),
            ("lost", None, "Monday"),
            ("twice", datetime(2024, 1, 1, 10), "Monday"),
        ],
        "definition": [("hd", 0), ("sd", 1)],
        "caption": [(None, 0), (False, 1), (True, 2)],
    }
    for _ in range(2):
        table_stats = jobs.load_snapshot_folder(spark, folder, str(tmp_path))
        tables = TableSet(spark, str(tmp_path)).read_all()
        assert {name: rows(df) for name, df in tables.items()} == expected
        assert {name: df.schema for name, df in tables.items()} == STAR_TABLE_SCHEMAS
        assert table_stats == [
            jobs.LoadedTableStats(name, len(table_rows), len(table_rows[0]))
            for name, table_rows in expected.items()
        ]


@pytest.mark.parametrize("resume", [False, True])
def test_failed_reload_recovers_on_retry(spark, tmp_path, monkeypatch, resume):
    def read_video_definitions(warehouse):
        star_tables = warehouse.read_all()
        return rows(
            join_info_dimensions(star_tables).join(star_tables["count"], "video_id"),
            "video_id",
            "definition",
        )

    def build_star_with_failing_definition(cleaned_df):
        return build_star(cleaned_df) | {"definition": make_failing_df(spark)}

    warehouse = jobs.load_snapshot(
        make_single_video_df(spark, "old", "sd"), str(tmp_path)
    )
    new_snapshot_df = make_single_video_df(spark, "new", "hd")
    with monkeypatch.context() as patch, pytest.raises(TableLoadError) as exc_info:
        patch.setattr(jobs, "build_star", build_star_with_failing_definition)
        jobs.load_snapshot(new_snapshot_df, str(tmp_path), run_id=2)

    assert list(exc_info.value.failures) == ["definition"]
    assert read_video_definitions(warehouse) == [("old", "sd")]
    jobs.load_snapshot(new_snapshot_df, str(tmp_path), run_id=2, resume=resume)
    assert read_video_definitions(warehouse) == [("new", "hd")]


def test_small_files_are_coalesced_in_staging_and_match_single_file_load(
    spark, tmp_path, monkeypatch
):
    def build_star_spy(cleaned_df):
        staged_files.extend(cleaned_df.inputFiles())
        return build_star(cleaned_df)

    def load_and_collect(source_path, warehouse_name):
        jobs.load_snapshot_folder(
            session, str(source_path), f"{tmp_path}/{warehouse_name}"
        )
        tables = TableSet(session, f"{tmp_path}/{warehouse_name}").read_all()
        return {name: rows(df) for name, df in tables.items()}

    session, staged_files = spark.newSession(), []
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    header = ",".join(HEADER) + "\n"
    csv_bodies = [CSV_RECORDS, "", "," * 18 + "\n", "short,C\n"]
    (tmp_path / "one.csv").write_text(header + "".join(csv_bodies))
    (tmp_path / "many").mkdir()
    for index, body in enumerate(csv_bodies * 25):
        (tmp_path / "many" / f"{index}.csv").write_text(header + body)

    expected = load_and_collect(tmp_path / "one.csv", "from-one")
    monkeypatch.setattr(jobs, "build_star", build_star_spy)
    assert load_and_collect(tmp_path / "many", "from-many") == expected
    assert len(staged_files) == 2


@pytest.mark.parametrize("own_cost", [None, "1m"])
def test_failed_load_leaves_open_cost_config_unchanged(spark, tmp_path, own_cost):
    session = spark.newSession()
    if own_cost:
        session.conf.set(jobs.OPEN_COST_SETTING, own_cost)
    with pytest.raises(FileNotFoundError):
        jobs.load_snapshot_folder(
            session, f"{tmp_path}/missing", f"{tmp_path}/warehouse"
        )
    assert session.conf.get(jobs.OPEN_COST_SETTING, None) == own_cost


def test_dimension_ids_do_not_depend_on_broadcast_threshold(spark, folder, monkeypatch):
    def collect_info_tables():
        tables = build_info(clean_rows(read_snapshot(spark, folder)), keep_unknown=True)
        return {name: rows(df) for name, df in tables.items()}

    broadcast_result = collect_info_tables()
    monkeypatch.setattr(joins, "SMALL_BYTES", 0)
    assert collect_info_tables() == broadcast_result
    assert ("lost", "C", "T", 0, 0) in broadcast_result["info"]


def test_cleaning_counts_invalid_timestamps(spark, folder, tmp_path):
    cleaned_df, invalid_timestamp_count = store_clean_snapshot(
        read_snapshot(spark, folder), str(tmp_path)
    )
    assert (cleaned_df.count(), invalid_timestamp_count) == (4, 2)


def test_repaired_snapshot_includes_unmodified_rows(spark, folder, tmp_path):
    repaired_df = store_repaired_snapshot(read_snapshot(spark, folder), str(tmp_path))
    assert repaired_df.columns == [*SNAPSHOT_SCHEMA.names, "repaired"]
    assert rows(repaired_df, "video_id", "duration_secs", "repaired") == [
        ("gaps", 5, "duration_secs"),
        ("lost", 5, ""),
        *[("twice", 5, "like_ratio,comment_ratio")] * 3,
    ]


def test_dashboard_refresh_replaces_all_five_datasets(spark, tmp_path):
    for video_id in ("old", "new"):
        warehouse = jobs.load_snapshot(
            make_single_video_df(spark, video_id, "hd"), f"{tmp_path}/warehouse"
        )
        datasets = refresh_dashboards(warehouse, f"{tmp_path}/dashboards").read_all()
    assert {name: df.count() for name, df in datasets.items()} == dict.fromkeys(
        DATASETS, 1
    )
    assert rows(datasets["top_videos"], "video_id") == [("new",)]
    assert rows(datasets["views_by_slot"]) == [("Monday", 10, 1, 10)]
