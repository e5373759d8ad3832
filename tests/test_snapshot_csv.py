"""Test lossless CSV snapshot round trips and permissive parsing. All malformed data is synthetic."""

import csv
import math
from random import Random

import pytest

from reelstats.plans.snapshots.quality import validate_files
from reelstats.plans.warehouse.jobs import load_snapshot_folder
from reelstats.schemas import (
    LANDING_TABLE_SCHEMAS,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_FEED_SCHEMA,
)
from reelstats.sources import snapshot_csv
from reelstats.sources.snapshot_csv import (
    HEADER,
    EmptySnapshotError,
    export_run,
    read_snapshot,
    unpack_files,
    write_snapshot,
)
from reelstats.storage.table_set import TableSet
from tests.helpers import make_failing_df, get_file_mtimes, make_df, rows

HEADER_LINE = ",".join(HEADER) + "\n"


def make_edge_case_texts():
    rng = Random(5)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "null",
        "\U0001f680",
    ]
    random_texts = [
        "".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(400)
    ]
    return sorted({*tokens, *random_texts, "N/A", "\ufeffmarked", "x\n" * 20_000})


def make_snapshot_files_df(spark, *csv_texts):
    records = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(csv_texts)
    ]
    return make_df(spark, records, LANDING_TABLE_SCHEMAS["snapshot_files"]).coalesce(1)


def test_round_trip_preserves_text(spark, tmp_path):
    texts = make_edge_case_texts()
    records = [{"video_id": text, "description": text} for text in texts]
    write_snapshot(make_df(spark, records, SNAPSHOT_SCHEMA), str(tmp_path))
    actual = rows(read_snapshot(spark, str(tmp_path)), "video_id", "description")
    assert actual == [(text, text) for text in texts]


def test_export_is_compatible_with_stdlib_csv_reader(spark, tmp_path):
    texts = make_edge_case_texts()
    snapshot_df = make_df(spark, [{"title": text} for text in texts], SNAPSHOT_SCHEMA)
    write_snapshot(snapshot_df, str(tmp_path))
    titles = []
    for path in tmp_path.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            titles += [record["title"] for record in csv.DictReader(file)]
    assert sorted(titles, key=str) == texts


def test_round_trip_preserves_precision_and_converts_missing_values_to_null(
    spark, tmp_path
):
    counts = [20_000_001.0, 2.0**53, 1 / 3, 1e-300, math.nan, math.inf]
    records = [{}, *[{"title": "", "view_count": count} for count in counts]]
    write_snapshot(make_df(spark, records, SNAPSHOT_SCHEMA), str(tmp_path))
    actual = rows(read_snapshot(spark, str(tmp_path)), "title", "view_count")
    assert actual == [
        (None, count) for count in [None, None, None, *sorted(counts[:4])]
    ]


def test_export_overwrites_previous_export(spark, tmp_path):
    for video_ids in (["old", "older"], ["new"]):
        write_snapshot(
            make_df(
                spark,
                [{"video_id": video_id} for video_id in video_ids],
                SNAPSHOT_SCHEMA,
            ),
            str(tmp_path),
        )
    assert rows(read_snapshot(spark, str(tmp_path)), "video_id") == [("new",)]


@pytest.mark.parametrize("destination", [".", "notes.csv"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, destination):
    (tmp_path / "notes.csv").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_snapshot(make_df(spark, [], SNAPSHOT_SCHEMA), str(tmp_path / destination))
    assert (tmp_path / "notes.csv").read_text() == "keep me"


def test_failed_or_empty_export_leaves_snapshot_and_warehouse_unchanged(
    spark, tmp_path
):
    snapshot_path = f"{tmp_path}/snapshot"
    warehouse_path = f"{tmp_path}/warehouse"
    base_record = {"definition": "hd", "caption": True}
    records = [
        base_record | {"run_id": 1, "video_id": "old"},
        base_record | {"run_id": 2, "video_id": "new"},
    ]
    feed_df = make_df(spark, records, SNAPSHOT_FEED_SCHEMA)

    def reload_warehouse():
        load_snapshot_folder(spark, snapshot_path, warehouse_path)
        return {
            name: rows(df)
            for name, df in TableSet(spark, warehouse_path).read_all().items()
        }

    export_run(feed_df, 1, snapshot_path)
    tables_before = reload_warehouse()
    assert [len(table_rows) for table_rows in tables_before.values()] == [1] * 6

    with pytest.raises(Exception, match="made-up outage"):
        write_snapshot(
            feed_df.unionByName(
                make_failing_df(spark, "title"), allowMissingColumns=True
            ),
            snapshot_path,
        )
    assert (
        rows(read_snapshot(spark, snapshot_path), "video_id") == [("old",)]
        and reload_warehouse() == tables_before
    )
    with pytest.raises(EmptySnapshotError):
        write_snapshot(feed_df.filter("run_id = 3"), snapshot_path)
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(EmptySnapshotError):
        export_run(feed_df, 3, snapshot_path)
    assert (
        get_file_mtimes(tmp_path) == mtimes_before
        and reload_warehouse() == tables_before
    )

    export_run(feed_df, 2, snapshot_path)
    assert reload_warehouse()["info"] == [("new", None, None, 0, 0)]


def test_read_raises_without_committed_snapshot(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "uncommitted" / "_temporary").mkdir(parents=True)
    (tmp_path / "uncommitted" / "part-0.csv").write_text(HEADER_LINE)
    with pytest.raises(Exception, match="made-up outage"):
        write_snapshot(
            make_failing_df(spark, "title").to(SNAPSHOT_SCHEMA), f"{tmp_path}/failed"
        )
    for name in ("missing", "empty", "uncommitted", "failed"):
        with pytest.raises(FileNotFoundError, match="no finished snapshot"):
            read_snapshot(spark, f"{tmp_path}/{name}")


def test_read_accepts_lf_and_crlf_and_preserves_quoted_carriage_returns(
    spark, tmp_path
):
    def escape_field(text):
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if any(char in text for char in ',"\r\n') else text

    texts = [text for text in make_edge_case_texts() if len(text) < 100]
    lines = [",".join(HEADER)]
    for text in texts:
        full_record = f"whole,{escape_field(text)}" + "," * 17 + "7"
        lines += [
            full_record,
            "",
            f"short,{escape_field(text)}",
            f"{full_record},extra",
        ]
    csv_texts = [
        "".join(line + line_ending for line in lines) for line_ending in ("\n", "\r\n")
    ]
    (tmp_path / "foreign").mkdir()
    for index, content in enumerate(csv_texts):
        (tmp_path / "foreign" / f"{index}.csv").write_bytes(content.encode())
    unpack_files(make_snapshot_files_df(spark, *csv_texts), f"{tmp_path}/unpacked")

    ids_and_lengths = [("whole", 7), ("whole", 7), ("short", None)] * 2
    expected = sorted(
        (video_id, text, length)
        for video_id, length in ids_and_lengths
        for text in texts
    )
    for folder in ("foreign", "unpacked"):
        snapshot_df = read_snapshot(spark, f"{tmp_path}/{folder}")
        assert (
            rows(snapshot_df.select("video_id", "channel_title", "title_length"))
            == expected
        )
        assert snapshot_df.count() == len(expected)


def test_record_with_21000_fields_loads_without_dropping_adjacent_records(
    spark, tmp_path
):
    csv_text = HEADER_LINE + "a\nb" + ",1" * 21_000 + "\nc\n"
    (tmp_path / "data.csv").write_text(csv_text)
    unpack_files(make_snapshot_files_df(spark, csv_text), f"{tmp_path}/unpacked")
    for name in ("data.csv", "unpacked"):
        actual = rows(
            read_snapshot(spark, f"{tmp_path}/{name}"), "video_id", "title_length"
        )
        assert actual == [("a", None), ("b", 1), ("c", None)]


def test_malformed_field_becomes_null_without_affecting_other_fields(spark, tmp_path):
    records = [
        "short,Channel",
        "bad,,,,,,abc,inf,,7,,hd,weird,,0 days 00:10:05,2.5,,,11",
        "",
        "long,,,,,,1,2,,3,,hd,TRUE,,4,5,,,6,extra,fields",
    ]
    (tmp_path / "data.csv").write_text(HEADER_LINE + "\n".join(records))
    columns = (
        "video_id",
        "view_count",
        "comment_count",
        "caption",
        "tags_count",
        "title_length",
    )
    assert rows(read_snapshot(spark, str(tmp_path / "data.csv")), *columns) == [
        ("bad", None, 7, None, None, 11),
        ("long", 1, 3, True, 5, 6),
        ("short", None, None, None, None, None),
    ]


def test_truncated_file_does_not_corrupt_next_file(spark, tmp_path):
    truncated_csv = HEADER_LINE + 'a,"never\nclosed'
    complete_csv = HEADER_LINE + 'b,"closed"\n'
    unpack_files(
        make_snapshot_files_df(spark, truncated_csv, complete_csv),
        str(tmp_path),
        with_file_id=True,
    )
    snapshot_df = read_snapshot(spark, str(tmp_path), with_file_id=True)
    assert rows(snapshot_df, "file_id", "channel_title") == [
        (0, "never\nclosed"),
        (1, "closed"),
    ]


def test_unpack_splits_large_landing_file_into_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshot_csv, "RECORDS_PER_FILE", 4)
    csv_text = HEADER_LINE + "".join(f'v{index},"two\nlines"\n' for index in range(10))
    unpack_files(make_snapshot_files_df(spark, csv_text), str(tmp_path))
    snapshot_df = read_snapshot(spark, str(tmp_path))
    assert len(snapshot_df.inputFiles()) == 3
    assert rows(snapshot_df, "video_id") == [(f"v{index}",) for index in range(10)]


def test_validation_retains_rejects_and_counts_accepted_and_rejected_records(
    spark, tmp_path
):
    valid_record = "ok" + "," * 18
    short_record = '"a,""b""",x'
    malformed_record = ",,,,,,inf,,,,,,yes,,,,,,"
    files_df = make_snapshot_files_df(
        spark,
        HEADER_LINE,
        HEADER_LINE + f"{valid_record}\n{short_record}\n\n{malformed_record}\n",
    )
    validation = validate_files(files_df, str(tmp_path))
    assert (validation.accepted_records, validation.rejected_records) == (1, 2)
    assert rows(validation.rejects) == [
        (1, None, 19, "view_count,caption", 3, malformed_record),
        (1, 'a,"b"', 2, "", 2, short_record),
    ]
