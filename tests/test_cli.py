"""End-to-end CLI tests, from a raw call log to the dashboards."""

import pytest

from reelstats.catalog import QUERIES
from reelstats.cli import TABLE_JOBS, main
from reelstats.streaming.channel_views import LiveChannelViews
from tests.call_log import RUN_ID, write_call_log
from tests.helpers import rows


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_pipeline_builds_dashboards_and_live_series_from_call_log(spark, tmp_path):
    write_call_log(tmp_path / "log")
    commands = [
        "land-calls --log @/log --landing @/landing",
        "fetch --landing @/landing --snapshot @/snapshot",
        "load --snapshot @/snapshot --warehouse @/warehouse",
        "dashboards --warehouse @/warehouse --output @/dashboards",
        "publish --tables @/dashboards --database dashboards",
        f"land-snapshot --snapshot @/snapshot --landing @/landing --run-id {RUN_ID}",
        "follow channel-views --once --landing @/landing --output @/series",
        "query fetch_run_report --landing @/landing --output @/report",
    ]
    for command in commands:
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
    statement = "SELECT count(*) AS videos FROM info JOIN count USING (video_id)"
    main(
        [
            "sql",
            "--tables",
            f"{tmp_path}/warehouse",
            "--output",
            f"{tmp_path}/sql",
            statement,
        ]
    )

    assert rows(spark.read.parquet(f"{tmp_path}/sql")) == [(4,)]
    assert rows(spark.table("dashboards.average_views")) == [
        ("Cooks", 4, 3, 4000 / 3, 1)
    ]
    series_df = LiveChannelViews(spark, f"{tmp_path}/series").read()
    assert rows(series_df) == [(RUN_ID, "Cooks", 4, 4000, 4000 / 3)]
    assert rows(spark.read.parquet(f"{tmp_path}/report")) == [
        (RUN_ID, "Cooks", "cooks", 7, 4, 2)
    ]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("command", TABLE_JOBS)
def test_each_table_job_writes_its_output(messy_landing, tmp_path, command):
    main([command, "--landing", messy_landing, "--output", str(tmp_path)])
    assert list(tmp_path.rglob("part-*"))
