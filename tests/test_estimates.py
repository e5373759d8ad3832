"""Test that approximate reports match the exact values within their stated error bounds."""

from bisect import bisect_left, bisect_right
from random import Random

import pytest

from reelstats.plans.insights import queries
from reelstats.plans.sql import VIDEO_TAGS_CTE, VIDEOS_CTE
from tests.helpers import write_landing_file, rows, run_sql

SORTED_VIEWS_SQL = f"""
WITH {VIDEOS_CTE}
SELECT channel_title, list(view_count ORDER BY view_count) AS views
FROM videos WHERE view_count IS NOT NULL GROUP BY channel_title
"""

EXACT_DISTINCT_COUNTS_SQL = f"""
WITH {VIDEOS_CTE}, {VIDEO_TAGS_CTE}
SELECT period_label, count(DISTINCT video_id) AS videos, count(DISTINCT tag) AS tags,
       count(DISTINCT channel_title) AS channels
FROM (SELECT *, unnest([strftime(published_at, '%Y-%m'), strftime(published_at, '%Y'), 'all'])
                    AS period_label
      FROM videos WHERE published_at IS NOT NULL)
LEFT JOIN video_tags USING (video_id) GROUP BY period_label
"""


@pytest.fixture(scope="module")
def crowded_landing(tmp_path_factory):
    """Write more videos in one channel, and tags in one month, than a sketch can store exactly."""
    landing_dir = tmp_path_factory.mktemp("crowded")
    random = Random(6)
    for part in range(4):
        records = [
            {
                "video_id": f"{part}-{i}",
                "channel_title": random.choice(
                    ["hot", "hot", f"c{random.randrange(5_000)}"]
                ),
                "tags": str([f"t{random.randrange(10**6)}" for _ in range(i % 5)]),
                "published_at": f"202{i % 2}-0{1 + i % 3}-01 00:00:00Z",
                "view_count": float(round(random.paretovariate(0.3))),
            }
            for i in range(10_000)
        ]
        write_landing_file(landing_dir, "video_snapshot", records)
    return str(landing_dir)


@pytest.fixture(params=["sample", "messy", "empty", "crowded"])
def landing(request):
    return request.getfixturevalue(f"{request.param}_landing")


def test_quantiles_are_observed_values_within_rank_error(spark, landing):
    exact = rows(run_sql(SORTED_VIEWS_SQL, landing))
    estimated = rows(queries.channel_view_quantiles(spark, landing))
    for (channel, views), (title, video_count, min_views, *quantiles, max_views) in zip(
        exact, estimated, strict=True
    ):
        assert (title, video_count, min_views, max_views) == (
            channel,
            len(views),
            views[0],
            views[-1],
        )
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.25, 0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(bisect_left(views, value) + 1, bisect_right(views, value) + 1)
            assert any(
                abs(rank - probability * video_count) <= 0.001 * video_count + 1
                for rank in ranks
            )


def test_approximate_distinct_counts_are_within_five_percent(spark, landing):
    exact = rows(run_sql(EXACT_DISTINCT_COUNTS_SQL, landing))
    estimated = rows(queries.distinct_tags_estimate(spark, landing))
    for exact_row, estimated_row in zip(exact, estimated, strict=True):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05)
