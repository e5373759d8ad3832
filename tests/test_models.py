"""Test models against brute-force fits, held-out videos and synthetic data with known structure."""

import math
from collections import defaultdict
from datetime import datetime
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from reelstats.operators import cosine_kmeans, kmeans
from reelstats.plans.grains import read_videos
from reelstats.plans.models import queries
from reelstats.plans.models.forecast import TRAINING_CUTOFF, forecast_views
from reelstats.plans.models.topics import assign_topics
from reelstats.plans.sql import VIDEOS_CTE
from tests.helpers import assert_same_rows, write_landing_file, rows, run_sql

FEATURE_COLUMNS = ["avg_log_duration", "avg_tags", "caption_share"]


def query_videos(landing, condition):
    return run_sql(
        f"WITH {VIDEOS_CTE} FROM videos WHERE {condition}", landing
    ).to_pandas()


def land_videos(landing_dir, records):
    records_with_ids = [
        {"video_id": str(i)} | record for i, record in enumerate(records)
    ]
    return write_landing_file(landing_dir, "video_snapshot", records_with_ids)


def test_slot_effects_match_full_least_squares_fit(spark, any_landing):
    videos = query_videos(
        any_landing,
        "channel_title IS NOT NULL AND published_at IS NOT NULL AND view_count >= 0",
    )
    by_slot = videos.groupby(["day_name", "publish_hour"])
    slot_dummies = pd.get_dummies(by_slot.ngroup()).to_numpy(float)
    design_matrix = np.hstack(
        [slot_dummies, pd.get_dummies(videos.channel_title).to_numpy(float)]
    )
    ridge_penalty = math.sqrt(10) * np.eye(by_slot.ngroups, design_matrix.shape[1])
    targets = np.concatenate([np.log1p(videos.view_count), np.zeros(by_slot.ngroups)])
    effects = np.linalg.lstsq(np.vstack([design_matrix, ridge_penalty]), targets)[0]

    expected = [
        (*slot, size, math.exp(effects[i]))
        for i, (slot, size) in enumerate(by_slot.size().items())
    ]
    assert_same_rows(rows(queries.publish_slot_effects(spark, any_landing)), expected)


def test_engagement_drivers_match_ordinary_least_squares(spark, any_landing):
    videos = query_videos(any_landing, "duration_secs >= 0").dropna(
        subset=["engagement", "tags_count", "title_length", "caption", "definition"]
    )
    features = videos[["tags_count", "title_length", "caption"]].assign(
        intercept=1,
        log_duration=np.log1p(videos.duration_secs),
        hd=videos.definition == "hd",
    )
    coefficients = np.linalg.lstsq(
        features.to_numpy(float), videos.engagement.to_numpy(float)
    )[0]

    expected = [
        (term, coefficient if len(videos) else None, len(videos))
        for term, coefficient in sorted(
            zip(features.columns, coefficients, strict=True)
        )
    ]
    assert_same_rows(
        rows(queries.engagement_drivers_model(spark, any_landing)), expected
    )


@pytest.mark.parametrize("definitions", [("hd", "hd"), ("sd", "sd"), ("sd", "hd")])
def test_engagement_drivers_are_null_if_hd_is_constant_or_collinear_with_caption(
    spark, tmp_path, definitions
):
    random = Random(7)
    records = [
        {"caption": bool(i % 2), "definition": definitions[i % 2]}
        | {
            name: random.uniform(1, 900)
            for name in ("view_count", "like_count", "duration_secs")
        }
        | {name: random.randrange(40) for name in ("tags_count", "title_length")}
        for i in range(60)
    ]
    result = queries.engagement_drivers_model(spark, land_videos(tmp_path, records))
    assert rows(result, "coefficient", "videos") == [(None, 60)] * 6


@pytest.mark.parametrize("name", ["sample", "messy"])
def test_forecast_reports_rmse_on_held_out_videos(spark, request, name):
    landing = request.getfixturevalue(f"{name}_landing")
    videos = query_videos(landing, "published_at IS NOT NULL AND view_count >= 0")
    videos = videos.assign(log_views=np.log1p(videos.view_count)).set_index("video_id")
    is_train = videos.published_at < datetime(2024, 1, 1)
    train = videos[is_train]
    holdout = videos[~is_train]
    baseline = holdout.channel_title.map(
        train.groupby("channel_title").log_views.mean()
    )

    forecast = forecast_views(read_videos(spark, landing))

    def approx_rmse(predicted):
        return pytest.approx(
            math.sqrt(((predicted - holdout.log_views) ** 2).mean(skipna=False))
        )

    predictions = forecast.predictions.toArrow().to_pandas().set_index("video_id")
    assert sorted(predictions.index) == sorted(holdout.index)
    assert forecast.model_error == approx_rmse(predictions.predicted_log_views)
    assert forecast.baseline_error == approx_rmse(
        baseline.fillna(train.log_views.mean())
    )


def test_forecast_outperforms_channel_means_without_target_leakage(
    spark, sample_landing
):
    videos = read_videos(spark, sample_landing)
    is_holdout = col("published_at") >= lit(TRAINING_CUTOFF)
    outcomes = ("view_count", "like_count", "comment_count", "like_ratio", "engagement")
    masked_outcomes = {
        name: when(is_holdout, 1.0).otherwise(col(name)) for name in outcomes
    }

    forecast = forecast_views(videos)
    masked_forecast = forecast_views(
        videos.where("view_count >= 0").withColumns(masked_outcomes)
    )

    assert forecast.model_error < forecast.baseline_error
    columns = ("video_id", "predicted_log_views")
    assert_same_rows(
        rows(masked_forecast.predictions, *columns),
        rows(forecast.predictions, *columns),
    )


@pytest.mark.parametrize(("channel_spread", "noise"), [(0.2, 2.0), (2.0, 0.2)])
def test_forecast_error_is_near_optimal_for_low_and_high_channel_variance(
    spark, tmp_path, channel_spread, noise
):
    random = Random(9)
    channel_means = [random.gauss(15, channel_spread) for _ in range(300)]
    records = [
        {
            "channel_title": f"c{i}",
            "published_at": f"{year}-03-01 00:00:00Z",
            "view_count": math.exp(random.gauss(channel_mean, noise)),
        }
        for i, channel_mean in enumerate(channel_means)
        for year in [2023] * 3 + [2024] * 10
    ]
    forecast = forecast_views(read_videos(spark, land_videos(tmp_path, records)))
    posterior_variance = 1 / (1 / channel_spread**2 + 3 / noise**2)
    assert forecast.model_error < 1.05 * math.sqrt(noise**2 + posterior_variance)


def test_forecast_requires_at_least_one_training_video(spark, tmp_path):
    holdout_video = {
        "video_id": "new",
        "published_at": "2024-01-01 00:00:00Z",
        "view_count": 0.0,
    }
    train_video = {
        "video_id": "old",
        "published_at": "2023-12-31 23:59:59Z",
        "view_count": 9.0,
    }
    untrained_df = queries.views_forecast_model(
        spark, land_videos(tmp_path, [holdout_video])
    )
    assert rows(untrained_df) == []
    trained_df = queries.views_forecast_model(
        spark, land_videos(tmp_path, [train_video])
    )
    assert_same_rows(rows(trained_df), [("new", None, 0.0, math.log(10))])
    assert untrained_df.dtypes == trained_df.dtypes


def standardize_features(channels):
    features = channels[FEATURE_COLUMNS]
    return ((features - features.mean()) / features.std(ddof=0)).fillna(0).to_numpy()


def test_channel_features_match_sql_and_are_assigned_to_nearest_centroid(
    spark, any_landing
):
    features_sql = f"""
        WITH {VIDEOS_CTE}
        SELECT channel_title, avg(ln(1 + duration_secs)), avg(tags_count), avg(caption::INT)
        FROM videos
        WHERE channel_title IS NOT NULL AND tags_count IS NOT NULL AND caption IS NOT NULL
          AND duration_secs >= 0
        GROUP BY channel_title"""
    result = queries.channel_segments(spark, any_landing).toArrow()
    assert_same_rows(
        rows(result, "channel_title", *FEATURE_COLUMNS),
        rows(run_sql(features_sql, any_landing)),
    )

    channels = result.to_pandas()
    assert set(channels.segment) == set(range(min(4, len(channels))))
    points = standardize_features(channels)
    for point, segment in zip(points, channels.segment, strict=True):
        centroids = [
            points[channels.segment == label].mean(axis=0) for label in range(4)
        ]
        assert np.linalg.norm(centroids - point, axis=1).argmin() == segment


@pytest.mark.parametrize("outlier_tags", [12, 10**6])
def test_segment_inertia_is_close_to_brute_force_optimum(spark, tmp_path, outlier_tags):
    records = [
        {
            "channel_title": f"c{tag_count}",
            "tags_count": tag_count,
            "duration_secs": 60.0,
            "caption": False,
        }
        for tag_count in (0, 1, 3, 4, 8, 9, 10, outlier_tags)
    ]
    channels = (
        queries.channel_segments(spark, land_videos(tmp_path, records))
        .toArrow()
        .to_pandas()
    )
    avg_tags = channels.avg_tags.to_numpy()

    def compute_inertia(labels):
        clusters = [avg_tags[np.equal(labels, label)] for label in set(labels)]
        return sum(cluster.var() * len(cluster) for cluster in clusters)

    min_inertia = min(
        compute_inertia((0, *labels))
        for labels in product(range(4), repeat=len(records) - 1)
    )
    assert compute_inertia(channels.segment) <= 1.25 * min_inertia


def test_topics_recover_known_subjects_from_end_of_long_texts(spark, tmp_path):
    subjects = {
        "cooking": "soup onion simmer ladle broth garlic",
        "cycling": "gear saddle pedal chain climb tyre",
        "chess": "ферзь ладья пешка конь слон король",
    }
    random = Random(8)
    records = [
        {
            "channel_title": subject,
            "title": "Episode",
            "description": "and so on " * 400
            + " ".join(random.sample(words.split(), 4)),
            "tags": str([random.choice(words.upper().split())]),
        }
        for subject, words in subjects.items()
        for _ in range(30)
    ]
    landing = land_videos(
        tmp_path, [*records, {"title": "123 https://example.org/soup"}, {}]
    )

    actual = defaultdict(set)
    assignments_df = assign_topics(read_videos(spark, landing), topics=3)
    for subject, top_terms in rows(assignments_df, "channel_title", "top_terms"):
        actual[subject].add(top_terms and frozenset(top_terms.split(", ")))

    expected = {
        subject: {frozenset(words.split())} for subject, words in subjects.items()
    }
    assert actual == expected | {None: {None}}


def test_every_video_is_counted_in_one_topic(spark, any_landing):
    topics = rows(queries.content_topics(spark, any_landing), "topic", "videos")
    assert len(dict(topics)) == len(topics)
    assert sum(video_count for _, video_count in topics) == len(
        query_videos(any_landing, "true")
    )


def test_topics_retain_rare_terms_in_large_vocabulary(spark, tmp_path):
    random = Random(9)
    common_terms = ["".join(random.choices("abcdefghij", k=9)) for _ in range(21_000)]
    rare_terms = "ферзь ладья пешка конь слон король".split()
    records = [
        {"description": " ".join(common_terms[offset::3])}
        for offset in range(3)
        for _ in range(20)
    ]
    titles = [" ".join(random.sample(rare_terms, 4)) for _ in range(15)]
    records += [{"channel_title": "chess", "title": title} for title in titles]
    assignments_df = assign_topics(
        read_videos(spark, land_videos(tmp_path, records)), topics=4
    )
    actual = rows(assignments_df, "channel_title", "topic", "top_terms")
    assert None not in {topic for _, topic, _ in actual}
    assert {
        frozenset(terms.split(", ")) for channel, _, terms in actual if channel
    } == {frozenset(rare_terms)}


def test_assigns_topic_to_single_video(spark, tmp_path):
    videos = read_videos(spark, land_videos(tmp_path, [{"title": "soup"}]))
    assert rows(assign_topics(videos), "topic") == [(0,)]


def test_topics_have_high_purity_against_editor_labels(spark, sample_landing):
    subjects_df = spark.read.parquet(
        f"{sample_landing}/video_subjects.parquet"
    ).dropna()
    labeled_videos = (
        assign_topics(read_videos(spark, sample_landing))
        .join(subjects_df, "video_id")
        .toPandas()
    )
    contingency_table = pd.crosstab(labeled_videos.topic, labeled_videos.subject)
    assert contingency_table.max(axis=1).sum() / len(labeled_videos) > 0.8


@pytest.mark.parametrize(
    ("operator", "query"),
    [(kmeans, queries.channel_segments), (cosine_kmeans, queries.content_topics)],
)
def test_clustering_raises_if_not_converged(
    spark, sample_landing, monkeypatch, operator, query
):
    monkeypatch.setattr(operator, "MAX_PASSES", 1)
    monkeypatch.setattr(operator, "TOLERANCE", -1)
    with pytest.raises(kmeans.ConvergenceError, match="after 1 passes"):
        query(spark, sample_landing)
