"""Predict a new video's views from features available at publish time."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count_if,
    lit,
    log,
    log1p,
    pmod,
    sin,
    sqrt,
    unix_seconds,
    var_pop,
    when,
)

from reelstats.functions.measures import zero_if_null
from reelstats.functions.times import DAY_NAMES, SECONDS_PER_DAY, utc_date
from reelstats.operators.joins import salted_join
from reelstats.operators.moments import compute_cross_products
from reelstats.storage.scratch import stage, stage_with_metrics

logger = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)
# Ridge penalty as a prior sample size. Shrinks weights towards 0 to avoid overfitting small inputs.
WEIGHT_PRIOR_VIDEOS = 200

_RELEASE_TIME_COLUMNS = (
    "published_at",
    "duration_secs",
    "tags_count",
    "definition",
    "caption",
)
_RESULT_COLUMNS = ("video_id", "channel_title", "log_views", "predicted_log_views")
# Variance floor that keeps the fit well defined for constant inputs.
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class Forecast:
    """Test set predictions, with the model and baseline RMSE in log views.

    The baseline predicts the mean of the channel's training videos.
    """

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def forecast_views(videos: DataFrame, cutoff: datetime = TRAINING_CUTOFF) -> Forecast:
    """Train on the videos published before `cutoff` and predict ln(1 + views) for the rest.

    A prediction is the channel intercept plus a ridge regression on the video's features. The
    regression is fitted within channels, so channel size does not confound the feature effects.
    """
    is_training = col("published_at") < lit(cutoff)
    log_views = log1p("view_count").alias("log_views")
    examples, (training_count, max_published_secs) = stage_with_metrics(
        videos.filter(
            col("published_at").isNotNull() & (col("view_count") >= 0)
        ).select("video_id", "channel_title", log_views, *_RELEASE_TIME_COLUMNS),
        "forecast-examples",
        count_if(is_training),
        F.max(unix_seconds("published_at")),
    )
    if not training_count:
        empty_df = examples.filter(is_training).withColumn(
            "predicted_log_views", lit(0.0)
        )
        return Forecast(empty_df.select(*_RESULT_COLUMNS), None, None)

    features = _build_features(max_published_secs)
    variables = [*features, "log_views"]
    examples = examples.withColumns(features)
    channel_stats = stage(
        examples.groupBy("channel_title").agg(
            count_if(is_training).alias("older"),
            count_if(~is_training).alias("newer"),
            *[avg(when(is_training, col(name))).alias(name) for name in variables],
        ),
        "channel-means",
    )
    weights, sse = _fit_weights(examples.filter(is_training), channel_stats, variables)
    linear_term = sum(
        col(name) * weight for name, weight in zip(features, weights, strict=True)
    )
    intercepts = _estimate_channel_intercepts(
        channel_stats.withColumn("explained", linear_term), sse
    )
    test_set = examples.filter(~is_training).withColumn("explained", linear_term)
    scored, errors = stage_with_metrics(
        salted_join(
            test_set,
            intercepts,
            ["channel_title"],
            weight="newer",
            spread_by="video_id",
        )
        .withColumn("predicted_log_views", col("level") + col("explained"))
        .select(*_RESULT_COLUMNS, "baseline"),
        "forecast",
        _rmse("predicted_log_views"),
        _rmse("baseline"),
    )
    logger.info("forecast error in log views: model %s, baseline %s", *errors)
    return Forecast(scored.select(*_RESULT_COLUMNS), *errors)


def _build_features(max_published_secs: int) -> dict[str, Column]:
    """Build the feature expressions, all finite and non-null.

    Views accumulate over time, so a video's age at snapshot time is a feature. The latest publish
    time is used as a proxy for the snapshot time.
    """
    published_secs = unix_seconds("published_at")
    day_angle = pmod(published_secs, SECONDS_PER_DAY) * (2 * math.pi / SECONDS_PER_DAY)
    weekday = F.weekday(utc_date(col("published_at")))
    has_duration = col("duration_secs") > 0
    features = {
        "log_age": log1p((max_published_secs - published_secs) / SECONDS_PER_DAY),
        "day_sine": sin(day_angle),
        "day_cosine": cos(day_angle),
        "half_day_sine": sin(2 * day_angle),
        "half_day_cosine": cos(2 * day_angle),
        **{name.lower(): weekday == index for index, name in enumerate(DAY_NAMES)},
        "has_duration": has_duration,
        "log_minutes": when(has_duration, log(col("duration_secs") / 60)),
        "log_tags": log1p("tags_count"),
        "is_captioned": col("caption"),
        "is_low_definition": col("definition") == "sd",
    }
    return {
        name: zero_if_null(value.cast("double")) for name, value in features.items()
    }


def _fit_weights(
    training_set: DataFrame, channel_stats: DataFrame, variables: Sequence[str]
) -> tuple[list[float], float]:
    """Fit a within-channel ridge regression and return its weights and sum of squared errors.

    The last variable is the target. The within-channel scatter matrix is the total minus the
    between-channel scatter, which avoids joining videos to their channels.
    """
    total = compute_cross_products(training_set, variables)
    between = compute_cross_products(
        channel_stats.filter(col("older") > 0), variables, weight="older"
    )
    video_count = total[0, 0]
    within = (total - between)[1:, 1:]
    variances = np.maximum(np.diag(within)[:-1] / video_count, _MIN_VARIANCE)
    penalty = WEIGHT_PRIOR_VIDEOS * np.diag(variances)
    weights = np.linalg.solve(within[:-1, :-1] + penalty, within[:-1, -1])
    residual_coefs = np.append(-weights, 1)
    return weights.tolist(), float(residual_coefs @ within @ residual_coefs)


def _estimate_channel_intercepts(channel_stats: DataFrame, sse: float) -> DataFrame:
    """Estimate each channel's intercept (`level`) and `baseline` prediction.

    Intercepts are shrunk towards the global mean, weighing between-channel variance against the
    sampling variance of each mean (empirical Bayes). Null and unseen channels get the global mean.
    """
    training_count = col("older")
    raw_intercept = col("log_views") - col("explained")
    overall = (
        channel_stats.filter(training_count > 0)
        .agg(
            (F.sum(col("log_views") * training_count) / F.sum(training_count)).alias(
                "log_views"
            ),
            avg(raw_intercept).alias("level"),
            var_pop(raw_intercept).alias("level_variance"),
            avg(1 / training_count).alias("noise_share"),
            F.sum(training_count - 1).alias("degrees_of_freedom"),
        )
        .first()
    )
    noise_var = sse / max(overall.degrees_of_freedom, 1)
    # Noise variance is only an estimate, so floor the signal variance to retain channel effects.
    observed_var = max(overall.level_variance, _MIN_VARIANCE)
    signal_var = max(observed_var - noise_var * overall.noise_share, observed_var / 2)

    is_known = col("channel_title").isNotNull() & (training_count > 0)
    shrunk_offset = (
        (raw_intercept - overall.level)
        * signal_var
        / (signal_var + noise_var / training_count)
    )
    return channel_stats.select(
        "channel_title",
        "newer",
        (when(is_known, shrunk_offset).otherwise(0) + overall.level).alias("level"),
        when(is_known, col("log_views")).otherwise(overall.log_views).alias("baseline"),
    )


def _rmse(prediction_col: str) -> Column:
    return sqrt(avg((col(prediction_col) - col("log_views")) ** 2))
