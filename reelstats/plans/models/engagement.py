"""Multiple linear regression of engagement on video features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p

from reelstats.operators.moments import compute_cross_products
from reelstats.schemas import BIGINT, DOUBLE, STRING, struct

# Features are constant or collinear if their scaled covariance matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-11

_RESULT_SCHEMA = struct(term=STRING, coefficient=DOUBLE, videos=BIGINT)


def fit_engagement_regression(videos: DataFrame) -> DataFrame:
    """Fit an OLS regression of engagement on log duration, tags, title length, captions and HD.

    All coefficients are null if the fit is not unique. MLlib would return one of many solutions in
    that case, so the normal equations are aggregated here in a single pass and solved directly.
    """
    features = {
        "log_duration": log1p("duration_secs"),
        "tags_count": col("tags_count"),
        "title_length": col("title_length"),
        "caption": col("caption"),
        "hd": col("definition") == "hd",
    }
    training_df = (
        videos.filter(col("duration_secs") >= 0)
        .select(
            *[expr.cast("double").alias(name) for name, expr in features.items()],
            "engagement",
        )
        .dropna()
    )
    cross_products = compute_cross_products(training_df, training_df.columns)
    num_rows = int(cross_products[0, 0])
    term_names = ["intercept", *features]
    coefficients = (
        _solve_normal_equations(cross_products / num_rows) if num_rows else None
    )
    columns = [
        term_names,
        coefficients or [None] * len(term_names),
        [num_rows] * len(term_names),
    ]
    return videos.sparkSession.createDataFrame(
        pa.table(columns, names=_RESULT_SCHEMA.names), _RESULT_SCHEMA
    )


def _solve_normal_equations(moments: np.ndarray) -> list[float] | None:
    """Solve for the intercept and slopes from the mean cross products of (1, features, target)."""
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)

    # Scale each feature by its root mean square so the collinearity check is independent of units.
    scale = np.sqrt(np.diag(moments)[1:-1])
    if not scale.all():
        return None
    scaled_covariance = covariance[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled_covariance)[0] < COLLINEARITY_TOLERANCE:
        return None
    slopes = np.linalg.solve(scaled_covariance, covariance[:-1, -1] / scale) / scale
    return [means[-1] - slopes @ means[:-1], *slopes]
