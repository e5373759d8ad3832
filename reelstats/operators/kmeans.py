"""K-means for low-dimensional standardised data, with restarts to avoid poor initialisation.

MLlib needs a full series of passes over the data for each initialisation. This module first
aggregates all points into the cells of a fixed grid, runs many restarts on those cells, and
refines only the best result on the original points.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    struct,
)

NUM_RESTARTS = 40
# A fit that has not converged after this many iterations raises an error.
MAX_PASSES = 500

# Cells are a sixth of a standard deviation wide near the mean and wider in the tails. Each axis has
# 2 * _MAX_GRID_INDEX + 1 cells, so three dimensions give at most 68,921 cells.
_GRID_STEPS = 6
_MAX_GRID_INDEX = 20
_MAX_DIMENSIONS = 3
# A centre has converged once its squared shift is below this fraction of its cluster's variance.
TOLERANCE = 1e-5
# Squared distances below this are floating-point noise.
_EPSILON = 1e-24


class ConvergenceError(RuntimeError):
    """Raised when clustering does not converge within the iteration limit."""


def fit_centres(
    points: DataFrame, feature_cols: Sequence[str], k: int, seed: int = 0
) -> np.ndarray:
    """Fit `k` centres to points standardised to mean 0 and variance 1.

    Fewer distinct points yield fewer centres. `points` is read once per iteration, so stage it.
    """
    if len(feature_cols) > _MAX_DIMENSIONS:
        raise ValueError(f"the grid is bounded for up to {_MAX_DIMENSIONS} dimensions")
    mean = array(*[avg(axis) for axis in feature_cols]).alias("mean")
    size = count("*").alias("size")

    cells = (
        points.groupBy(*map(_grid_index, feature_cols))
        .agg(mean, size)
        .select("mean", "size")
        .collect()
    )
    if not cells:
        return np.zeros((1, len(feature_cols)))
    means, sizes = map(np.array, zip(*sorted(cells), strict=True))
    rng = np.random.default_rng(seed)
    runs = (_cluster_cells(means, sizes, k, rng) for _ in range(NUM_RESTARTS))
    centres, _ = min(runs, key=lambda run: run[1])

    for _ in range(MAX_PASSES):
        clusters = sorted(
            points.select(
                *feature_cols, inline(array(nearest_centre(feature_cols, centres)))
            )
            .groupBy("cluster")
            .agg(
                mean,
                size,
                avg("distance").alias("spread"),
                max_by(array(*feature_cols), "distance").alias("outlier"),
            )
            .collect()
        )
        new_centres = np.array([cluster.mean for cluster in clusters])
        max_cost_cluster = max(
            clusters, key=lambda cluster: cluster.spread * cluster.size
        )
        if len(clusters) < k and max_cost_cluster.spread > _EPSILON:
            new_centres = np.vstack([new_centres, max_cost_cluster.outlier])
        elif all(
            _has_converged(centres[cluster.cluster], cluster) for cluster in clusters
        ):
            return centres
        centres = new_centres
    raise ConvergenceError(f"the {k} centres still move after {MAX_PASSES} passes")


def nearest_centre(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    """Return a struct of the squared `distance` to the nearest centre and its index, `cluster`."""

    def squared_distance(centre: list[float]) -> Column:
        return sum(
            (col(axis) - coord) ** 2
            for axis, coord in zip(feature_cols, centre, strict=True)
        )

    candidates = [
        struct(squared_distance(centre).alias("distance"), lit(index).alias("cluster"))
        for index, centre in enumerate(centres.tolist())
    ]
    return array_min(array(*candidates))


def _has_converged(centre: np.ndarray, cluster: Row) -> bool:
    return np.sum((centre - cluster.mean) ** 2) <= TOLERANCE * cluster.spread + _EPSILON


def _grid_index(axis: str) -> Column:
    index = floor(asinh(axis) * _GRID_STEPS)
    return greatest(least(index, lit(_MAX_GRID_INDEX)), lit(-_MAX_GRID_INDEX))


def _cluster_cells(
    means: np.ndarray, sizes: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Run weighted k-means++ once on the grid cells and return the centres and their cost."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((means[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = means[:0], sizes
    while len(centres) < k and sampling_weights.sum() > 0:
        centres = np.vstack(
            [centres, rng.choice(means, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = sizes * squared_distances(centres).min(axis=1)

    for _ in range(MAX_PASSES):
        weights = (
            np.eye(len(centres))[squared_distances(centres).argmin(axis=1)]
            * sizes[:, None]
        )
        weights = weights[:, weights.any(axis=0)]
        previous, centres = centres, weights.T @ means / weights.sum(axis=0)[:, None]
        if np.array_equal(previous, centres):
            break
    return centres, float(sizes @ squared_distances(centres).min(axis=1))
