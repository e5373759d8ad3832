"""Spherical k-means over weighted sets of hashed terms (Dhillon and Modha, 2001).

MLlib does not accept initial centres, and its own initialisation often merges two topics while
splitting another. This module overclusters a sample and merges those clusters to get the initial
centres. Every subsequent iteration runs on all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size, when, xxhash64

from reelstats.operators.kmeans import ConvergenceError
from reelstats.workers import distribute_package

# A fit has converged when an iteration improves total similarity by less than this fraction.
TOLERANCE = 1e-4
MAX_PASSES = 500
INIT_SAMPLE_ROWS = 3_000

_OVERCLUSTERING_FACTOR = 4
_SAMPLE_PASSES = 4
_ROWS_PER_BATCH = 250


@dataclass(frozen=True)
class CosineClusters:
    """Fitted model: bucket weights, centres as unit columns, iteration count and mean distance."""

    weights: np.ndarray
    centres: np.ndarray
    passes: int
    cost: float

    def nearest(self, spark: SparkSession, buckets: Column) -> Column:
        """Return the index of the nearest centre (lowest on a tie), or null for an empty set."""
        distribute_package(spark)
        broadcast_model = spark.sparkContext.broadcast((self.weights, self.centres))

        def assign_clusters(bucket_sets: pa.Array) -> pa.Array:
            weights, centres = broadcast_model.value
            labels = [
                rows.nearest(centres)
                for rows in _NormalisedSparseRows.portions(bucket_sets, weights)
            ]
            return pa.array(np.concatenate(labels), pa.int32())

        return when(size(buckets) > 0, arrow_udf(assign_clusters, "int")(buckets))


def fit_cosine_clusters(
    staged_df: DataFrame, key: str, weights: np.ndarray, k: int
) -> CosineClusters:
    """Cluster a staged `buckets` column, which holds sets of indices into the positive `weights`.

    At least one set must be non-empty. Fewer than `k` distinct sets yield fewer clusters. Rows are
    sampled by the hash of the unique `key`, so the result does not depend on the storage layout.
    """
    bucket_sets = staged_df.filter(size("buckets") > 0).select("buckets")
    sample = (
        bucket_sets.orderBy(xxhash64(key)).limit(INIT_SAMPLE_ROWS).toArrow()["buckets"]
    )
    centres = _start(sample.combine_chunks(), weights, k)
    for iteration in range(1, MAX_PASSES + 1):
        sums, row_count = _compute_cluster_sums(bucket_sets, weights, centres)
        similarity = np.sum(sums * centres)
        updated_similarity = np.linalg.norm(sums, axis=0).sum()
        if updated_similarity - similarity <= TOLERANCE * updated_similarity:
            return CosineClusters(
                weights, centres, iteration, float(1 - similarity / row_count)
            )
        centres = _normalise_columns(sums)
    raise ConvergenceError(f"the {k} centres still move after {MAX_PASSES} passes")


class _NormalisedSparseRows:
    """A batch of bucket sets stored as L2-normalised sparse rows."""

    def __init__(self, bucket_sets: pa.Array, weights: np.ndarray) -> None:
        self.buckets = bucket_sets.flatten().to_numpy().astype(np.int64)
        self.rows = bucket_sets.value_parent_indices().to_numpy()
        self.count = len(bucket_sets)
        values = weights[self.buckets]
        self.values = (
            values / np.sqrt(np.bincount(self.rows, values**2))[self.rows]
        ).astype("f4")

    @classmethod
    def portions(
        cls, bucket_sets: pa.Array, weights: np.ndarray
    ) -> Iterator[_NormalisedSparseRows]:
        for offset in range(0, len(bucket_sets), _ROWS_PER_BATCH):
            yield cls(bucket_sets[offset : offset + _ROWS_PER_BATCH], weights)

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        products = centres.take(self.buckets, axis=0) * self.values[:, None]
        starts = np.flatnonzero(np.diff(self.rows, prepend=-1))
        labels = np.zeros(self.count, np.int64)
        labels[self.rows[starts]] = np.add.reduceat(products, starts).argmax(axis=1)
        return labels

    def add_to(self, sums: np.ndarray, labels: np.ndarray) -> None:
        flat_indices = self.buckets * sums.shape[1] + labels[self.rows]
        np.add.at(sums.reshape(-1), flat_indices, self.values.astype(sums.dtype))


def _compute_cluster_sums(
    bucket_sets: DataFrame, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, int]:
    """Compute each cluster's vector sum and the total row count in a single pass."""
    distribute_package(bucket_sets.sparkSession)
    broadcast_model = bucket_sets.sparkSession.sparkContext.broadcast(
        (weights, centres)
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, centres = broadcast_model.value
        sums, row_count = np.zeros(centres.shape), 0
        for batch in batches:
            row_count += len(batch)
            for rows in _NormalisedSparseRows.portions(batch["buckets"], weights):
                rows.add_to(sums, rows.nearest(centres))
        # Append the row count as an extra element after the flattened sums.
        totals = np.append(sums, row_count)
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": flat_indices, "total": totals[flat_indices]})

    totals_df = (
        bucket_sets.mapInArrow(sum_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    flat_indices, values = (column.to_numpy() for column in totals_df.toArrow().columns)
    broadcast_model.destroy()
    totals = np.bincount(flat_indices, values, centres.size + 1)
    return totals[:-1].reshape(centres.shape), int(totals[-1])


def _start(sample: pa.Array, weights: np.ndarray, k: int) -> np.ndarray:
    """Initialise centres from a randomly ordered sample, using only the buckets it contains."""
    used_buckets, inverse = np.unique(sample.flatten(), return_inverse=True)
    reindexed = pa.ListArray.from_arrays(sample.offsets, inverse)
    batches = list(_NormalisedSparseRows.portions(reindexed, weights[used_buckets]))
    seeds = _NormalisedSparseRows(
        reindexed[: _OVERCLUSTERING_FACTOR * k], weights[used_buckets]
    )
    sums = np.zeros((len(used_buckets), seeds.count), np.float32)
    seeds.add_to(sums, np.arange(seeds.count))
    for target_count in (2 * k, k):
        for _ in range(_SAMPLE_PASSES):
            centres = _normalise_columns(sums)
            sums = np.zeros(centres.shape, np.float32)
            for rows in batches:
                rows.add_to(sums, rows.nearest(centres))
        sums = _merge_clusters(sums, target_count)
    initial_centres = np.zeros((len(weights), sums.shape[1]), np.float32)
    initial_centres[used_buckets] = sums
    return _normalise_columns(initial_centres)


def _merge_clusters(sums: np.ndarray, target_count: int) -> np.ndarray:
    """Merge the pair of clusters with the smallest similarity loss until `target_count` remain."""
    gram = sums.T @ sums
    membership = np.eye(sums.shape[1], dtype=sums.dtype)
    while membership.shape[1] > target_count:
        inner_products = membership.T @ gram @ membership
        squared_norms = inner_products.diagonal()
        merged_norms = np.sqrt(
            np.add.outer(squared_norms, squared_norms) + 2 * inner_products
        )
        losses = (
            np.add.outer(np.sqrt(squared_norms), np.sqrt(squared_norms)) - merged_norms
        )
        np.fill_diagonal(losses, np.inf)
        target, source = np.unravel_index(losses.argmin(), losses.shape)
        membership[:, target] += membership[:, source]
        membership = np.delete(membership, source, axis=1)
    return sums @ membership


def _normalise_columns(sums: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(sums, axis=0)
    return np.ascontiguousarray(sums[:, norms > 0] / norms[norms > 0], np.float32)
