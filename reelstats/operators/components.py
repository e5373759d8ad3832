"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from reelstats.operators.joins import StagedLookup, lookup_join, stage_lookup
from reelstats.storage.scratch import stage, stage_with_metrics

# Stage the labels after this many joins to keep the query plan shallow.
_JOINS_PER_STAGE = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for each node linked to another by undirected edges (`a`, `b`).

    Each iteration merges every node into the member of its neighbourhood with the smallest hash.
    This shrinks any graph by a constant factor on average, so the iteration count is logarithmic
    in the size of the largest component, regardless of its diameter. The label is an arbitrary
    member of the component.
    """
    remaining, edge_count = _stage_edges(edges)
    if not edge_count:
        return remaining.toDF("node", "component")
    merges: list[StagedLookup] = []
    while edge_count:
        merges.append(_find_merge_targets(remaining, seed=len(merges)))
        remaining, edge_count = _stage_edges(_contract_edges(remaining, merges[-1]))

    labels = merges.pop().table
    for join_count, merge_targets in enumerate(reversed(merges), start=1):
        final_labels = labels.toDF("component", "final")
        labels = lookup_join(
            merge_targets.table, final_labels, ["component"], "left"
        ).select("node", coalesce("final", "component").alias("component"))
        if join_count % _JOINS_PER_STAGE == 0:
            labels = stage(labels, "component-labels")
    return labels


def _stage_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    non_loop_edges = edges.filter(col("a") != col("b"))
    unique_edges = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    staged, (edge_count,) = stage_with_metrics(
        unique_edges, "component-edges", count("*")
    )
    return staged, edge_count


def _find_merge_targets(edges: DataFrame, seed: int) -> StagedLookup:
    """Find each node's merge target. Unlike random numbers, hashes are stable on task retry."""
    endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("priority"), col(endpoint).alias("node")
        )
        for endpoint in ("a", "b")
    ]
    targets = (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("target")
        )
        .groupBy("node")
        .agg(F.min("target")["node"].alias("component"))
    )
    return stage_lookup(targets, "component-merges")


def _contract_edges(edges: DataFrame, merge_targets: StagedLookup) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, merge_targets.join_side.toDF(endpoint, "component"), [endpoint]
        )
        edges = edges.withColumn(endpoint, col("component")).drop("component")
    return edges
