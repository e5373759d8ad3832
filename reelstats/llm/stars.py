"""Merge spanning forests computed by separate tasks, given as (`component`, `root`) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from reelstats.operators.components import connected_components
from reelstats.operators.joins import StagedLookup, lookup_join, stage_lookup
from reelstats.storage.scratch import stage


def merge_star_graphs(stars: DataFrame) -> DataFrame:
    """Merge connected star graphs, mapping each member to the minimum root among them.

    Each star must list its root as a member. The overlaps between stars form stars themselves.
    These rarely overlap again, and `connected_components` only runs when they do.
    """
    initial_roots, overlaps = _find_initial_roots(stars)
    if not overlaps.row_count:
        return initial_roots
    merged_roots, remaining_overlaps = _find_initial_roots(
        overlaps.table.union(overlaps.table.select("root", "root"))
    )
    if remaining_overlaps.row_count:
        clusters = stage(
            connected_components(remaining_overlaps.table.toDF("a", "b")),
            "star-clusters",
        )
        cluster_roots = clusters.groupBy("component").agg(F.min("node").alias("root"))
        merged_roots = _propagate_roots(
            merged_roots,
            lookup_join(clusters, cluster_roots, ["component"]).drop("component"),
        )
    return _propagate_roots(initial_roots, merged_roots)


def _find_initial_roots(stars: DataFrame) -> tuple[DataFrame, StagedLookup]:
    """Return each component's minimum root, and the overlap edges from its other roots to it."""
    min_roots = stars.groupBy("component").agg(F.min("root").alias("root"))
    root_pairs = lookup_join(stars.toDF("component", "other"), min_roots, ["component"])
    overlaps = (
        root_pairs.filter(col("other") != col("root"))
        .select("other", "root")
        .distinct()
    )
    return min_roots, stage_lookup(overlaps.toDF("component", "root"), "overlaps")


def _propagate_roots(roots: DataFrame, root_mapping: DataFrame) -> DataFrame:
    joined = lookup_join(roots, root_mapping.toDF("root", "beyond"), ["root"], "left")
    return joined.select("component", coalesce("beyond", "root").alias("root"))
