"""Traverse linked lists, such as pages linked by pagination tokens, from head to tail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    collect_list,
    concat,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    try_element_at,
    when,
)

from reelstats.operators.groups import split_skewed_groups
from reelstats.operators.joins import lookup_join
from reelstats.storage.scratch import stage_with_metrics

# Chains with up to this many links are traversed within a single row. Longer ones use joins.
SHORT_CHAIN_LINKS = 512


def walk_chains(links: DataFrame, chain_keys: Sequence[str]) -> DataFrame:
    """Return the links reachable from the head of each chain, with their positions.

    Each link has the `chain_keys` columns, a `token` (unique within its chain, null for the head),
    a `next_token` and a `weight`. `links` is read several times, so stage it first. Traversal stops
    at a null or unknown `next_token`, or before revisiting a link. The result has the `chain_keys`
    columns, `token`, a 1-based `step_no` and `weight_before`, the total weight of earlier steps.
    """
    short_df, long_df = split_skewed_groups(links, chain_keys, SHORT_CHAIN_LINKS)
    steps = _walk_in_arrays(short_df, chain_keys)
    return (
        steps
        if long_df is None
        else steps.unionByName(_walk_by_pointer_doubling(long_df, chain_keys))
    )


def _walk_in_arrays(links: DataFrame, chain_keys: Sequence[str]) -> DataFrame:
    """Collect each short chain into an array and extend its path one link at a time."""
    members = col("members")

    def extend_path(path: Column, _: Column) -> Column:
        next_token = try_element_at(path, lit(-1))["next_token"]
        extended = concat(
            path, F.filter(members, lambda link: link["token"] == next_token)
        )
        return when(array_contains(path["token"], next_token), path).otherwise(extended)

    head = F.filter(members, lambda link: link["token"].isNull())
    running_window = Window.partitionBy(*chain_keys).orderBy("position")
    return (
        links.groupBy(*chain_keys)
        .agg(collect_list(struct("token", "next_token", "weight")).alias("members"))
        .select(
            *chain_keys,
            posexplode(aggregate(members, head, extend_path)).alias("position", "link"),
        )
        .select(
            *chain_keys,
            "link.token",
            (col("position") + 1).cast("long").alias("step_no"),
            (F.sum("link.weight").over(running_window) - col("link.weight")).alias(
                "weight_before"
            ),
        )
    )


def _walk_by_pointer_doubling(links: DataFrame, chain_keys: Sequence[str]) -> DataFrame:
    """Traverse a chain of n links in log2(n) iterations without collecting it in one task.

    Before each iteration, the first `stride` links of every chain have a `step_no`, and every link
    stores `jump`, the token `stride` links ahead, along with the total `weight` in between.
    """
    is_head = col("token").isNull()
    state = links.select(
        *chain_keys,
        "token",
        col("next_token").alias("jump"),
        col("weight").cast("long"),
        when(is_head, 1).cast("long").alias("step_no"),
        when(is_head, 0).cast("long").alias("weight_before"),
    )
    stride = max_step = 1
    while max_step == stride:
        doubled = _double_stride(state, chain_keys, stride)
        state, (max_step,) = stage_with_metrics(
            doubled, "chain-steps", F.max("step_no")
        )
        stride *= 2
    return state.filter(col("step_no").isNotNull()).drop("jump", "weight")


def _double_stride(
    state: DataFrame, chain_keys: Sequence[str], stride: int
) -> DataFrame:
    """Replace each link's `jump` with its target's, and propagate step numbers to the targets."""
    targets = state.filter(col("token").isNotNull()).select(
        *chain_keys,
        col("token").alias("jump"),
        struct("jump", "weight").alias("target"),
    )
    joined = lookup_join(state, targets, [*chain_keys, "jump"], "left")
    source_update = struct(
        "token",
        "target.jump",
        (col("weight") + col("target.weight")).alias("weight"),
        "step_no",
        "weight_before",
    )
    target_update = struct(
        col("jump").alias("token"),
        lit(None).alias("jump"),
        lit(None).alias("weight"),
        (col("step_no") + stride).alias("step_no"),
        (col("weight_before") + col("weight")).alias("weight_before"),
    )
    reaches_target = col("step_no").isNotNull() & col("target").isNotNull()
    updates = when(reaches_target, array(source_update, target_update)).otherwise(
        array(source_update)
    )
    # A cycle revisits links that already have a step number, so keep the earliest visit.
    return (
        joined.select(*chain_keys, inline(updates))
        .groupBy(*chain_keys, "token")
        .agg(
            F.max("jump").alias("jump"),
            F.max("weight").alias("weight"),
            F.min("step_no").alias("step_no"),
            min_by("weight_before", "step_no").alias("weight_before"),
        )
    )
