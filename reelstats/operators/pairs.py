"""Find pairs of items that frequently co-occur in baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    try_divide,
    xxhash64,
)

from reelstats.operators.joins import lookup_join, salted_join
from reelstats.operators.ranking import top_n_per_group
from reelstats.storage.scratch import stage

# Baskets with more items than this are considered wide and split into blocks of about this size.
BLOCK_ITEMS = 128

_PAIR_KEYS = ["item_a", "item_b"]
_MEMBER_KEYS = ["basket", "item"]


def find_frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return the item pairs that occur in at least `min_support` baskets, with exact counts.

    `basket_items` has distinct (`basket`, `item`) rows with the basket's `value`. It is read
    several times, so stage it first. The result has `item_a` < `item_b`, `support` (the number of
    baskets with both), `lift` (observed over expected support) and those baskets' `avg_value`.

    Infrequent items are pruned before pair generation, and a narrow basket yields a bounded number
    of pairs. A wide basket has quadratic cost, so each item is deferred in the `min_support - 1`
    widest of its wide baskets. No frequent pair is missed, because its narrowest basket defers
    neither item. The deferred occurrences are then counted with lookup joins.
    """
    widths = basket_items.groupBy("basket").agg(count("*").alias("width"))
    basket_count, max_width = widths.agg(count("*"), F.max("width")).first()
    item_supports = basket_items.groupBy("item").agg(count("*").alias("support"))
    frequent_items = stage(
        item_supports.filter(col("support") >= min_support), "frequent-items"
    )
    pruned_df = salted_join(
        basket_items, frequent_items, ["item"], weight="support", spread_by="basket"
    )

    if basket_count and max_width > BLOCK_ITEMS:
        wide_baskets = widths.filter(col("width") > BLOCK_ITEMS)
        items_with_width = stage(
            lookup_join(pruned_df, wide_baskets, ["basket"], "left"), "pair-members"
        )
        pair_stats = _aggregate_pairs_with_wide_baskets(items_with_width, min_support)
    else:
        pair_stats = _aggregate_pairs(_generate_group_pairs(pruned_df, "basket"))

    pairs = pair_stats.filter(col("support") >= min_support)
    for item_col in _PAIR_KEYS:
        pairs = lookup_join(
            pairs, frequent_items.toDF(item_col, f"{item_col}_support"), [item_col]
        )
    support_product = col("item_a_support").cast("double") * col("item_b_support")
    return pairs.select(
        *_PAIR_KEYS,
        "support",
        (col("support") * float(basket_count) / support_product).alias("lift"),
        try_divide("value_sum", "value_count").alias("avg_value"),
    )


def _aggregate_pairs(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(*_PAIR_KEYS).agg(
        count("*").alias("support"),
        F.sum("value").alias("value_sum"),
        count("value").alias("value_count"),
    )


def _generate_group_pairs(basket_items: DataFrame, *group_keys: str) -> DataFrame:
    """Generate the sorted item pairs in each group (a narrow basket, or two blocks of a wide one)."""
    later_items = F.slice("items", col("position") + 2, size("items"))
    return (
        basket_items.groupBy(*group_keys, "value")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("*", posexplode("items").alias("position", "item_a"))
        .select(*group_keys, "value", "item_a", explode(later_items).alias("item_b"))
    )


def _generate_block_pairs(wide_df: DataFrame) -> DataFrame:
    """Generate item pairs for wide baskets, grouping by block pair to spread work across tasks."""

    def get_block_id(item_col: str) -> Column:
        return pmod(xxhash64(item_col), "blocks")

    replicated_df = (
        wide_df.withColumn("blocks", ceil(col("width") / BLOCK_ITEMS))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("low", least(get_block_id("item"), "other"))
        .withColumn("high", greatest(get_block_id("item"), "other"))
    )
    matches_block_pair = (col("low") == col("high")) | (
        get_block_id("item_a") != get_block_id("item_b")
    )
    pairs = _generate_group_pairs(
        replicated_df, "basket", "blocks", "low", "high"
    ).filter(matches_block_pair)
    return pairs.drop("blocks", "low", "high")


def _aggregate_pairs_with_wide_baskets(
    basket_items: DataFrame, min_support: int
) -> DataFrame:
    """Apply `_aggregate_pairs` to candidate frequent pairs. `width` is null for narrow baskets."""
    narrow_df = basket_items.filter(isnull("width"))
    wide_df = basket_items.filter(isnotnull("width"))
    widest_df = top_n_per_group(
        wide_df, ["item"], [desc("width"), "basket"], min_support - 1
    )
    deferred_df = stage(widest_df.select(*_MEMBER_KEYS, "value"), "pair-held-back")
    non_deferred_df = wide_df.join(deferred_df, _MEMBER_KEYS, "left_anti")
    candidates = stage(
        _aggregate_pairs(
            _generate_group_pairs(narrow_df, "basket").unionByName(
                _generate_block_pairs(non_deferred_df)
            )
        ),
        "pair-candidates",
    )

    def find_deferred_pairs(
        deferred_col: str, other_col: str, other_df: DataFrame
    ) -> DataFrame:
        deferred_items = deferred_df.withColumnRenamed("item", deferred_col)
        probes = lookup_join(
            candidates.select(*_PAIR_KEYS), deferred_items, [deferred_col]
        )
        other_items = other_df.select("basket", col("item").alias(other_col))
        return probes.join(other_items, ["basket", other_col], "left_semi")

    # A basket in which both items are deferred is counted by the first lookup only.
    deferred_pairs = find_deferred_pairs("item_a", "item_b", wide_df).unionByName(
        find_deferred_pairs("item_b", "item_a", non_deferred_df)
    )
    return (
        candidates.unionByName(_aggregate_pairs(deferred_pairs))
        .groupBy(*_PAIR_KEYS)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("support", "value_sum", "value_count")
            ]
        )
    )
