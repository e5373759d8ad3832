"""Test each operator against a brute-force reference implementation.

Where an operator handles large groups differently, its threshold is lowered so that small inputs
exercise both code paths.
"""

import math
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from reelstats.operators import chains, groups, joins, pairs, ranking
from reelstats.operators.components import connected_components
from reelstats.operators.moments import compute_cross_products
from tests.helpers import assert_same_rows, get_executed_plan, make_df, rows


def test_lookup_join_is_null_safe(spark):
    facts = make_df(
        spark, [(1, None), (2, ""), (3, "a"), (4, "b")], "id INT, key STRING"
    )
    lookup = make_df(
        spark, [(None, "none"), ("", "empty"), ("a", "A")], "key STRING, name STRING"
    )
    joined = joins.lookup_join(facts, lookup, ["key"], "left")
    assert rows(joined, "id", "name") == [
        (1, "none"),
        (2, "empty"),
        (3, "A"),
        (4, None),
    ]


def test_lookup_is_broadcast_only_below_size_threshold(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "SMALL_BYTES", 1_000)

    def is_broadcast(name_length):
        lookup = make_df(spark, [(1, "x" * name_length)], "id BIGINT, name STRING")
        joined = joins.lookup_join(
            spark.range(5), joins.broadcast_if_small(lookup), ["id"]
        )
        return "BroadcastHashJoin" in get_executed_plan(joined)

    assert is_broadcast(10)
    assert not is_broadcast(2_000)


def test_lookup_size_includes_only_rows_matching_filter(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_BYTES", 1_000)
    names = make_df(
        spark, [(1, "x" * 600), (2, "x" * 600), (None, "x")], "id BIGINT, name STRING"
    )
    staged, small = joins.stage_with_lookup(names, "names", col("id") == 1)
    _, large = joins.stage_with_lookup(names, "names", col("id") > 0)
    assert rows(staged) == rows(names) and rows(small.table, "id") == [(1,)]
    assert (small.row_count, small.small, large.row_count, large.small) == (
        1,
        True,
        2,
        False,
    )
    assert joins.is_small(small.table) and not joins.is_small(small.table, small.table)


def test_salted_join_distributes_hot_key_and_preserves_fact_rows(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    keys = [None] * 900 + [str(i % 30) for i in range(300)]
    facts = make_df(spark, enumerate(keys), "id INT, key STRING")
    key_counts = facts.groupBy("key").count()

    joined = joins.salted_join(
        facts, key_counts, ["key"], weight="count", spread_by="id"
    )

    result = rows(joined.select("id", "count", spark_partition_id().alias("task")))
    assert [row[:2] for row in result] == [
        (i, keys.count(key)) for i, key in enumerate(keys)
    ]
    assert (
        max(Counter(partition_id for _, _, partition_id in result).values())
        < len(keys) / 3
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_do_not_depend_on_partitioning(spark, settings, partitions):
    settings(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rng = Random(1)
    records = [(rng.choice([None, "a", "hot", "hot"]), value) for value in range(300)]
    shuffled = make_df(
        spark, rng.sample(records, len(records)), "team STRING, value INT"
    )

    overall = ranking.add_row_numbers(shuffled, ["value"], "place")
    by_team = ranking.add_row_numbers(
        shuffled, ["value"], "place", groups=["team"], start=1
    )

    teams = [team for team, _ in records]
    assert rows(overall, "value", "place") == [(value, value) for _, value in records]
    assert rows(by_team, "value", "place") == [
        (value, teams[: value + 1].count(team)) for team, value in records
    ]


@pytest.mark.parametrize("small_bytes", [joins.SMALL_BYTES, 0])
def test_running_totals_within_and_across_partitions(
    spark, settings, monkeypatch, small_bytes
):
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(joins, "SMALL_BYTES", small_bytes)
    values = [
        -1e300,
        -5.0,
        -1e-9,
        0.0,
        1e-9,
        2.0,
        *[1e9 + step for step in range(30)],
        1e300,
    ]
    weights = range(1, len(values) + 1)
    value_counts = make_df(
        spark, zip(values, weights, strict=True), "value DOUBLE, n BIGINT"
    )
    totals = ranking.add_running_totals(value_counts, col("value"), ["n"])
    assert rows(totals, "value", "n_through", "n_total") == [
        (value, running_total, sum(weights))
        for value, running_total in zip(values, accumulate(weights), strict=True)
    ]


def test_running_totals_avoid_skew_on_narrow_value_range(spark, settings, monkeypatch):
    settings(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )
    monkeypatch.setattr(joins, "SMALL_BYTES", 0)
    totals = ranking.add_running_totals(
        spark.range(5_000), 1e9 + col("id") / 1000, ["id"]
    )
    partition_ids = rows(totals.withColumn("task", spark_partition_id()), "task")
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 5


@pytest.mark.parametrize("light_group_rows", [10_000, 1])
def test_medians_are_exact(spark, settings, monkeypatch, light_group_rows):
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(groups, "LIGHT_GROUP_ROWS", light_group_rows)
    rng = Random(2)
    samples = {
        "one": [3.0],
        "two far apart": [1.0, 1e12],
        "tied middle": [0.0, 5.0, 5.0, 9.0],
        "mostly zero": [0.0] * 50 + [7.0] * 49,
        "narrow range": [1e9 + step for step in range(40)],
        "with nulls": [None, None, None, -4.0, 2.0],
        **{
            f"random {size}": [
                round(rng.lognormvariate(2, 2)) * 1.0 for _ in range(size)
            ]
            for size in (10, 11, 500, 501)
        },
    }
    records = [
        (name, *item)
        for name, values in samples.items()
        for item in Counter(values).items()
    ]
    value_counts = make_df(spark, records, "name STRING, value DOUBLE, times BIGINT")

    medians = ranking.compute_exact_medians(value_counts, ["name"], "value", "times")

    non_null = {
        name: [x for x in values if x is not None] for name, values in samples.items()
    }
    assert rows(medians) == sorted(
        (name, statistics.median(values), len(values))
        for name, values in non_null.items()
    )


def make_page_chain(name, length, last_token):
    tokens = [None, *[f"t{i}" for i in range(1, length)], last_token]
    return [
        (name, token, next_token, i % 4)
        for i, (token, next_token) in enumerate(pairwise(tokens))
    ]


@pytest.mark.parametrize("short_chain_links", [512, 2])
def test_chain_traversal_visits_each_reachable_link_once(
    spark, monkeypatch, short_chain_links
):
    monkeypatch.setattr(chains, "SHORT_CHAIN_LINKS", short_chain_links)
    links = [
        *make_page_chain("single", 1, None),
        *make_page_chain("power of two", 16, None),
        *make_page_chain("broken", 9, "nowhere"),
        *make_page_chain("loop", 21, "t6"),
        *make_page_chain("self loop", 3, "t2"),
        *make_page_chain("headless", 6, None)[1:],
        *make_page_chain("side entry", 5, None),
        ("side entry", "stray", "t3", 9),
    ]
    successors = {
        (name, token): (next_token, weight) for name, token, next_token, weight in links
    }
    expected = {}
    for name in {link[0] for link in links}:
        token, step_no, weight_before = None, 1, 0
        while (name, token) in successors and (name, token) not in expected:
            expected[name, token] = (step_no, weight_before)
            token, weight = successors[name, token]
            step_no, weight_before = step_no + 1, weight_before + weight

    df = make_df(
        spark, links, "name STRING, token STRING, next_token STRING, weight INT"
    )
    steps = rows(
        chains.walk_chains(df, ["name"]), "name", "step_no", "token", "weight_before"
    )

    assert steps == sorted(
        (name, step_no, token, offset)
        for (name, token), (step_no, offset) in expected.items()
    )


def test_connected_components_of_paths_stars_and_cycles(spark):
    path = range(150)
    star = range(200, 260)
    cycle = range(300, 304)
    edges = [
        *pairwise(path),
        *[(leaf, star[0]) for leaf in star],
        *pairwise([*cycle, *cycle]),
        (400, 400),
    ]
    members = defaultdict(list)
    for node, component in rows(
        connected_components(make_df(spark, edges, "a INT, b INT"))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [list(path), list(star), list(cycle)]


@pytest.mark.parametrize("block_items", [128, 4])
def test_frequent_pairs_are_counted_exactly(spark, monkeypatch, block_items):
    monkeypatch.setattr(pairs, "BLOCK_ITEMS", block_items)
    rng = Random(3)
    baskets = [
        sorted(rng.sample(range(25), rng.choice([1, 3, 4, 9, 20]))) for _ in range(20)
    ]
    values = [rng.choice([None, 1.0, 10.0, 100.0]) for _ in baskets]
    item_counts = Counter(item for basket in baskets for item in basket)
    expected = []
    for a, b in combinations(range(25), 2):
        pair_values = [
            values[i] for i, basket in enumerate(baskets) if a in basket and b in basket
        ]
        non_null = [value for value in pair_values if value is not None]
        if len(pair_values) >= 3:
            lift = len(pair_values) * len(baskets) / (item_counts[a] * item_counts[b])
            expected.append(
                (
                    a,
                    b,
                    len(pair_values),
                    lift,
                    statistics.fmean(non_null) if non_null else None,
                )
            )

    records = [
        (i, item, values[i]) for i, basket in enumerate(baskets) for item in basket
    ]
    actual = pairs.find_frequent_pairs(
        make_df(spark, records, "basket INT, item INT, value DOUBLE"), 3
    )

    assert 0 < len(expected) < math.comb(25, 2)
    assert_same_rows(rows(actual), expected)


def test_cross_products_equal_weighted_matrix_product(spark):
    points = np.random.default_rng(4).integers(-9, 9, size=(40, 3)).astype(float)
    df = make_df(spark, points.tolist(), "x DOUBLE, y DOUBLE, times DOUBLE")
    design = np.column_stack([np.ones(len(points)), points[:, :2]])
    assert np.array_equal(compute_cross_products(df, ["x", "y"]), design.T @ design)
    weighted = compute_cross_products(df, ["x", "y"], weight="times")
    assert np.array_equal(weighted, design.T * points[:, 2] @ design)
