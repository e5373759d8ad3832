"""Tests for near-duplicate detection."""

import random
import re
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from reelstats.llm import near_dedup, queries, seating, sql
from reelstats.llm.near_dedup import find_near_duplicates
from reelstats.llm.shingles import SimilarityConfig, compute_min_max_signatures
from reelstats.llm.stars import merge_star_graphs
from tests.helpers import assert_matches_sql, make_df, rows
from tests.llm.texts import make_documents_df, random_text, random_words

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def shingle_set(text, shingle_size):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_clusters(texts, shingle_size, threshold_pct):
    shingle_sets = [shingle_set(text, shingle_size) for text in texts]
    labels = list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[a] != labels[b]
            and set_a
            and 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, label == n) for n, label in enumerate(labels)
    ]


def mutate_words(original, num_mutations, rng):
    mutated = list(original)
    for position in rng.sample(range(len(mutated)), num_mutations):
        mutated[position] = f"new{rng.random()}"
    return mutated


def make_near_duplicate_corpus():
    """Build large clusters near the threshold, a long transitive chain, and distinct texts sharing a passage."""
    rng = random.Random(5)
    texts = [
        mutate_words(random_words(120, n % 3), rng.randrange(7), rng)
        for n in range(300)
    ]
    chain = random_words(100, seed="chain")
    texts += [chain := mutate_words(chain, 2, rng) for _ in range(80)]
    texts += [
        random_words(80, seed="passage") + random_words(rng.randrange(20), f"own{n}")
        for n in range(100)
    ]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def test_sample_matches_sql(spark, sample_landing):
    result = queries.near_dedup(spark, sample_landing)
    assert_matches_sql(result, sql.NEAR_DUPLICATE_COMPONENTS_SQL, sample_landing)


@pytest.fixture
def meeting_sizes(monkeypatch):
    """Record the number of documents in each comparison group."""
    group_sizes = []
    original_compare = near_dedup._compare

    def compare_spy(texts, assignments, similarity):
        group_sizes.extend(
            count for _, count in rows(assignments.groupBy("meeting").count())
        )
        return original_compare(texts, assignments, similarity)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    return group_sizes


@pytest.mark.parametrize("crowd_blocks", [3, 1000], ids=["crowds", "paired blocks"])
def test_small_block_size_matches_brute_force(
    spark, either_join, monkeypatch, crowd_blocks
):
    monkeypatch.setattr(seating, "CROWD_BLOCKS", crowd_blocks)
    texts = make_near_duplicate_corpus()
    result = find_near_duplicates(
        make_documents_df(spark, texts), TRIGRAM_SIMILARITY, block_shingles=4_000
    )
    assert rows(result) == brute_force_clusters(texts, 3, 85)


def test_defaults_to_five_word_shingles_and_80_percent_threshold(spark):
    texts = make_near_duplicate_corpus()
    assert rows(
        find_near_duplicates(make_documents_df(spark, texts))
    ) == brute_force_clusters(texts, 5, 80)


def test_large_cluster_is_split_with_bounded_replication(spark, meeting_sizes):
    rng = random.Random(6)
    original = random_words(200, seed=1)
    docs = make_documents_df(
        spark, [" ".join(mutate_words(original, 1, rng)) for _ in range(4000)]
    )
    result = find_near_duplicates(docs, TRIGRAM_SIMILARITY, block_shingles=80_000)
    assert set(rows(result, "component_id")) == {(0,)}
    assert max(meeting_sizes) < 300 and sum(meeting_sizes) < 4500


def test_large_clusters_sharing_buckets_avoid_all_pairs_comparison(
    spark, meeting_sizes
):
    rng = random.Random(8)
    shared_words = random_words(170, seed=1)
    originals = [shared_words + random_words(30, seed) for seed in (2, 3)]
    texts = [
        " ".join(mutate_words(originals[doc_id % 2], 1, rng)) for doc_id in range(3000)
    ]
    result = find_near_duplicates(
        make_documents_df(spark, texts), TRIGRAM_SIMILARITY, block_shingles=8_000
    )
    assert rows(result, "doc_id", "component_id") == [(n, n % 2) for n in range(3000)]
    assert sum(meeting_sizes) < 5 * len(texts)


def test_large_group_straddling_threshold_avoids_all_pairs_comparison(
    spark, meeting_sizes
):
    rng = random.Random(7)
    original = random_words(100, seed=1)
    variants = [
        original[: -rng.randrange(1, 40) if n % 100 == 0 else None] for n in range(1500)
    ]
    for variant in variants:
        for position in rng.sample(range(len(variant)), rng.randrange(8)):
            variant[position] = f"filler{rng.randrange(30)}"
    texts = [" ".join(variant) for variant in variants]
    result = find_near_duplicates(
        make_documents_df(spark, texts), TRIGRAM_SIMILARITY, block_shingles=6_000
    )
    assert rows(result) == brute_force_clusters(texts, 3, 85)
    num_blocks = len(texts) // 20
    assert sum(meeting_sizes) < len(texts) * num_blocks / 8


def test_threshold_is_inclusive_and_edge_cases_match_brute_force(spark):
    base = random_words(22, seed=1)
    long_text = random_text(300_000, seed=2)
    texts = [
        " ".join(base),
        " ".join(base[:19]),
        " ".join(base[4:]),
        None,
        "",
        " \n",
        None,
    ]
    texts += ["One", "one\t", "one two", "ONE  TWO", "É", "é", "a a a a a", "a a a"]
    texts += [long_text, long_text + " x"]
    result = rows(
        find_near_duplicates(make_documents_df(spark, texts), TRIGRAM_SIMILARITY)
    )
    assert result == brute_force_clusters(texts, 3, 85)
    assert [row[2] for row in result] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
        9,
        11,
        12,
        13,
        13,
        15,
        15,
    ]


def test_exact_duplicates_skip_similarity_comparison(spark, meeting_sizes):
    result = find_near_duplicates(
        make_documents_df(spark, [random_text(50, doc_id % 2) for doc_id in range(600)])
    )
    assert rows(result, "doc_id", "component_id") == [(n, n % 2) for n in range(600)]
    assert meeting_sizes == []


def test_hash_collisions_do_not_merge_dissimilar_texts(spark, either_join, monkeypatch):
    monkeypatch.setattr(near_dedup, "_text_hash", lambda: length("text"))
    texts = [
        "a b c",
        "d e f",
        "a b c",
        "D E F",
        "g h i",
        "one two",
        "one two",
        "one  two",
    ]
    result = rows(
        find_near_duplicates(make_documents_df(spark, texts), TRIGRAM_SIMILARITY)
    )
    assert [row[2] for row in result] == [0, 1, 0, 1, 4, 5, 5, 5]


def test_deduplicates_ids_and_drops_null_ids(spark):
    records = [(None, "a b"), (3, "a b"), (3, "a b"), (-1, "A b")]
    result = find_near_duplicates(make_documents_df(spark, records))
    assert rows(result) == [(-1, 1, -1, True), (3, 1, -1, False)]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(make_documents_df(spark, []))) == []


def test_chained_star_graphs_merge_to_minimum_root(spark):
    chains = [
        random.Random(9).sample(range(start, start + 200), 200) for start in (0, 500)
    ]
    star_edges = [
        (node, min(pair))
        for chain in chains
        for pair in pairwise(chain)
        for node in pair
    ]
    merged_df = merge_star_graphs(
        make_df(spark, star_edges, "component long, root long")
    )
    assert rows(merged_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


def test_min_max_signature_agreement_estimates_jaccard_similarity():
    words = random_words(12, seed=1)
    texts = pa.array([" ".join(words[:9]), " ".join(words[3:])])
    signatures = compute_min_max_signatures(
        *SimilarityConfig(shingle_words=1).hashed_sets(texts), 20_000
    )
    agreement = signatures[..., 0] == signatures[..., 1]
    assert agreement.mean(axis=1) == pytest.approx([0.5, 0.5], abs=0.015)
    assert agreement.mean(axis=0).var() < 0.95 * 0.5 * 0.5 / 2


def test_pairs_at_threshold_share_bands_at_expected_rate():
    word_lists = [random_words(202, seed) for seed in range(1000)]
    texts = pa.array(
        [" ".join(text) for words in word_lists for text in (words, words[:172])]
    )
    keys = TRIGRAM_SIMILARITY.band_keys(*TRIGRAM_SIMILARITY.hashed_sets(texts))
    band_matches = keys[::2] == keys[1::2]
    assert band_matches.any(axis=1).all() and band_matches.mean() == pytest.approx(
        0.85**8, abs=0.01
    )
    assert (1 - 0.85**8) ** TRIGRAM_SIMILARITY.bands < TRIGRAM_SIMILARITY.miss_rate
