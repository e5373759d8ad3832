"""Tests for benchmark contamination detection, using synthetic benchmark items."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.llm import queries
from reelstats.llm.decontamination import (
    ItemIndex,
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from reelstats.llm.edit_distance import (
    WindowHasher,
    find_closest_match,
    embed,
    to_symbols,
)
from tests.helpers import get_executed_plan, make_df, rows
from tests.llm.texts import collect_by_id, make_documents_df, random_text, random_words

SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=80)


def make_benchmark_df(spark, records):
    return make_df(spark, records, "item_id long, text string")


def compute_edit_distances(pattern, text, anywhere):
    """Return the last row of the edit distance matrix."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_symbol != symbol),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(item, num_edits, rng):
    edited = list(item)
    for position in sorted(rng.sample(range(len(item)), num_edits), reverse=True):
        edited[position : position + 1] = rng.choice(
            [[], ["other"], ["other", edited[position]]]
        )
    return edited


def search(items, texts, rule=ContaminationRule()):
    index = ItemIndex(pa.array(range(len(items))), pa.array(map(" ".join, items)), rule)
    return index.search(pa.array(map(" ".join, texts)))[0].to_pylist()


@settings(deadline=None, database=None)
@given(SYMBOL_LISTS.filter(bool), SYMBOL_LISTS)
def test_closest_match_agrees_with_reference_edit_distance(pattern, text):
    distance, start, end = find_closest_match(pattern, text)
    assert distance == min(compute_edit_distances(pattern, text, anywhere=True))
    assert (
        distance == compute_edit_distances(pattern, text[start:end], anywhere=False)[-1]
    )


def test_embedding_is_robust_to_single_deletion():
    symbols = to_symbols(np.random.default_rng(1).integers(1 << 32, size=401))
    windows = np.stack([symbols[:200], np.delete(symbols[:201], 3), symbols[201:]])
    embedded = embed(windows, WindowHasher.of(200, range(200)).coins)
    hamming_distances = (embedded[..., :1] != embedded[..., 1:]).sum(axis=0)
    edited_distance, unrelated_distance = np.median(hamming_distances, axis=0)
    assert edited_distance < 20 and unrelated_distance > 380


@pytest.mark.parametrize(
    "length", [5, 6, 10, 12, 15, 16, 20, 25, 32, 35, 47, 50, 60, 90, 200]
)
def test_meets_recall_target_at_edit_limit_without_false_positives(length):
    rng = random.Random(length)
    max_edits = int(length * ContaminationRule().edit_share)
    items = [random_words(length, f"item{i}") for i in range(20)]
    variants = [
        apply_random_edits(item, max_edits + extra, rng)
        for extra in [0] * 15 + [1] * 2
        for item in items
    ]
    texts = [
        random_words(n % 7, n) + variant + random_words(n % 9, "z")
        for n, variant in enumerate(variants)
    ]
    distances = [
        min(compute_edit_distances(items[n % 20], text, anywhere=True))
        for n, text in enumerate(texts)
    ]
    expected = {
        (n, n % 20, edits) for n, edits in enumerate(distances) if edits <= max_edits
    }
    results = enumerate(search(items, texts))
    actual = {
        (n, match["item_id"], match["edits"])
        for n, matches in results
        for match in matches
    }
    assert actual <= expected and len(actual) >= 0.97 * len(expected)


def test_finds_exact_matches_regardless_of_length_or_repetition():
    items = [random_words(length, length) for length in range(1, 70)] + [["la"] * 30]
    results = search(
        items, [random_words(n % 4, "a") + item for n, item in enumerate(items)]
    )
    assert [[match["item_id"] for match in matches] for matches in results] == [
        [n] for n in range(70)
    ]


def test_sample_matches_substring_search(spark, sample_landing, sample_texts):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.casefold()))

    items = dict(rows(queries.read_corpus_table(spark, sample_landing, "benchmark")))
    normalized_items = {item_id: normalize(text) for item_id, text in items.items()}
    result = queries.decontamination(spark, sample_landing)
    rows_by_id = collect_by_id(result)
    for doc_id, text in sample_texts.items():
        matches, padded = rows_by_id[doc_id]["matches"], f" {normalize(text)} "
        exact_match_ids = {
            item_id
            for item_id, item in normalized_items.items()
            if f" {item} " in padded
        }
        assert {
            match["item_id"] for match in matches if not match["edits"]
        } == exact_match_ids
        for match in matches:
            passage = normalize(text[match["start"] : match["end"]]).split()
            item = normalized_items[match["item_id"]].split()
            assert (
                compute_edit_distances(item, passage, anywhere=False)[-1]
                == match["edits"]
            )
    assert (
        0
        < sum(row["contaminated"] for row in rows_by_id.values())
        < len(rows_by_id) / 10
    )
    assert "Exchange" not in get_executed_plan(result)


@pytest.mark.parametrize("block_bytes", [200, 10**6])
def test_handles_edge_case_documents_and_items_across_block_sizes(spark, block_bytes):
    item_a = random_text(20, seed=1) + " groß"
    item_b = random_text(30, seed=2)
    items = make_benchmark_df(
        spark, [(1, item_a), (1, item_a), (None, item_b), (3, None), (4, ""), (5, "?!")]
    )
    long_text = f"{random_text(400_000, seed=3)} {item_b} {item_a.upper().replace(' ', ', ')} {item_a}"
    docs = make_documents_df(
        spark, [(None, item_a), (1, None), (2, ""), *[(3, "clean")] * 2, (4, long_text)]
    )
    rule = ContaminationRule(block_bytes=block_bytes)
    result = rows(find_contamination(docs, items, rule))
    assert [row[:3] for row in result] == [
        (None, True, 1),
        *[(doc_id, False, 0) for doc_id in (1, 2, 3, 3)],
        (4, True, 2),
    ]
    passages = [long_text[match["start"] : match["end"]] for match in result[-1][3]]
    assert passages == [item_b, item_a.upper().replace(" ", ", ")]
    clean_df = drop_contaminated(docs, items, rule)
    assert clean_df.columns == docs.columns and rows(clean_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (3,),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        rows(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b c")])
            )
        )
        == []
    )
    assert rows(
        find_contamination(
            make_documents_df(spark, ["a"]), make_benchmark_df(spark, [])
        )
    ) == [(0, False, 0, [])]
    clean_df = drop_contaminated(
        make_documents_df(spark, ["a"]), make_benchmark_df(spark, [(1, None)])
    )
    assert rows(clean_df, "text") == [("a",)]
