"""Tests for exact deduplication."""

from hashlib import sha256

import pytest

from reelstats.llm import queries, sql
from reelstats.llm.exact_dedup import find_exact_duplicates
from tests.helpers import assert_matches_sql, get_executed_plan, rows
from tests.llm.texts import make_documents_df, random_text

DEDUP_GROUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_sample_matches_sql(spark, sample_landing):
    result = queries.exact_dedup(spark, sample_landing)
    assert_matches_sql(result, sql.EXACT_DUPLICATE_GROUPS_SQL, sample_landing)
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_normalizes_only_ascii_whitespace_runs(spark, either_join):
    long_text = random_text(200_000, seed=1)
    texts = [
        "a b",
        "a\tb",
        "a \r\n\v\f b",
        " a b",
        "a\xa0b",
        "A b",
        None,
        "",
        " ",
        "\n\n",
        long_text,
    ]
    result = find_exact_duplicates(
        make_documents_df(spark, [*texts, long_text + ".", long_text])
    )
    assert [row[1:3] for row in rows(result, *DEDUP_GROUP_COLUMNS)] == [
        *[(0, 3)] * 3,
        *[
            (3, 1),
            (4, 1),
            (5, 1),
            (6, 2),
            (6, 2),
            (8, 2),
            (8, 2),
            (10, 2),
            (11, 1),
            (10, 2),
        ],
    ]
    assert rows(result, "doc_id", "text_sha256")[2][1] == sha256(b"a b").hexdigest()


@pytest.mark.parametrize("hash_bytes", [0, 1])
def test_hash_collisions_do_not_merge_different_texts(spark, either_join, hash_bytes):
    texts = [f"text {doc_id % 150}" for doc_id in range(400)]
    result = find_exact_duplicates(
        make_documents_df(spark, texts), hash_bytes=hash_bytes
    )
    assert rows(result, *DEDUP_GROUP_COLUMNS) == [
        (doc_id, doc_id % 150, texts.count(text), doc_id < 150)
        for doc_id, text in enumerate(texts)
    ]


def test_deduplicates_ids_and_drops_null_ids(spark, either_join):
    records = [(2, "x"), (2, "x"), (None, "x"), (-5, "a"), (-5, "x"), (7, "a")]
    result = find_exact_duplicates(make_documents_df(spark, records))
    assert rows(result, *DEDUP_GROUP_COLUMNS) == [
        (-5, -5, 2, True),
        (2, -5, 2, False),
        (7, 7, 1, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_exact_duplicates(make_documents_df(spark, []))) == []
