"""Tests for deduplication of multi-line chunks."""

import re
from collections import defaultdict

from pyspark.sql.functions import lit

from reelstats.llm import line_dedup, queries
from reelstats.llm.line_dedup import line_chunks, remove_duplicate_chunks
from tests.helpers import get_executed_plan, rows
from tests.llm.texts import collect_by_id, make_documents_df, random_words


def chunks_by_document(docs):
    chunks = defaultdict(list)
    for doc_id, start, size in rows(line_chunks(docs), "doc_id", "first", "size"):
        chunks[doc_id].append(range(start, start + size))
    return chunks


def test_sample_matches_sequential_deduplication(spark, sample_landing, sample_texts):
    chunks = chunks_by_document(make_documents_df(spark, sample_texts.items()))
    result = collect_by_id(queries.line_dedup(spark, sample_landing))
    seen = set()
    for doc_id, text in sorted(sample_texts.items()):
        lines, removed_indices = text.split("\n"), set()
        for chunk in chunks[doc_id]:
            content = tuple(lines[chunk.start : chunk.stop])
            removed_indices.update(chunk if content in seen else ())
            seen.add(content)
        expected_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        assert result[doc_id]["text"] == "\n".join(expected_lines)
        assert result[doc_id]["removed_lines"] == len(removed_indices)
    assert sum(row["removed_chunks"] for row in result.values()) > 0


def test_chunks_cover_all_lines_and_boundaries_are_shift_invariant(spark):
    passage = random_words(300, seed=1)
    texts = [
        "\n".join(random_words(shift, seed=-shift) + passage) for shift in range(2, 7)
    ]
    chunks = chunks_by_document(make_documents_df(spark, texts))
    assert [line for chunk in chunks[0] for line in chunk] == list(range(302))
    ends = [{chunk.stop - 2 - shift for chunk in chunks[shift]} for shift in range(5)]
    assert (
        len({frozenset(end for end in doc_ends if end > 2) for doc_ends in ends}) == 1
    )
    assert 85 < len(ends[0]) < 115 and min(map(len, chunks[0])) == 2


def test_keeps_shared_passage_only_in_first_document(spark, either_join):
    passage = random_words(60, seed="shared")
    unique_lines = [random_words(4 + doc_id, seed=doc_id) for doc_id in range(12)]
    texts = ["\n".join(lines[:-3] + passage + lines[-3:]) for lines in unique_lines]
    result = collect_by_id(remove_duplicate_chunks(make_documents_df(spark, texts)))
    assert result[0]["text"] == texts[0]
    for doc_id in range(1, 12):
        remaining_lines = result[doc_id]["text"].split("\n")
        assert [
            line for line in remaining_lines if line not in passage
        ] == unique_lines[doc_id]
        assert result[doc_id]["removed_lines"] >= 50


def test_texts_are_shuffled_at_most_once(spark, sample_landing, either_join):
    plan = get_executed_plan(queries.line_dedup(spark, sample_landing))
    if either_join == "salted":
        assert re.search(r"ReusedExchange \[doc_id#\d+L, text#", plan)
    else:
        assert re.search(r"BroadcastHashJoin \[doc_id.*LeftOuter", plan)


def test_single_and_blank_lines_are_not_deduplicated(spark):
    texts = ["one line", "one line", "\n\n \n", "\n\n \n", "a\n\n", "a\n\n", "", None]
    deduped_df = remove_duplicate_chunks(make_documents_df(spark, texts))
    result = rows(deduped_df, "doc_id", "text", "removed_lines")
    assert result == [(doc_id, text or "", 0) for doc_id, text in enumerate(texts)]


def test_removes_duplicates_within_long_document(spark):
    lines = random_words(50_000, seed=3)
    ((text, num_removed),) = rows(
        remove_duplicate_chunks(make_documents_df(spark, ["\n".join(lines * 2)])),
        "text",
        "removed_lines",
    )
    assert text.startswith("\n".join(lines)) and 49_980 < num_removed <= 50_000


def test_deduplicates_ids_and_drops_null_ids(spark):
    records = [(None, "a\nb"), (1, "a\nb"), (1, "a\nb"), (2, "a\nb")]
    result = remove_duplicate_chunks(make_documents_df(spark, records))
    assert rows(result) == [(1, "a\nb", 2, 0, 0), (2, "", 2, 1, 2)]


def test_keep_first_false_removes_all_occurrences(spark):
    result = remove_duplicate_chunks(
        make_documents_df(spark, ["a\nb", "a\nb", "a\nB"]), keep_first=False
    )
    assert rows(result, "doc_id", "text") == [(0, ""), (1, ""), (2, "a\nB")]


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    def chunk_with_constant_hash(*args):
        return line_chunks(*args).withColumn("hash", lit(0))

    monkeypatch.setattr(line_dedup, "line_chunks", chunk_with_constant_hash)
    result = remove_duplicate_chunks(make_documents_df(spark, ["a\nb", "c\nd", "a\nb"]))
    assert rows(result, "doc_id", "text") == [(0, "a\nb"), (1, "c\nd"), (2, "")]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_duplicate_chunks(make_documents_df(spark, []))) == []
