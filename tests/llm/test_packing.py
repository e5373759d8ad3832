"""Tests for token encoding, BM25 retrieval and sequence packing."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelstats.llm import queries, token_ids
from reelstats.llm.arrays import lengths_to_offsets
from reelstats.llm.bm25 import Bm25Index
from reelstats.llm.packing import assemble_sequences, pack_documents
from tests.helpers import rows
from tests.llm.texts import make_documents_df, random_text, random_words

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It'S ΟΔΟΣ İstanbul é ́x 3.14 世界\xa0😀\x1c\x85\0",
    "a<|endoftext|>b <|ENDOFTEXT|> ### it's. a.,b, . z",
    ".",
    "x" * 30_000,
]


@cache
def tokenizer(file):
    return Tokenizer.from_file(queries.resolve_tokenizer_path(file))


def expected_ids(text, file=queries.TRAINING_TOKENIZER_FILE):
    return [*tokenizer(file).encode(text or "", add_special_tokens=False).ids, 2]


def sequence_lengths(segments):
    """Assert that each sequence's segments are contiguous and return the sequence lengths."""
    lengths = Counter()
    for sequence_id, offset, length in rows(
        segments, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id] and length > 0
        lengths[sequence_id] += length
    return list(lengths.values())


@pytest.fixture(scope="module")
def encoder():
    return queries.load_training_encoder()


@pytest.mark.parametrize("file", [queries.TRAINING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_under_cache_pressure(
    monkeypatch, sample_texts, file
):
    monkeypatch.setattr(token_ids, "_SLOT_BITS", 6)
    monkeypatch.setattr(token_ids, "_POOL_IDS", 20_000)
    small_cache_encoder = token_ids.TokenEncoder(
        queries.resolve_tokenizer_path(file), end_id=2
    )
    for batch_start in range(0, 60, 10):
        texts = (
            EDGE_CASE_TEXTS * (batch_start < 20)
            + list(sample_texts.values())[batch_start : batch_start + 10]
        )
        ids, offsets = small_cache_encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [expected_ids(text, file) for text in texts]


def test_scores_and_neighbours_match_bm25_formula():
    rng = random.Random(1)
    docs = [rng.choices(range(0, 2**32, 2**25), k=rng.randrange(40)) for _ in range(50)]
    lengths = [len(doc) for doc in docs]
    index = Bm25Index(
        np.array(sum(docs, []), np.uint32), lengths_to_offsets(np.array(lengths))
    )

    def score(query, doc):
        total = 0
        for term in set(query) & set(doc):
            doc_freq = sum(term in other for other in docs)
            term_freq = doc.count(term)
            length_norm = 1.2 * (0.25 + 0.75 * len(doc) / np.mean(lengths))
            total += (
                math.log1p((50.5 - doc_freq) / (doc_freq + 0.5))
                * term_freq
                * 2.2
                / (term_freq + length_norm)
            )
        return total

    for query_id in range(10):
        scores = {
            doc_id: score(docs[query_id], docs[doc_id]) for doc_id in range(10, 50)
        }
        assert np.allclose(
            index.scores(index.terms_of(query_id))[10:], list(scores.values())
        )
        ranked_ids = sorted(
            filter(scores.get, scores), key=lambda doc_id: -round(scores[doc_id], 9)
        )
        assert list(index.neighbours(query_id, np.arange(50) >= 10)) == ranked_ids


def test_every_sample_token_is_packed_exactly_once(spark, sample_landing, sample_texts):
    segments = queries.retrieval_packing(spark, sample_landing).toArrow()
    tokens_by_doc = {
        doc_id: np.array(expected_ids(text), "<u4")
        for doc_id, text in sample_texts.items()
    }
    packed_counts = Counter()
    columns = "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    for doc_id, start, length, checksum, doc_tokens in rows(segments, *columns):
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(
            tokens_by_doc[doc_id][start : start + length].tobytes()
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert set(sorted(sequence_lengths(segments))[1:]) == {4096}


def test_documents_on_same_topic_are_packed_contiguously(spark, encoder):
    rng = random.Random(2)
    topics = [random_words(40, seed) for seed in range(10)]
    texts = [" ".join(rng.choices(topics[doc_id % 10], k=30)) for doc_id in range(200)]
    segments = pack_documents(
        make_documents_df(spark, texts), encoder, sequence_tokens=512
    )
    topic_order = [
        doc_id % 10 for *_, doc_id in rows(segments, "sequence_id", "offset", "doc_id")
    ]
    assert sum(previous != current for previous, current in pairwise(topic_order)) == 9


def test_duplicates_are_distributed_across_bounded_shards(spark, encoder):
    docs = make_documents_df(spark, [random_text(50, seed=1)] * 1000)
    segments = pack_documents(docs, encoder, sequence_tokens=1024, shard_tokens=20_000)
    shard_sizes = Counter()
    for sequence_id, length in rows(segments, "sequence_id", "length"):
        shard_sizes[sequence_id >> 32] += length
    assert len(shard_sizes) > 8 and max(shard_sizes.values()) < 25_000


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, encoder):
    texts = [*EDGE_CASE_TEXTS, None, random_text(100_000, seed=3), "twice"]
    docs = make_documents_df(
        spark, [*enumerate(texts), (len(texts) - 1, "twice"), (None, "no id")]
    )
    segments = pack_documents(docs, encoder, sequence_tokens=1000, shard_tokens=50_000)
    assert max(sequence_lengths(segments)) == 1000
    restored = defaultdict(list)
    for _, ids, doc_ids, lengths in rows(assemble_sequences(segments)):
        for doc_id, tokens in zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))
        ):
            restored[doc_id] += tokens.tolist()
    assert restored == {doc_id: expected_ids(text) for doc_id, text in enumerate(texts)}


def test_handles_empty_documents_and_empty_input(spark, encoder):
    segments = pack_documents(make_documents_df(spark, ["", None]), encoder)
    assert rows(segments, "doc_id", "length", "offset") == [(0, 1, 0), (1, 1, 1)]
    assert rows(pack_documents(make_documents_df(spark, []), encoder)) == []
