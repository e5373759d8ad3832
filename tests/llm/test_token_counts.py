"""Tests for WordPiece token counts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from reelstats.llm import queries
from reelstats.llm.token_counts import WordPieceCounter, Vocabulary, count_tokens
from tests.helpers import get_executed_plan, rows
from tests.llm.texts import make_documents_df

WORD_PIECE_SETS = st.frozensets(st.text("abé", min_size=1, max_size=5), max_size=14)
SMALL_VOCABULARY = Vocabulary.of_word_pieces(
    ["un", "a", "abcdx", "##b", "##c", "##cdy", "##dz", "##a", ","]
)


def count_tokens_greedily(word, vocabulary):
    pieces, count = vocabulary.starting, 0
    while word:
        longest = max(
            (piece for piece in pieces if word.startswith(piece)), key=len, default=""
        )
        if not longest:
            return 0
        word, pieces, count = word[len(longest) :], vocabulary.continuing, count + 1
    return count


def build_word_piece_tokenizer(vocabulary):
    pieces = {
        "[UNK]",
        *vocabulary.starting,
        *(f"##{piece}" for piece in vocabulary.continuing),
    }
    token_ids = {piece: token_id for token_id, piece in enumerate(sorted(pieces))}
    tokenizer = Tokenizer(models.WordPiece(token_ids, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


@settings(max_examples=500, deadline=None, database=None)
@given(
    WORD_PIECE_SETS,
    WORD_PIECE_SETS,
    st.lists(st.text("abé", min_size=1, max_size=12), max_size=20),
)
def test_automaton_counts_equal_greedy_matching_counts(starting, continuing, words):
    vocabulary = Vocabulary(starting | {"a"}, continuing | {"a", "b"})
    counter = WordPieceCounter(vocabulary)
    assert [*map(counter.count, words)] == [
        count_tokens_greedily(word, vocabulary) for word in words
    ]


def test_sample_matches_word_piece_tokenizer(spark, sample_landing, sample_texts):
    path = queries.resolve_tokenizer_path(queries.WORD_PIECE_FILE)
    tokenizer = build_word_piece_tokenizer(Vocabulary.load(path))
    encodings = zip(
        sample_texts, tokenizer.encode_batch(list(sample_texts.values())), strict=True
    )
    result = queries.token_counts(spark, sample_landing)
    assert rows(result) == sorted(
        (
            doc_id,
            len(set(encoding.word_ids)),
            len(encoding),
            encoding.tokens.count("[UNK]"),
        )
        for doc_id, encoding in encodings
    )
    assert "Exchange" not in get_executed_plan(result)


def test_counts_every_row_without_truncating_long_words(spark):
    records = [
        (None, "abcdz,,un"),
        (1, None),
        (2, "  "),
        (3, "abcd 😀"),
        (3, "a" * 500_000),
    ]
    assert rows(count_tokens(make_documents_df(spark, records), SMALL_VOCABULARY)) == [
        (None, 4, 7, 0),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 1, 500_000, 0),
        (3, 2, 2, 2),
    ]
    assert rows(count_tokens(make_documents_df(spark, []), SMALL_VOCABULARY)) == []


def test_loads_and_validates_vocabulary_files(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n")
    build_word_piece_tokenizer(SMALL_VOCABULARY).save(str(tmp_path / "tokenizer.json"))
    assert Vocabulary.load(str(tmp_path / "vocab.txt")) == Vocabulary({"un"}, {"able"})
    assert (
        Vocabulary.load(str(tmp_path / "tokenizer.json")).continuing
        == SMALL_VOCABULARY.continuing
    )
    with pytest.raises(ValueError, match="does not mark"):
        Vocabulary.load(queries.resolve_tokenizer_path(queries.TRAINING_TOKENIZER_FILE))
