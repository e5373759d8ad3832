"""Test that vectorized tokenization and hashing match word-by-word processing."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.llm.words import (
    Words,
    between_spaces,
    get_original_spans,
    tokenize_casefolded,
    letters_and_digits,
)

TEXTS = st.lists(st.text("ab \t\n\0é世😀\xa0.", max_size=40), max_size=6)
property_settings = settings(deadline=None, database=None)


@property_settings
@given(TEXTS)
def test_words_and_spans_match_regex(texts):
    words = Words.of(pa.array(["sliced away", *texts])[1:], between_spaces)
    expected = [list(re.finditer(r"[^ \t-\r]+", text)) for text in texts]
    all_matches = [match for matches in expected for match in matches]
    indices = np.arange(len(all_matches))
    assert np.diff(words.bounds).tolist() == [len(matches) for matches in expected]
    assert words.strings().to_pylist() == [match[0] for match in all_matches]
    assert list(zip(*words.spans(indices, indices), strict=True)) == [
        match.span() for match in all_matches
    ]


@property_settings
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    long_words = " ".join("x" * 30 + infix + "y" * 30 for infix in ("a", "b", "a", ""))
    words = Words.of(pa.array([*texts, long_words]), between_spaces)
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert (
        len(set(strings))
        == len(set(hashes))
        == len(set(zip(strings, hashes, strict=True)))
    )


def test_casefolding_preserves_word_counts():
    texts = pa.array(
        [f"a {chr(code_point)}b {chr(code_point)}" for code_point in range(0xD800)]
    )
    assert np.array_equal(
        tokenize_casefolded(texts).bounds, Words.of(texts, letters_and_digits).bounds
    )


def test_tokens_ignore_case_and_punctuation_and_map_to_original_spans():
    texts = pa.array(["«Straße» — ΟΔΌΣ, 世界!", "STRASSE οδός 世 界"])
    words = tokenize_casefolded(texts)
    assert words.strings().to_pylist() == ["strasse", "οδόσ", "世", "界"] * 2
    start, end = get_original_spans(texts, words, np.array([1]), np.array([2]))
    assert texts[0].as_py()[start[0] : end[0]] == "ΟΔΌΣ, 世"
