"""Vectorised word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelstats.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    reduce_rows,
    from_binary_array,
)

# Character classes: a delimiter, part of a word, or a single-character word.
GAP, PART, ALONE = 0, 1, 2
CharacterRule = Callable[[str], int]

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def between_spaces(character: str) -> int:
    """Classify a character so that words are split on ASCII whitespace."""
    return GAP if character in " \t\n\v\f\r" else PART


def letters(character: str) -> int:
    """Classify a character so that words are runs of letters."""
    return PART if character.isalpha() else GAP


def letters_and_digits(character: str) -> int:
    """Treat runs of letters, marks and digits, and single wide East Asian characters, as words."""
    # A character unassigned in Python's Unicode tables (Cn) may lowercase to an assigned one.
    if not unicodedata.category(character).startswith(("L", "M", "N", "Cn")):
        return GAP
    return ALONE if unicodedata.east_asian_width(character) == "W" else PART


@dataclass(frozen=True)
class Words:
    """Tokenized texts stored as byte ranges. Text `i` has words `bounds[i]` to `bounds[i + 1]`."""

    content: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rule: CharacterRule) -> Words:
        """Tokenize non-null texts using the given character rule."""
        content, text_offsets = from_binary_array(texts, np.uint8)
        classes = _classify_bytes(content, rule)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[:-1] |= (classes == ALONE) & ~_is_continuation_byte(content)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_segments = np.flatnonzero(classes[boundaries[:-1]] != GAP)
        starts = boundaries[word_segments]
        padded = np.concatenate([content, np.zeros(8, np.uint8)])
        bounds = np.searchsorted(starts, text_offsets)
        return cls(
            padded, text_offsets[:-1], starts, boundaries[word_segments + 1], bounds
        )

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each byte range as a little-endian uint64."""
        uint64_view = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        return uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.read(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, chunk_counts)
        offsets = concat_ranges(1, chunk_counts) * 8
        chunks = self.read(self.starts[indices] + offsets, lengths[indices] - offsets)
        chunk_hashes = mix64(mix64(chunks) + offsets.view(np.uint64))
        hashes[long_words] += reduce_rows(
            np.add, chunk_hashes, lengths_to_offsets(chunk_counts)
        )
        return hashes

    def strings(self, word_indices: np.ndarray | None = None) -> pa.LargeStringArray:
        """Return the words as strings, optionally only those at `word_indices`."""
        offsets = np.zeros(2 * len(self.starts) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.content)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        word_indices = (
            np.arange(len(self.starts)) if word_indices is None else word_indices
        )
        return gaps_and_words.take(2 * word_indices + 1)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to zero-based, end-exclusive code point spans in their texts."""
        byte_offsets = np.stack(
            [self.text_starts[self.text_of(first)], self.starts[first], self.ends[last]]
        )
        text_start, start, end = byte_offsets - np.flatnonzero(
            _is_continuation_byte(self.content)
        ).searchsorted(byte_offsets)
        return start - text_start, end - text_start


def tokenize_casefolded(texts: pa.Array) -> Words:
    """Case-fold texts and tokenize them with the `letters_and_digits` rule."""
    lower = pc.utf8_lower(texts)
    casefolded = pc.replace_substring(pc.replace_substring(lower, "ß", "ss"), "ς", "σ")
    return Words.of(casefolded, letters_and_digits)


def get_original_spans(
    texts: pa.Array, casefolded: Words, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map `tokenize_casefolded` words to spans in the original texts, where they may be shorter."""
    rows = casefolded.text_of(first)
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    original = Words.of(texts.take(unique_rows), letters_and_digits)
    shift = original.bounds[inverse] - casefolded.bounds[rows]
    return original.spans(first + shift, last + shift)


def compute_ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word, ignoring text boundaries."""
    ngram_hashes = hashes.copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes[:-offset] += hashes[offset:]
    return mix64(ngram_hashes)


def _is_continuation_byte(content: np.ndarray) -> np.ndarray:
    return content & 0xC0 == 0x80


def _classify_bytes(content: np.ndarray, rule: CharacterRule) -> np.ndarray:
    ascii_classes = bytes(rule(chr(code)) for code in range(128)) + bytes(128)
    classes = np.frombuffer(bytearray(content).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(content >= 0x80)
    codes = np.frombuffer(
        content[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    code_classes = np.array(
        [rule(chr(code)) for code in unique_codes.tolist()], np.uint8
    )
    classes[non_ascii] = np.repeat(
        code_classes[inverse], 2 + (codes > 0x7FF) + (codes > 0xFFFF)
    )
    return classes
