"""Encode text with a `tokenizers` file, caching token ids per word when the tokenizer allows it."""

from __future__ import annotations

import json
import os
from dataclasses import replace
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelstats.llm.arrays import (
    lengths_to_offsets,
    factorize,
    generate_odd_multipliers,
    concat_ranges,
    reduce_rows,
)
from reelstats.llm.words import Words, between_spaces

MAX_TOKENIZER_BYTES = 64 * 1024 * 1024
# Each worker caches up to 2^21 words and 2^23 token ids, using about 50 MB.
_SLOT_BITS = 21
_POOL_IDS = 1 << 23
_WORDS_PER_TEXT = 128
_PROBE_TEXT = " It's 12  o'clock,\tÉMILE! End.\n\n(naïve) 世界 x\v-\f\r\n"


class TokenEncoder:
    """Encode texts without special tokens, appending `end_id` to each."""

    def __init__(self, path: str, end_id: int) -> None:
        if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large to broadcast")
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        tokenizer = _load_tokenizer(self._definition)
        vocabulary = tokenizer.get_vocab()
        id_count = max(end_id, *vocabulary.values()) + 1
        self.dtype = np.dtype("<u2" if id_count <= 1 << 16 else "<u4")

        # Words encode independently of context if the tokenizer marks word ends and drops whitespace.
        word_suffix = (
            json.loads(self._definition)["model"].get("end_of_word_suffix") or ""
        )
        probe_words = _pre_tokenize(pa.array([_PROBE_TEXT])).strings().to_pylist()
        (full_text_ids, _), (per_word_ids, _) = _encode_batch(
            tokenizer, [_PROBE_TEXT]
        ), _encode_batch(tokenizer, probe_words)
        self._by_word = bool(word_suffix) and np.array_equal(
            full_text_ids, per_word_ids
        )
        self._ends_term = np.zeros(id_count, bool)
        self._ends_term[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(word_suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self._by_word:
            words = _pre_tokenize(texts)
            ids, tokens_per_word = self._memory.ids_of(words)
            lengths = reduce_rows(np.add, tokens_per_word, words.bounds)
        else:
            ids, lengths = _encode_batch(self._tokenizer, texts.to_pylist())
        ids_with_eos = np.insert(
            ids.astype(self.dtype, copy=False), np.cumsum(lengths), self._end_id
        )
        return ids_with_eos, lengths_to_offsets(lengths + 1)

    def terms(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 32-bit hash of each word in the encoded texts, and the per-text offsets.

        Hashes individual tokens instead if the tokenizer has no end-of-word suffix.
        """
        eos_indices = bounds[1:] - 1
        token_hashes = generate_odd_multipliers(len(self._ends_term), seed=2)[ids]
        is_term_end = self._ends_term[ids]
        token_hashes[eos_indices], is_term_end[eos_indices] = 0, False
        term_ends = np.flatnonzero(is_term_end)
        prefix_sums = np.cumsum(token_hashes, dtype=np.uint32)[term_ends]
        return np.diff(prefix_sums, prepend=np.uint32(0)), np.searchsorted(
            term_ends, bounds
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _load_tokenizer(self._definition)

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache(self._tokenizer, self._ends_term, self.dtype)


class _WordCache:
    """Direct-mapped cache of token ids by 64-bit word hash. Slot collisions evict the old entry."""

    def __init__(
        self, tokenizer: Tokenizer, is_word_end: np.ndarray, dtype: np.dtype
    ) -> None:
        self._tokenizer = tokenizer
        self._ends_word = is_word_end
        self._slots = np.zeros(
            1 << _SLOT_BITS, [("hash", "u8"), ("start", "i4"), ("length", "i4")]
        )
        self._pool = np.empty(_POOL_IDS, dtype)
        self._used = 0

    def ids_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        if self._used >= _POOL_IDS:
            self._slots["hash"], self._used = 0, 0
        hashes = words.hashes()
        slots = (hashes >> 64 - _SLOT_BITS).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        codes, unique_indices = factorize(hashes[misses])
        unique_misses = misses[unique_indices]
        new_entries = self._learn(words.strings(unique_misses), hashes[unique_misses])
        self._slots[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[codes],
        )
        lengths = entries["length"].astype(np.int64)
        return self._pool.take(concat_ranges(entries["start"], lengths)), lengths

    def _learn(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        entries = np.empty(len(words), self._slots.dtype)
        entries["hash"] = hashes
        strings = words.to_numpy(zero_copy_only=False)
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        for mask, (ids, lengths) in (
            (is_alpha, self._encode_letters(strings[is_alpha].tolist())),
            (~is_alpha, _encode_batch(self._tokenizer, strings[~is_alpha].tolist())),
        ):
            start, self._used = self._used, self._used + len(ids)
            entries["start"][mask] = start + lengths_to_offsets(lengths)[:-1]
            entries["length"][mask] = lengths
            if self._used > len(self._pool):
                self._pool = np.resize(self._pool, self._used)
            self._pool[start : self._used] = ids
        return entries

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in joined batches to reduce per-text overhead, then split at word ends."""
        ids, _ = _encode_batch(
            self._tokenizer, [*map(" ".join, batched(words, _WORDS_PER_TEXT))]
        )
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(words):
            return _encode_batch(self._tokenizer, words)
        return ids, np.diff(word_ends, prepend=-1)


def _pre_tokenize(texts: pa.Array) -> Words:
    """Split on whitespace, then split off a word's trailing period or comma if it follows a-z."""
    words = Words.of(texts, between_spaces)
    last_byte = words.content[words.ends - 1]
    prev_byte = words.content[words.ends - 2]
    ends_in_punct = (
        np.isin(last_byte, list(b".,"))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    to_split = np.flatnonzero(ends_in_punct & (words.ends - words.starts > 1))
    split_offsets = words.ends[to_split] - 1
    starts = np.insert(words.starts, to_split + 1, split_offsets)
    ends = np.insert(words.ends, to_split, split_offsets)
    return replace(
        words,
        starts=starts,
        ends=ends,
        bounds=words.bounds + to_split.searchsorted(words.bounds),
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_batch(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of `texts` and the token count of each text."""
    id_lists = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(id_lists), np.int64), np.fromiter(
        map(len, id_lists), np.int64
    )
