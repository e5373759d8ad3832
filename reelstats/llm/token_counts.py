"""Count greedy WordPiece tokens in one pass per word (Song et al., "Fast WordPiece", 2021)."""

from __future__ import annotations

import json
import string
import unicodedata
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstats.llm.arrays import reduce_rows
from reelstats.llm.corpus import select_doc_texts
from reelstats.llm.tasks import map_texts
from reelstats.llm.words import ALONE, GAP, PART, Words

# Limits the size of the broadcast automaton, which has at most one state per vocabulary character.
MAX_VOCABULARY_CHARACTERS = 4_000_000
WORD_CACHE_SIZE = 250_000

_WORD_START, _INSIDE_WORD, _NO_STATE = 0, 1, -1
_STATE_BITS = 23


@dataclass(frozen=True)
class Vocabulary:
    """Word-initial and continuation subword tokens, with their prefix markers stripped."""

    starting: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def of_word_pieces(cls, tokens: Iterable[str], prefix: str = "##") -> Vocabulary:
        """Build a vocabulary from WordPiece tokens, where `prefix` marks continuation tokens."""
        prefixed, unprefixed = _split_by_prefix(tokens, prefix)
        return cls(starting=unprefixed, continuing=prefixed)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a SentencePiece `.model`, a WordPiece `.json` or a file with one token per line."""
        if path.endswith(".model"):
            prefixed, unprefixed = _split_by_prefix(
                _load_sentencepiece_vocab(path), "\N{LOWER ONE EIGHTH BLOCK}"
            )
            # The SentencePiece prefix is also a token, so any one-character token can start a word.
            return cls(
                prefixed | {token for token in unprefixed if len(token) == 1},
                unprefixed,
            )
        content = Path(path).read_text(encoding="utf-8")
        if not path.endswith(".json"):
            return cls.of_word_pieces(content.split("\n"))
        model = json.loads(content)["model"]
        if not model.get("continuing_subword_prefix"):
            raise ValueError(f"{path} does not mark the pieces that continue a word")
        return cls.of_word_pieces(model["vocab"], model["continuing_subword_prefix"])


class WordPieceCounter:
    """Count WordPiece tokens using a vocabulary trie with failure links and failure pops.

    When a state has no matching transition, the longest matching tokens are popped and a failure
    link leads to the state for the remaining suffix, so no character is read twice. Only the number
    of popped tokens is stored.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        children: list[dict[str, int]] = [{}, {}]
        terminal_states = set()
        roots = {_WORD_START: vocabulary.starting, _INSIDE_WORD: vocabulary.continuing}
        for root, tokens in roots.items():
            for token in tokens:
                state = root
                for character in token:
                    state = children[state].setdefault(character, len(children))
                    if state == len(children):
                        children.append({})
                terminal_states.add(state)

        self._failure = [_NO_STATE] * len(children)
        self._pops = [0] * len(children)
        self._edges: dict[int, int] = {}
        queue = deque(roots)
        while queue:
            parent = queue.popleft()
            for character, state in children[parent].items():
                queue.append(state)
                self._edges[ord(character) << _STATE_BITS | parent] = state
                if state in terminal_states:
                    self._failure[state], self._pops[state] = _INSIDE_WORD, 1
                    continue
                fallback = self._failure[parent]
                pops = self._pops[parent]
                while fallback != _NO_STATE and character not in children[fallback]:
                    fallback, pops = (
                        self._failure[fallback],
                        pops + self._pops[fallback],
                    )
                if fallback != _NO_STATE:
                    self._failure[state], self._pops[state] = (
                        children[fallback][character],
                        pops,
                    )

    def count(self, word: str) -> int:
        """Return a word's greedy longest-match token count, or 0 if it cannot be tokenized."""
        edges = self._edges
        failure = self._failure
        pops = self._pops
        state, num_tokens = _WORD_START, 0
        for character in word:
            label = ord(character) << _STATE_BITS
            while (next_state := edges.get(label | state)) is None:
                state, num_tokens = failure[state], num_tokens + pops[state]
                if state == _NO_STATE:
                    return 0
            state = next_state
        while state > _INSIDE_WORD:
            state, num_tokens = failure[state], num_tokens + pops[state]
        return num_tokens if state == _INSIDE_WORD else 0

    @cached_property
    def remembered_count(self):
        """`count` wrapped in an LRU cache that persists for the lifetime of the worker."""
        return lru_cache(WORD_CACHE_SIZE)(self.count)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the greedy longest-match WordPiece tokens in each document, without a shuffle.

    Text is split on whitespace, each punctuation mark counts as a word, and case is preserved.
    There is no word length limit. A word that cannot be tokenized counts as one unknown token.

    Returns one row per input row, regardless of its id: `doc_id`, `n_words`, `n_tokens` and
    `n_unknown`. All counts are zero for null or empty text.
    """
    if (
        sum(map(len, [*vocabulary.starting, *vocabulary.continuing]))
        > MAX_VOCABULARY_CHARACTERS
    ):
        raise ValueError(
            f"the vocabulary has over {MAX_VOCABULARY_CHARACTERS} characters"
        )
    counter = docs.sparkSession.sparkContext.broadcast(WordPieceCounter(vocabulary))

    def count_batch(batch: pa.RecordBatch) -> list:
        words = Words.of(batch["text"], _classify_character)
        encoded = words.strings().dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(counter.value.remembered_count, unique_words),
            np.int64,
            len(unique_words),
        )
        tokens_per_word = counts[encoded.indices.to_numpy()]
        num_unknown = reduce_rows(
            np.add, (tokens_per_word == 0).astype(np.int64), words.bounds
        )
        num_known = reduce_rows(np.add, tokens_per_word, words.bounds)
        return [
            batch["doc_id"],
            np.diff(words.bounds),
            num_known + num_unknown,
            num_unknown,
        ]

    return map_texts(
        select_doc_texts(docs),
        count_batch,
        "doc_id long, n_words long, n_tokens long, n_unknown long",
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category == "Z" or character in "\t\n\v\f\r\x85":
        return GAP
    return ALONE if category == "P" or character in string.punctuation else PART


def _split_by_prefix(
    tokens: Iterable[str], prefix: str
) -> tuple[frozenset[str], frozenset[str]]:
    tokens = set(tokens) - {"", prefix}
    prefixed = {token for token in tokens if token.startswith(prefix)}
    return frozenset(token.removeprefix(prefix) for token in prefixed), frozenset(
        tokens - prefixed
    )


def _load_sentencepiece_vocab(path: str) -> list[str]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [
        model.id_to_piece(token_id)
        for token_id in range(model.vocab_size())
        if not (
            model.is_control(token_id)
            or model.is_unknown(token_id)
            or model.is_byte(token_id)
        )
    ]
