"""Per-shard BM25 inverted index, queried with the shard's own documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from reelstats.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

BM25_K1 = 1.2
BM25_B = 0.75
MAX_QUERY_TERMS = 48

_LOW_32_BITS_MASK = 0xFFFFFFFF


class Bm25Index:
    """BM25-weighted posting lists for the 32-bit terms that occur in at least two documents."""

    def __init__(self, terms: np.ndarray, bounds: np.ndarray) -> None:
        doc_lengths = np.diff(bounds)
        self._count = len(doc_lengths)
        term_doc_keys = np.sort(
            terms.astype(np.int64) << 32 | offsets_to_row_indices(bounds)
        )
        run_offsets = _find_run_offsets(term_doc_keys)
        postings = term_doc_keys[run_offsets[:-1]]
        term_freqs = np.diff(run_offsets)
        doc_freqs = np.diff(_find_run_offsets(postings >> 32))
        is_shared = np.repeat(doc_freqs > 1, doc_freqs)
        self._docs = postings[is_shared] & _LOW_32_BITS_MASK
        term_freqs = term_freqs[is_shared]
        self._spread = doc_freqs[doc_freqs > 1]
        self._bounds = lengths_to_offsets(self._spread)

        idf = np.log1p((self._count - self._spread + 0.5) / (self._spread + 0.5))
        length_norm = BM25_K1 * (
            1 - BM25_B + BM25_B * doc_lengths / (doc_lengths.mean() or 1)
        )
        saturated_tf = (
            term_freqs * (BM25_K1 + 1) / (term_freqs + length_norm[self._docs])
        )
        self._weights = np.repeat(idf, self._spread) * saturated_tf

        self._rarest_first = np.argsort(self._spread, kind="stable")
        ranks = np.empty_like(self._rarest_first)
        ranks[self._rarest_first] = np.arange(len(ranks))
        self._doc_ranks = (
            np.sort(self._docs << 32 | np.repeat(ranks, self._spread))
            & _LOW_32_BITS_MASK
        )
        self._doc_bounds = lengths_to_offsets(
            np.bincount(self._docs, minlength=self._count)
        )

    def terms_of(self, doc_index: int) -> np.ndarray:
        """Return the IDs of the terms a document shares with other documents, rarest first."""
        ranks = self._doc_ranks[
            self._doc_bounds[doc_index] : self._doc_bounds[doc_index + 1]
        ]
        return self._rarest_first[ranks]

    def scores(self, term_ids: np.ndarray) -> np.ndarray:
        """Return each document's BM25 score for the given query term IDs."""
        postings = concat_ranges(self._bounds[term_ids], self._spread[term_ids])
        return np.bincount(self._docs[postings], self._weights[postings], self._count)

    def neighbours(self, query_doc: int, unused_mask: np.ndarray) -> Iterator[int]:
        """Yield unused documents that share a term with `query_doc`, highest score first.

        The query uses its `MAX_QUERY_TERMS` rarest terms, which have the shortest posting lists and
        highest IDF. If the caller exhausts those results, the next rarest terms are queried.
        """
        term_ids = self.terms_of(query_doc)
        for start in range(0, len(term_ids), MAX_QUERY_TERMS):
            scores = self.scores(term_ids[start : start + MAX_QUERY_TERMS])
            candidates = np.flatnonzero(unused_mask & (scores > 0))
            yield from candidates[
                np.argsort(-scores[candidates], kind="stable")
            ].tolist()


def _find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)
