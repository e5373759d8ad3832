"""Word shingling, min-max hash signatures and exact Jaccard matching within a bounded block."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelstats.llm.arrays import (
    lengths_to_offsets,
    factorize,
    mix64,
    generate_odd_multipliers,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
)
from reelstats.llm.words import Words, between_spaces, compute_ngram_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Each text is represented by its set of `shingle_words`-word shingles, after ASCII lowercasing.
    A shorter text has one shingle, and a text with no words has none. Two texts match if their
    Jaccard similarity is at least `threshold`. The probability that a matching pair shares no LSH
    band is below `miss_rate`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 8
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be positive")

    @property
    def fraction(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so rounding errors cannot affect a match."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    @property
    def bands(self) -> int:
        """The smallest even number of LSH bands that satisfies `miss_rate`."""
        band_miss_rate = max(1 - self.threshold**self.band_rows, self.miss_rate)
        return 2 * math.ceil(math.log(self.miss_rate, band_miss_rate) / 2)

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes, along with the set offsets."""
        words = Words.of(pc.ascii_lower(texts), between_spaces)
        padded, starts, counts = self._spaced(words.hashes(), words.bounds)
        return _deduplicate_within_rows(
            compute_ngram_hashes(padded, self.shingle_words)[starts],
            lengths_to_offsets(counts),
        )

    def exact_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `hashed_sets`, but return collision-free shingle ids instead of hashes."""
        words = Words.of(pc.ascii_lower(texts), between_spaces)
        word_ids = (
            words.strings().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        )
        padded, starts, counts = self._spaced(word_ids, words.bounds)
        shingles = padded[starts]
        for shift in range(1, self.shingle_words):
            shingles, _ = factorize(shingles << 32 | padded[starts + shift])
        return _deduplicate_within_rows(shingles, lengths_to_offsets(counts))

    def band_keys(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per set and band.

        Each group of permutations yields one band of minima and one of maxima. Keeping them in
        separate bands ensures that the rows within a band are independent.
        """
        signatures = compute_min_max_signatures(
            hashes, offsets, self.bands * self.band_rows // 2
        )
        keys = np.arange(self.bands, dtype=np.uint64)[:, None] << 32
        for row in signatures.reshape(self.bands, self.band_rows, -1).swapaxes(0, 1):
            keys = mix64(keys + row)
        return np.ascontiguousarray(keys.T)

    def merge_labels(
        self, texts: pa.Array, labels: np.ndarray, split: int = 0
    ) -> np.ndarray:
        """Assign each connected component of matching texts its minimum label.

        Skips pairs that already share a label, or that have too few shingles in common with other
        labels to reach the threshold. If `split` is set, only compares `texts[:split]` against
        `texts[split:]`.
        """
        shingles, offsets = self.exact_sets(texts)
        sizes, labels = np.diff(offsets), labels.copy()
        shingle_labels = labels[offsets_to_row_indices(offsets)]
        label_by_shingle = np.zeros(shingles.max(initial=0) + 1, np.int64)
        label_by_shingle[shingles] = shingle_labels
        mask = np.zeros(len(label_by_shingle), np.int32)
        mask[shingles[label_by_shingle[shingles] != shingle_labels]] = 1
        shared_counts = reduce_rows(np.add, mask[shingles], offsets).astype(np.int64)
        shingles = shingles[mask[shingles] > 0]
        offsets = lengths_to_offsets(shared_counts)
        mask[:] = 0
        numerator, denominator = self.fraction

        def meets_threshold(
            overlap: np.ndarray, i: int, candidates: np.ndarray
        ) -> np.ndarray:
            return denominator * overlap >= numerator * (
                sizes[i] + sizes[candidates] - overlap
            )

        for i in range(split or len(labels)):
            start = max(i + 1, split)
            candidates = np.flatnonzero(labels[start:] != labels[i]) + start
            candidates = candidates[
                meets_threshold(
                    np.minimum(shared_counts[i], shared_counts[candidates]),
                    i,
                    candidates,
                )
            ]
            if not len(candidates):
                continue
            query_shingles = shingles[offsets[i] : offsets[i + 1]]
            mask[query_shingles] = 1
            hits = mask[
                shingles[concat_ranges(offsets[candidates], shared_counts[candidates])]
            ]
            mask[query_shingles] = 0
            overlap = reduce_rows(
                np.add, hits, lengths_to_offsets(shared_counts[candidates])
            ).astype(np.int64)
            matched_labels = np.append(
                labels[candidates[meets_threshold(overlap, i, candidates)]], labels[i]
            )
            if len(matched_labels) > 1:
                labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels

    def _spaced(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Zero-pad each text and return the padded values, shingle starts and shingle counts."""
        lengths = np.diff(offsets)
        pad_width = self.shingle_words - 1
        starts = offsets[:-1] + pad_width * np.arange(len(lengths))
        padded = np.insert(values, np.repeat(offsets[1:], pad_width), 0)
        counts = np.maximum(lengths - pad_width, lengths > 0)
        return padded, concat_ranges(starts, counts), counts


def compute_min_max_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return each set's min and max hash per permutation, with shape (2, permutations, sets).

    Two sets have the same minimum (or maximum) with probability equal to their Jaccard similarity,
    so each permutation yields two samples (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).
    """
    values = hashes.astype(np.uint32)
    permuted = np.empty_like(values)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    signatures = np.zeros((2, num_permutations, len(offsets) - 1), np.uint32)
    for i, multiplier in enumerate(generate_odd_multipliers(num_permutations, seed=1)):
        np.multiply(values, multiplier, out=permuted)
        signatures[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
        signatures[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
    return signatures


def _deduplicate_within_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first)
    return values[unique_indices[:-1]], np.searchsorted(unique_indices, offsets)
