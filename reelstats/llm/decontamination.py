"""Detect benchmark contamination in documents by fuzzy matching on word-level edit distance."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode_outer,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from reelstats.llm.arrays import (
    MultiSetBloomFilter,
    find_key_matches,
    concat_ranges,
    to_struct_list_array,
)
from reelstats.llm.corpus import sanitize_utf8
from reelstats.llm.edit_distance import (
    WindowHasher,
    find_closest_match,
    hasher_for_recall,
    to_symbols,
)
from reelstats.llm.tasks import make_text_udf
from reelstats.llm.words import (
    Words,
    get_original_spans,
    tokenize_casefolded,
    compute_ngram_hashes,
)
from reelstats.operators.joins import lookup_join, stage_lookup
from reelstats.storage.scratch import stage, stage_with_metrics

# Each item is hashed with the largest window size that does not exceed its word count.
WINDOW_WORDS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48)

_MATCHES_SCHEMA = "array<struct<edits: long, item_id: long, start: long, end: long>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Match threshold and search settings for contamination detection.

    A passage matches an item if their word-level edit distance is at most `edit_share` of the
    item's word count, ignoring case, whitespace and punctuation. Exact matches are always found;
    matches at the threshold are found with a probability of about `recall`. A benchmark with more
    than `block_bytes` of text is split into blocks and searched in multiple passes. This bounds
    the broadcast index, which is 10 to 40 times the size of its block's text.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    block_bytes: int = 4_000_000

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share < 1 and 0 < self.recall < 1):
            raise ValueError("edit_share and recall must lie between 0 and 1")

    def edits_allowed(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for items with the given word counts."""
        return np.floor(lengths * self.edit_share + 1e-9).astype(np.int64)

    def hasher(self, window_size: int, lengths: np.ndarray) -> WindowHasher:
        """Build a hasher calibrated for the worst case: items with the fewest windows per edit."""
        capped_lengths = np.unique(np.minimum(lengths, 2 * window_size))
        edits, shortest_indices = np.unique(
            self.edits_allowed(capped_lengths), return_index=True
        )
        cases = zip(
            capped_lengths[shortest_indices].tolist(), edits.tolist(), strict=True
        )
        return hasher_for_recall(window_size, tuple(cases)[:2], self.recall)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Search the full text of each document for benchmark items (`item_id`, `text`).

    Returns one row per input row, regardless of its id: `doc_id`, `contaminated`, `n_items` and
    `matches`. `matches` holds the closest match for each item (the earliest on a tie) with its
    `edits` and code point range, sorted by edit distance. Texts and items that are null or have no
    words never match, and duplicate items count once.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    matches_df = _with_matches(texts, "matches", benchmark, rule)
    return matches_df.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        sort_array("matches").alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all input columns."""
    matches_col = f"matches_{uuid.uuid4().hex}"
    return (
        _with_matches(docs, matches_col, benchmark, rule)
        .filter(size(matches_col) == 0)
        .drop(matches_col)
    )


@dataclass(frozen=True)
class _WindowIndex:
    """Sorted LSH keys and their window start offsets, for item windows of one size."""

    hasher: WindowHasher
    most_edits: int
    keys: np.ndarray
    starts: np.ndarray


class ItemIndex:
    """Locality-sensitive hashing (LSH) index over one block of benchmark items."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, rule: ContaminationRule
    ) -> None:
        words = tokenize_casefolded(texts)
        self._item_ids = item_ids
        self._hashes = words.hashes()
        self._bounds = words.bounds
        lengths = np.diff(words.bounds)
        self._edits = rule.edits_allowed(lengths)
        window_sizes = np.array([0, *WINDOW_WORDS])[
            np.searchsorted(WINDOW_WORDS, lengths, "right")
        ]
        symbols = to_symbols(self._hashes)
        bigrams = compute_ngram_hashes(self._hashes, 2)

        self._classes, bigram_sets = [], []
        for window_size in np.unique(window_sizes[window_sizes > 0]).tolist():
            items = np.flatnonzero(window_sizes == window_size)
            hasher = rule.hasher(window_size, lengths[items])
            window_counts = (lengths[items] - window_size) // hasher.item_stride + 1
            offsets = concat_ranges(0, window_counts) * hasher.item_stride
            window_starts = np.repeat(words.bounds[items], window_counts) + offsets
            keys, starts = map(
                np.concatenate, zip(*hasher.keys(symbols, window_starts), strict=True)
            )
            order = np.argsort(keys)
            # Cap the length: a much longer item's edits cannot cluster in every window at once.
            max_edits = int(
                rule.edits_allowed(np.minimum(lengths[items], 1.5 * window_size)).max()
            )
            self._classes.append(
                _WindowIndex(
                    hasher, max_edits, keys[order], starts[order].astype(np.int32)
                )
            )
            bigram_sets.append(
                bigrams[concat_ranges(words.bounds[items], lengths[items] - 1)]
            )
        self._pairs = MultiSetBloomFilter(bigram_sets)

    def search(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return a single column containing the matches for each text."""
        words = tokenize_casefolded(texts)
        hashes = words.hashes()
        best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item, first, end in self._regions(words, hashes):
            pattern = self._hashes[self._bounds[item] : self._bounds[item + 1]]
            edits, start, stop = find_closest_match(
                pattern.tolist(), hashes[first:end].tolist()
            )
            if edits <= self._edits[item]:
                match = (edits, first + start, first + stop - 1)
                best_matches[row, item] = min(
                    match, best_matches.get((row, item), match)
                )

        matches = np.array(
            [key + match for key, match in sorted(best_matches.items())], np.int64
        )
        rows, items, edits, first, last = matches.reshape(-1, 5).T
        start, end = get_original_spans(texts, words, first, last)
        item_ids = self._item_ids.take(items)
        return [
            to_struct_list_array(
                rows, len(texts), edits=edits, item_id=item_ids, start=start, end=end
            )
        ]

    def _regions(self, words: Words, hashes: np.ndarray) -> list[list[int]]:
        """Merge LSH collisions into candidate word ranges, each as `[row, item, start, end]`."""
        regions: list[list[int]] = []
        for row, item, aligned_start in sorted(set(self._collisions(words, hashes))):
            length = self._bounds[item + 1] - self._bounds[item]
            margin = 2 * self._edits[item]
            start = max(aligned_start - margin, words.bounds[row])
            end = min(aligned_start + length + margin, words.bounds[row + 1])
            if regions and regions[-1][:2] == [row, item] and start < regions[-1][3]:
                regions[-1][3] = end
            else:
                regions.append([row, item, start, end])
        return regions

    def _collisions(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        # A match with deletions may be shorter than a window, so windows may run past their text.
        symbols = to_symbols(np.pad(hashes, (0, WINDOW_WORDS[-1])))
        masks = self._pairs.masks(compute_ngram_hashes(hashes, 2))
        for bit, index in enumerate(self._classes):
            bigram_hits = np.flatnonzero(masks & (1 << bit) != 0)
            starts = _find_candidate_starts(
                len(hashes), bigram_hits, index.hasher.size, index.most_edits
            )
            for keys, window_starts in index.hasher.keys(symbols, starts):
                probes, entries = find_key_matches(index.keys, keys)
                collisions = np.unique(
                    window_starts[probes] << 32 | index.starts[entries]
                )
                text_offsets = collisions >> 32
                item_offsets = collisions & 0xFFFFFFFF
                items = np.searchsorted(self._bounds, item_offsets, "right") - 1
                aligned_starts = text_offsets - (item_offsets - self._bounds[items])
                yield from zip(
                    words.text_of(text_offsets).tolist(),
                    items.tolist(),
                    aligned_starts.tolist(),
                )


def _find_candidate_starts(
    word_count: int, bigram_hits: np.ndarray, window_size: int, max_edits: int
) -> np.ndarray:
    """Return the starts of windows that could match, given the positions of benchmark bigrams.

    Each edit breaks at most two bigrams, so windows with too few hits need not be embedded.
    """
    min_hits = window_size - 1 - 2 * max_edits
    if min_hits <= 0:
        return np.arange(word_count)
    earliest = np.maximum(bigram_hits[min_hits - 1 :] - (window_size - 2), 0)
    latest = bigram_hits[: len(earliest)]
    valid = np.flatnonzero(earliest <= latest)
    return np.unique(
        concat_ranges(earliest[valid], latest[valid] - earliest[valid] + 1)
    )


def _with_matches(
    docs: DataFrame, output_col: str, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Add the matches in `text` as `output_col`. A multi-pass search materializes only the hits."""
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    items, (total_bytes,) = stage_with_metrics(
        items.distinct(), "items", F.sum(octet_length("text") + 8)
    )
    num_blocks = math.ceil((total_bytes or 1) / rule.block_bytes)
    if num_blocks == 1:
        return docs.withColumn(output_col, _build_match_column(items, rule))

    join_key = f"{output_col}_key"
    digest = sha2(sanitize_utf8("text"), 256)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    block_hits = []
    for i in range(num_blocks):
        match = explode_outer(_build_match_column(items.filter(block_id == i), rule))
        block_hits.append(
            stage(
                docs.select(digest.alias(join_key), match.alias(output_col)).dropna(),
                "hits",
            )
        )
    hits = (
        reduce(DataFrame.union, block_hits)
        .groupBy(join_key)
        .agg(collect_set(output_col).alias(output_col))
    )
    hits_lookup = stage_lookup(hits, "leaks").join_side
    joined = lookup_join(
        docs.withColumn(join_key, digest), hits_lookup, [join_key], "left"
    ).drop(join_key)
    return joined.withColumn(output_col, coalesce(output_col, array()))


def _build_match_column(items: DataFrame, rule: ContaminationRule) -> Column:
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    index = ItemIndex(item_ids, texts, rule)
    search_udf = make_text_udf(
        items.sparkSession, index.search, f"matches {_MATCHES_SCHEMA}"
    )
    return search_udf(sanitize_utf8("text"))["matches"]
