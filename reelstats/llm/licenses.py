"""Detect license notices anywhere in a text using MinHash over overlapping windows.

Shingles are word bigrams, ignoring case and punctuation. Templates are grouped by length. Each
group uses windows of `2 * reach` shingles with a stride of `reach`, so a passage slightly longer
than its template still fits entirely within one window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array

from reelstats.llm.arrays import (
    MultiSetBloomFilter,
    find_key_matches,
    mix64,
    generate_odd_multipliers,
    to_struct_list_array,
)
from reelstats.llm.corpus import sanitize_utf8
from reelstats.llm.license_templates import LicenseTemplate, build_default_templates
from reelstats.llm.tasks import make_text_udf
from reelstats.llm.words import (
    Words,
    get_original_spans,
    tokenize_casefolded,
    compute_ngram_hashes,
)

BAND_ROWS = 2
# The index is broadcast. It takes 16 bytes per shingle, plus about 6 kB of band keys per template.
MAX_TEMPLATES = 10_000
MAX_TEMPLATE_CHARACTERS = 20_000_000

_SHINGLE_WORDS = 2
_WINDOW_SLACK_FACTOR = 1.25


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    *,
    containment: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Scan each full text for `templates` (common licenses by default), without a shuffle.

    A window matches a template if it contains at least a `containment` fraction of the template's
    shingles. LSH banding misses such a window with probability below `miss_rate`. Among overlapping
    matches, the highest score (shingles found minus shingles missing) is kept, with ties going to
    the earlier template.

    Returns one row per input row, regardless of id: `doc_id`, the sorted distinct `licenses`, and
    the `matches` in text order, each with its containment and code point range. Both arrays are
    empty for null or empty text.
    """
    templates = build_default_templates() if templates is None else templates
    index = TemplateIndex(templates, containment, miss_rate)
    schema = "matches array<struct<license: string, containment: double, start: long, end: long>>"
    scan_udf = make_text_udf(docs.sparkSession, index.scan, schema)
    scanned = docs.select(
        col("doc_id").cast("long"),
        scan_udf(sanitize_utf8("text"))["matches"].alias("matches"),
    )
    licenses = sort_array(array_distinct("matches.license"))
    return scanned.select("doc_id", licenses.alias("licenses"), "matches")


def compute_band_count(similarity: float, miss_rate: float) -> int:
    """Return the number of LSH bands needed to stay within `miss_rate` at a Jaccard `similarity`."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**BAND_ROWS)))


@dataclass(frozen=True)
class _IndexedTemplate:
    number: int
    shingles: frozenset[int]
    required: frozenset[int]
    needed: int
    reach: int


class _BandIndex:
    """LSH band index for templates that share a window size."""

    def __init__(self, templates: Sequence[_IndexedTemplate], miss_rate: float) -> None:
        self.wordings = templates
        self.reach = templates[0].reach
        shingle_sets = [
            np.fromiter(template.shingles, np.uint64) for template in templates
        ]
        self.shingles = np.concatenate(shingle_sets)
        # Worst case: a full window with only the minimum number of matching shingles.
        min_similarity = min(
            template.needed
            / (2 * self.reach + len(template.shingles) - template.needed)
            for template in templates
        )
        num_bands = compute_band_count(min_similarity, miss_rate)
        self._multipliers = generate_odd_multipliers(
            num_bands * BAND_ROWS, seed=self.reach
        )
        keys = np.concatenate([self._band_keys(shingles) for shingles in shingle_sets])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = order // num_bands

    def windows(self, words: Words, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Group shingle `positions` by window and yield the windows with enough shingles to match.

        Omitting shingles that occur in no template can only increase a window's similarity to each
        template.
        """
        text_starts = words.bounds[words.text_of(positions)]
        last_window_starts = positions - (positions - text_starts) % self.reach
        in_two_windows = last_window_starts > text_starts
        starts = np.concatenate(
            [last_window_starts, last_window_starts[in_two_windows] - self.reach]
        )
        order = np.argsort(starts, kind="stable")
        window_positions = np.concatenate([positions, positions[in_two_windows]])[order]
        bounds = np.flatnonzero(np.diff(starts[order], prepend=-1, append=-1))
        min_shingles = min(template.needed for template in self.wordings)
        for window in np.flatnonzero(np.diff(bounds) >= min_shingles):
            yield window_positions[bounds[window] : bounds[window + 1]]

    def retrieve(self, shingles: np.ndarray) -> list[_IndexedTemplate]:
        """Return the candidate templates that share at least one band with a window."""
        _, key_indices = find_key_matches(self._keys, self._band_keys(shingles))
        return [
            self.wordings[index] for index in set(self._owners[key_indices].tolist())
        ]

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        signature = np.multiply.outer(
            shingles.astype(np.uint32), self._multipliers
        ).min(axis=0)
        keys = np.arange(len(signature) // BAND_ROWS, dtype=np.uint64) << 32
        for row in signature.reshape(BAND_ROWS, -1):
            keys = mix64(keys + row)
        return keys


class TemplateIndex:
    """MinHash LSH index of license templates."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], containment: float, miss_rate: float
    ) -> None:
        if not (0 < containment <= 1 and 0 < miss_rate < 1):
            raise ValueError("containment and miss_rate must lie between 0 and 1")
        total_chars = sum(len(template.text) for template in templates)
        if len(templates) > MAX_TEMPLATES or total_chars > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                "there are too many templates to broadcast; scan for them in parts"
            )
        self._licenses = pa.array(
            [template.license for template in templates], pa.string()
        )
        text_shingles = _build_shingle_lists([template.text for template in templates])
        required_shingles = _build_shingle_lists(
            [template.required for template in templates]
        )
        if not all(text_shingles):
            raise ValueError(f"a template needs at least {_SHINGLE_WORDS} words")
        indexed_templates = [
            _IndexedTemplate(
                template_id,
                frozenset(shingles),
                frozenset(required_shingles[template_id]),
                needed=math.ceil(containment * len(set(shingles)) - 1e-9),
                reach=2 ** math.ceil(math.log2(_WINDOW_SLACK_FACTOR * len(shingles))),
            )
            for template_id, shingles in enumerate(text_shingles)
        ]
        indexed_templates.sort(key=lambda template: template.reach)
        by_stride = groupby(indexed_templates, lambda template: template.reach)
        self._groups = [
            _BandIndex(list(members), miss_rate) for _, members in by_stride
        ]
        self._known = MultiSetBloomFilter([group.shingles for group in self._groups])

    def scan(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return a single column containing the license matches for each text."""
        words = tokenize_casefolded(texts)
        covered_positions: set[int] = set()
        matches = []
        for _, template_id, containment, positions in sorted(self._verified(words)):
            if 2 * len(covered_positions.intersection(positions)) < len(positions):
                covered_positions.update(positions)
                matches.append(
                    (
                        positions[0],
                        positions[-1] + _SHINGLE_WORDS - 1,
                        template_id,
                        containment,
                    )
                )
        columns = np.array(sorted(matches)).reshape(-1, 4).T
        first_words, last_words, template_ids = columns[:3].astype(np.int64)
        start, end = get_original_spans(texts, words, first_words, last_words)
        fields = {
            "license": self._licenses.take(template_ids),
            "containment": columns[3],
        }
        return [
            to_struct_list_array(
                words.text_of(first_words), len(texts), **fields, start=start, end=end
            )
        ]

    def _verified(self, words: Words) -> Iterator[tuple[int, int, float, list[int]]]:
        """Yield (rank, template id, containment, shingle positions) per match; lower rank is better."""
        shingles = compute_ngram_hashes(words.hashes(), _SHINGLE_WORDS)
        masks = self._known.masks(shingles)
        masks[words.bounds[words.bounds > 0] - 1] = 0
        bloom_hits = np.flatnonzero(masks)
        for bit, group in enumerate(self._groups):
            for positions in group.windows(
                words, bloom_hits[masks[bloom_hits] & (1 << bit) != 0]
            ):
                window = list(
                    zip(positions.tolist(), shingles[positions].tolist(), strict=True)
                )
                window_shingles = {shingle for _, shingle in window}
                for template in group.retrieve(shingles[positions]):
                    overlap, total = template.shingles & window_shingles, len(
                        template.shingles
                    )
                    if (
                        len(overlap) >= template.needed
                        and template.required <= window_shingles
                    ):
                        matched_positions = [
                            pos for pos, shingle in window if shingle in overlap
                        ]
                        yield total - 2 * len(overlap), template.number, len(
                            overlap
                        ) / total, matched_positions


def _build_shingle_lists(texts: list[str]) -> list[list[int]]:
    words = tokenize_casefolded(pa.array(texts, pa.string()))
    shingles = compute_ngram_hashes(words.hashes(), _SHINGLE_WORDS).tolist()
    return [
        shingles[start:end][: 1 - _SHINGLE_WORDS]
        for start, end in pairwise(words.bounds)
    ]
