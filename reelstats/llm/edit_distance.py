"""Word-level edit distance: locality-sensitive hashing (LSH) for candidates, and an exact search.

Uses the random-walk embedding of Chakraborty, Goldenberg and Koucký (CGK, STOC 2016). LSH keys
are sampled from its coordinates, following Zhang and Zhang (KDD 2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelstats.llm.arrays import (
    GOLDEN_RATIO_64,
    find_key_matches,
    mix64,
    generate_odd_multipliers,
)

SAMPLED_COORDINATES = 4
KEYS_PER_WALK = 8
# A walk averages two steps per word, so samples can repeat. Keys covering fewer words are dropped.
MIN_WORDS_IN_KEY = 3
MAX_WALKS = 1024

_TRIALS = 1_000
_WALKS_PER_TRIAL_BATCH = 4
_CELLS_PER_BATCH = 2_000_000


def embed(windows: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the CGK embedding of rows of non-zero 32-bit symbols, shaped (steps, walks, rows).

    Each step emits the symbol at the pointer, and a hash of the step and symbol decides whether
    the pointer advances. After an edit, two walks drift randomly until they realign on the same
    symbol and agree from then on, so a small edit distance gives a small Hamming distance. A walk
    emits zeros past the end of its row.
    """
    num_windows, window_size = windows.shape
    symbols = np.pad(windows, ((0, 0), (0, 1))).ravel()
    pointers = np.tile(
        np.arange(num_windows) * (window_size + 1), (multipliers.shape[1], 1)
    )
    embedded = np.empty((*multipliers.shape, num_windows), np.uint32)
    for step_output, step_multipliers in zip(
        embedded, multipliers[:, :, None], strict=True
    ):
        symbols.take(pointers, out=step_output, mode="clip")
        pointers += step_output * step_multipliers >> 31
    return embedded


@dataclass(frozen=True)
class WindowHasher:
    """LSH for windows of `size` words: a set of random walks and the coordinates each key samples."""

    size: int
    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, size: int, walk_ids: range) -> WindowHasher:
        """Build a hasher for `walk_ids`. Each walk is seeded independently of the others."""
        num_steps = 2 * size
        shape = (KEYS_PER_WALK, SAMPLED_COORDINATES)
        multipliers = np.stack(
            [generate_odd_multipliers(num_steps, seed=walk_id) for walk_id in walk_ids],
            axis=1,
        )
        rngs = [np.random.default_rng([size, walk_id]) for walk_id in walk_ids]
        samples = [rng.integers(num_steps, size=shape) for rng in rngs]
        return cls(size, multipliers, np.sort(samples))

    @property
    def item_stride(self) -> int:
        """Stride between item windows. It can exceed 1 because texts are hashed at every word."""
        return max(self.size // 8, 1)

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of LSH keys for the windows at `starts`, with each key's window start.

        An extra key hashes the whole window, so identical windows always share a key.
        """
        walk_indices = np.arange(self.coins.shape[1])[:, None]
        key_seeds = mix64(
            np.arange(walk_indices.size * KEYS_PER_WALK, dtype=np.uint64)
            + (self.size << 32)
        )
        batch_size = max(_CELLS_PER_BATCH // self.coins.size, 1)
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            windows = sliding_window_view(symbols, self.size)[batch_starts]
            yield mix64(
                windows @ mix64(np.arange(1, self.size + 1, dtype=np.uint64))
            ), batch_starts

            embedded = embed(windows, self.coins)
            keys = key_seeds.reshape(-1, KEYS_PER_WALK, 1)
            word_counts = np.uint8(0)
            previous = 0
            for coordinates in self.samples.transpose(2, 0, 1):
                sampled = embedded[coordinates, walk_indices]
                keys = (keys + sampled) * GOLDEN_RATIO_64
                word_counts = word_counts + ((sampled != previous) & (sampled != 0))
                previous = sampled
            has_enough_words = word_counts >= MIN_WORDS_IN_KEY
            yield keys[has_enough_words], np.broadcast_to(batch_starts, keys.shape)[
                has_enough_words
            ]


def to_symbols(hashes: np.ndarray) -> np.ndarray:
    """Convert word hashes to the non-zero 32-bit symbols that `embed` expects."""
    return hashes.astype(np.uint32) | 1


@cache
def hasher_for_recall(
    size: int, cases: tuple[tuple[int, int], ...], recall: float
) -> WindowHasher:
    """Build a hasher with enough walks to reach `recall` on simulated matches in every case.

    Each case is an item length and a number of random insertions, deletions and substitutions.
    """
    num_walks = max(
        _estimate_required_walks(size, length, edits, recall) for length, edits in cases
    )
    return WindowHasher.of(size, range(num_walks))


def find_closest_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the substring of `text` closest to `pattern`."""
    distance, end = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(pattern[::-1], text[:end][::-1])
    return distance, end - length, end


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the best match's distance and end, using Myers' bit-vector algorithm (JACM 1999).

    Each column of the distance matrix is encoded as positive and negative vertical deltas (`vp`,
    `vn`). `hp` and `hn` are the horizontal deltas, and `d0` marks diagonal deltas of zero.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    last_bit = len(pattern) - 1
    vp = all_ones = (2 << last_bit) - 1
    vn, distance = 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, start=1):
        xv = symbol_masks.get(symbol, 0) | vn
        d0 = ((xv & vp) + vp ^ vp | xv) & all_ones
        hp, hn = vn | all_ones ^ (d0 | vp), d0 & vp
        distance += (hp >> last_bit) - (hn >> last_bit)
        hp, hn = hp << 1 & all_ones, hn << 1 & all_ones
        vp, vn = hn | all_ones ^ (d0 | hp), d0 & hp
        if distance < best[0]:
            best = (distance, end)
    return best


def _estimate_required_walks(size: int, length: int, edits: int, recall: float) -> int:
    if not edits:
        return 1
    rng = np.random.default_rng([length, edits])
    originals = to_symbols(rng.integers(1 << 32, size=(_TRIALS, length)))
    edited = _apply_random_edits(originals, edits, rng)
    num_walks = 0
    while len(originals) > (1 - recall) * _TRIALS:
        if num_walks >= MAX_WALKS:
            raise ValueError(
                f"a recall of {recall} is out of reach at {edits} edits in {length}"
            )
        hasher = WindowHasher.of(
            size, range(num_walks, num_walks + _WALKS_PER_TRIAL_BATCH)
        )
        original_keys, trial_indices = _compute_row_keys(
            hasher, originals, hasher.item_stride
        )
        edited_keys, _ = _compute_row_keys(hasher, edited, 1)
        matched = trial_indices[
            find_key_matches(np.sort(edited_keys), original_keys)[0]
        ]
        originals = np.delete(originals, matched, axis=0)
        edited = np.delete(edited, matched, axis=0)
        num_walks += _WALKS_PER_TRIAL_BATCH
    return num_walks


def _apply_random_edits(
    originals: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return copies edited at distinct positions, with at least `edits` random words on each side."""
    num_rows, length = originals.shape
    # Edit types: 1 inserts a word before the position, 2 deletes the word there, 3 substitutes it.
    edit_types = np.zeros((num_rows, length), np.int64)
    edit_types[:, :edits] = rng.integers(1, 4, (num_rows, edits))
    edit_types = rng.permuted(edit_types, axis=1)
    slots = to_symbols(rng.integers(1 << 32, size=(num_rows, 2 * length + 2 * edits)))
    insert_slots = slice(edits, -edits, 2)
    original_slots = slice(edits + 1, -edits, 2)
    slots[:, original_slots] = np.where(
        edit_types < 2, originals, slots[:, original_slots]
    )
    unused = np.zeros(slots.shape, bool)
    unused[:, insert_slots], unused[:, original_slots] = (
        edit_types % 2 == 0,
        edit_types >= 2,
    )
    return np.take_along_axis(slots, unused.argsort(kind="stable"), axis=1)[
        :, : length + 3 * edits
    ]


def _compute_row_keys(
    hasher: WindowHasher, rows: np.ndarray, stride: int
) -> tuple[np.ndarray, ...]:
    num_rows, width = rows.shape
    offsets = np.arange(0, width - hasher.size + 1, stride)
    starts = np.add.outer(np.arange(num_rows) * width, offsets).ravel()
    keys, key_starts = map(
        np.concatenate, zip(*hasher.keys(rows.ravel(), starts), strict=True)
    )
    return keys, key_starts // width
