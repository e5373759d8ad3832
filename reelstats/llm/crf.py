"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from reelstats.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    find_key_matches,
    factorize,
    offsets_to_row_indices,
    concat_ranges,
)
from reelstats.llm.words import Words

FEATURE_BITS = 17
AFFIX_BYTES = (1, 2, 3, 4)
NGRAM_BYTES = (1, 2, 3, 4)

_WORDS_PER_LANE = 128
_MIN_LOG_POTENTIAL = -25.0


@dataclass(frozen=True)
class Lexicon:
    """Sorted word hashes, each with a positive code identifying its entry type."""

    hashes: np.ndarray
    entries: np.ndarray


@dataclass(frozen=True)
class Features:
    """Hashed features of a batch's distinct words. Both matrices have one row per template."""

    word_numbers: np.ndarray
    of_words: np.ndarray
    of_bytes: np.ndarray
    byte_bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, lexicon: Lexicon) -> Features:
        """Extract prefix, suffix and lexicon features per word, and n-gram features per byte."""
        hashes = words.hashes()
        word_ids, unique_indices = factorize(hashes)
        starts = words.starts[unique_indices]
        ends = words.ends[unique_indices]
        lengths = ends - starts
        entries = np.zeros(len(unique_indices), np.uint64)
        matched_words, positions = find_key_matches(
            lexicon.hashes, hashes[unique_indices]
        )
        entries[matched_words] = lexicon.entries[positions]
        affix_lengths = [np.minimum(lengths, size) for size in AFFIX_BYTES]
        per_word = [
            entries,
            *(words.read(starts, size) for size in affix_lengths),
            *(words.read(ends - size, size) for size in affix_lengths),
        ]
        positions = concat_ranges(starts, lengths)
        lookahead = words.read(positions, np.repeat(ends, lengths) - positions)
        per_byte = [lookahead & ((1 << 8 * size) - 1) for size in NGRAM_BYTES]
        hashed = [
            (
                (values + (template_id << 40)) * GOLDEN_RATIO_64 >> 64 - FEATURE_BITS
            ).view(np.int64)
            for template_id, values in enumerate([*per_word, *per_byte], start=1)
        ]
        word_features = np.stack(hashed[: len(per_word)])
        byte_features = np.stack(hashed[len(per_word) :])
        return cls(word_ids, word_features, byte_features, lengths_to_offsets(lengths))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score for each distinct word and label."""
        per_byte = sum(weights.take(row, axis=0) for row in self.of_bytes)
        per_word = sum(weights.take(row, axis=0) for row in self.of_words)
        return per_word + np.add.reduceat(per_byte, self.byte_bounds[:-1])

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each feature, sum `values` over the words in which it occurs."""
        per_word = np.bincount(self.word_numbers, values)
        per_byte = per_word[offsets_to_row_indices(self.byte_bounds)]
        tiled_values = [
            np.tile(per_word, len(self.of_words)),
            np.tile(per_byte, len(self.of_bytes)),
        ]
        feature_ids = np.concatenate([self.of_words.ravel(), self.of_bytes.ravel()])
        return np.bincount(feature_ids, np.concatenate(tiled_values), 1 << FEATURE_BITS)


@dataclass(frozen=True)
class LinearChainCrf:
    """CRF with emission weights per feature and label, and transition weights per label pair."""

    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Words, np.ndarray]],
        label_count: int,
        lexicon: Lexicon,
        *,
        epochs: int = 2,
        min_steps: int = 32,
        learning_rate: float = 0.05,
    ) -> LinearChainCrf:
        """Maximize the conditional likelihood with AdaGrad. Each batch is one labelled sequence."""
        weights = np.zeros((1 << FEATURE_BITS, label_count), np.float32)
        model = cls(lexicon, weights, np.zeros((label_count, label_count), np.float32))
        # Transitions need a higher learning rate: each is one weight, while emissions sum dozens.
        param_groups = [
            (model.weights, learning_rate),
            (model.transitions, 20 * learning_rate),
        ]
        grad_sq_sums = [np.ones_like(params) for params, _ in param_groups]
        for words, labels in islice(
            cycle(batches), max(epochs * len(batches), min_steps)
        ):
            grads = model.gradients(Features.of(words, lexicon), labels)
            for (params, lr), grad_sq_sum, grad in zip(
                param_groups, grad_sq_sums, grads, strict=True
            ):
                grad_sq_sum += grad**2
                params += lr * grad / np.sqrt(grad_sq_sum)
        return model

    def posteriors(self, words: Words) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its full text."""
        potentials = self._potentials(Features.of(words, self.lexicon))
        forward, backward = forward_backward(
            potentials, np.exp(self.transitions), words.bounds
        )
        return _normalise(forward * potentials * backward)

    def gradients(
        self, features: Features, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for one sequence: observed minus expected counts."""
        potentials = self._potentials(features)
        transition_potentials = np.exp(self.transitions)
        forward, backward = forward_backward(
            potentials, transition_potentials, np.array([0, len(labels)])
        )
        observed = np.eye(len(transition_potentials), dtype=np.float32)[labels]
        residuals = observed - _normalise(forward * potentials * backward)
        left = (forward * potentials)[:-1]
        right = (potentials * backward)[1:]
        expected = transition_potentials * (
            (
                left
                / ((left @ transition_potentials) * right).sum(axis=1, keepdims=True)
            ).T
            @ right
        )
        weight_grads = np.stack(
            [features.totals(column) for column in residuals.T], axis=1
        )
        return (
            weight_grads.astype(np.float32),
            observed[:-1].T @ observed[1:] - expected,
        )

    def _potentials(self, features: Features) -> np.ndarray:
        scores = features.scores(self.weights)
        log_potentials = np.maximum(
            scores - scores.max(axis=1, keepdims=True), _MIN_LOG_POTENTIAL
        )
        return np.exp(log_potentials).take(features.word_numbers, axis=0)


def forward_backward(
    potentials: np.ndarray, transition_potentials: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's incoming forward and backward messages for concatenated sequences."""
    is_boundary = np.zeros(len(potentials) + 1, bool)
    is_boundary[offsets] = True
    forward = _compute_forward_messages(
        potentials, transition_potentials, is_boundary[:-1]
    )
    return (
        forward,
        _compute_forward_messages(
            potentials[::-1], transition_potentials.T, is_boundary[:0:-1]
        )[::-1],
    )


def _compute_forward_messages(
    potentials: np.ndarray, transition_potentials: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute scaled forward messages, vectorized across lanes (chunks of consecutive words).

    Each lane depends on the previous lane's final message, so lanes start from an initial estimate
    and iterate until convergence. This takes two iterations for typical text of any length.
    """
    word_count, label_count = potentials.shape
    padding = -word_count % _WORDS_PER_LANE
    padded = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1)
    lanes = np.ascontiguousarray(
        padded.reshape(-1, _WORDS_PER_LANE, label_count).transpose(1, 2, 0)
    )
    reset_mask = np.pad(is_start, (0, padding)).reshape(-1, _WORDS_PER_LANE).T.copy()
    incoming_messages = np.empty_like(lanes)
    initial_messages = np.ones_like(lanes[0])
    while True:
        message = initial_messages
        for step in range(_WORDS_PER_LANE):
            incoming_messages[step] = np.where(reset_mask[step], 1, message)
            belief = incoming_messages[step] * lanes[step]
            message = transition_potentials.T @ (belief / belief.sum(axis=0))
        if np.allclose(message[:, :-1], initial_messages[:, 1:], rtol=1e-4, atol=0):
            return incoming_messages.transpose(2, 0, 1).reshape(-1, label_count)[
                :word_count
            ]
        initial_messages[:, 1:] = message[:, :-1]


def _normalise(beliefs: np.ndarray) -> np.ndarray:
    return beliefs / (beliefs @ np.ones((beliefs.shape[1], 1), beliefs.dtype))
