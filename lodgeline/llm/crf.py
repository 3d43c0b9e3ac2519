"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001) with binary word tags.

Tag 1 marks a word inside a span. A word's features are its spelling, its prefixes and its two neighbours. Every
text has an implicit start and end state with tag 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from lodgeline.llm.arrays import offsets_from_lengths, concat_ranges
from lodgeline.llm.words import Words

STEM_LENGTHS = range(3, 9)
FEATURES_PER_WORD = 3 + len(STEM_LENGTHS)

_FEATURE_BITS = 22
_MAX_LOG_ODDS = 40
_TOLERANCE = 1e-10


def word_features(words: Words) -> np.ndarray:
    """Return hashed feature indices, with one row per feature type and one column per word."""
    word_hashes = words.hashes()
    is_start = words.opens_text()
    prefixes = [
        words.spellings.of(words.starts, np.minimum(words.starts + n, words.ends))
        for n in STEM_LENGTHS
    ]
    before = np.where(is_start, 0, np.roll(word_hashes, 1))
    after = np.roll(np.where(is_start, 0, word_hashes), -1)
    hashes = np.stack([word_hashes, *prefixes, before, after])
    hashes *= np.arange(1, 2 * FEATURES_PER_WORD, 2, dtype=np.uint64)[:, None]
    return (hashes >> (64 - _FEATURE_BITS)).view(np.int64)


def _forward_messages(
    odds: np.ndarray, is_start: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Compute forward messages for a batch of texts: each word's odds of tag 1 given the preceding words.

    All messages are updated in parallel, then recomputed wherever the previous message changed. This converges to
    the result of the sequential recursion in a few iterations, since a word's influence decays quickly.
    """
    (out_to_out, out_to_in), (in_to_out, in_to_in) = factors
    messages = np.full(len(odds), out_to_in / out_to_out)
    has_predecessor = np.append(~is_start, False)
    stale = np.flatnonzero(has_predecessor)
    while len(stale):
        previous = messages[stale - 1] * odds[stale - 1]
        updated = (out_to_in + in_to_in * previous) / (
            out_to_out + in_to_out * previous
        )
        successors = stale[np.abs(updated - messages[stale]) > _TOLERANCE * updated] + 1
        messages[stale] = updated
        stale = successors[has_predecessor[successors]]
    return messages


@dataclass
class SpanTagger:
    """CRF tagger with feature weights, a bias for tag 1 and transition weights. Tags nothing until trained."""

    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(1 << _FEATURE_BITS, np.float32)
    )
    bias: np.ndarray = field(default_factory=lambda: np.full(1, -6.0))
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def _forward_backward(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the forward, emission and backward factors of each word's odds of tag 1."""
        log_odds = self.weights[features].sum(axis=0) + self.bias
        odds = np.exp(log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        factors = np.exp(self.transitions)
        is_end = np.roll(is_start, -1)
        return (
            _forward_messages(odds, is_start, factors),
            odds,
            _forward_messages(odds[::-1], is_end[::-1], factors.T)[::-1],
        )

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each word's probability of tag 1 given its full text. `is_start` marks each text's first word."""
        forward, emission, backward = self._forward_backward(features, is_start)
        odds = forward * emission * backward
        return odds / (1 + odds)

    def gradient(
        self, features: np.ndarray, is_start: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients with respect to each word's log-odds and the transition weights."""
        forward, emission, backward = self._forward_backward(features, is_start)
        odds = forward * emission * backward
        errors = tags - odds / (1 + odds)

        idx = np.flatnonzero(~is_start)
        left = (forward * emission)[idx - 1]
        right = (emission * backward)[idx]
        (out_to_out, out_to_in), (in_to_out, in_to_in) = np.exp(self.transitions)
        joint = in_to_in * left * right
        in_grad = np.sum(
            (tags[idx - 1] & tags[idx])
            - joint / (out_to_out + out_to_in * right + in_to_out * left + joint)
        )
        # Each word with tag 1 has one incoming and one outgoing transition, which determines the other three gradients.
        switch_grad = errors.sum() - in_grad
        return errors, np.array(
            [[-in_grad - 2 * switch_grad, switch_grad], [switch_grad, in_grad]]
        )

    def fit(
        self,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        steps: int = 600,
        batch_size: int = 128,
        learning_rate: float = 0.3,
    ) -> SpanTagger:
        """Maximise the likelihood of tagged word sequences using AdaGrad on random mini-batches."""
        rng = np.random.default_rng(0)
        lengths = np.diff(offsets)
        parameters = [self.weights, self.bias, self.transitions]
        accumulators = [np.ones_like(param) for param in parameters]
        for _ in range(steps if len(tags) else 0):
            batch = rng.integers(len(lengths), size=batch_size)
            word_indices = concat_ranges(offsets[batch], lengths[batch])
            is_start = np.isin(
                np.arange(len(word_indices)), offsets_from_lengths(lengths[batch])
            )
            errors, transition_grads = self.gradient(
                features[:, word_indices], is_start, tags[word_indices]
            )
            active_features, inverse = np.unique(
                features[:, word_indices].ravel(), return_inverse=True
            )
            grads = [
                np.bincount(inverse, np.tile(errors, len(features))),
                errors.sum(),
                transition_grads,
            ]
            for param, accumulator, index, grad in zip(
                parameters, accumulators, [active_features, ..., ...], grads
            ):
                accumulator[index] += grad**2
                param[index] += learning_rate * grad / np.sqrt(accumulator[index])
        return self
