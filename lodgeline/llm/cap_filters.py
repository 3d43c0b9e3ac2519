"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, SODA 2016).

Each vector is rotated and split into subvectors, and a filter direction combines one random codeword per subvector.
There are too many directions to search exhaustively, but the nearest ones can be enumerated from each subvector's
top codewords. Directions within a code share codewords, so their misses are correlated. Several short lists from
independent codes are therefore used instead of one long list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from lodgeline.llm.arrays import offsets_from_lengths
from lodgeline.llm.words import mix64

# Enough directions per vector in each code that unrelated vectors rarely collide in a filter.
_DIRECTIONS_PER_VECTOR = 5000
_MAX_CODEWORDS = 4096
_MIN_PART_WIDTH = 8
_MIN_FILTERS = 8
# The cap height is calibrated so that this fraction of vectors pass more than the minimum number of filters.
_SHARE_ABOVE_MIN_FILTERS = 0.2
_TRIAL_PAIRS = 2000
_BATCH_ROWS = 500


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    k = min(k, scores.shape[1])
    indices = np.argpartition(scores, -k, axis=1)[:, -k:]
    indices = np.take_along_axis(
        indices, np.argsort(-np.take_along_axis(scores, indices, axis=1)), axis=1
    )
    return indices, np.take_along_axis(scores, indices, axis=1)


class ProductCode:
    """A code with `codewords ** parts` directions. Scores are scaled to unit variance for a random unit vector."""

    def __init__(self, dimensions: int, parts: int, codewords: int, seed: int):
        rng = np.random.default_rng([seed, dimensions])
        width = max(math.ceil(dimensions / parts), _MIN_PART_WIDTH)
        rotation = np.linalg.qr(rng.normal(size=(parts * width, dimensions))).Q
        self._projections = (
            rotation.reshape(parts, width, dimensions)
            .transpose(0, 2, 1)
            .astype(np.float32)
        )
        self._codebooks = rng.standard_normal((parts, width, codewords), np.float32)
        self._codebooks *= math.sqrt(width) / np.linalg.norm(
            self._codebooks, axis=1, keepdims=True
        )

    def part_scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return scores indexed by (part, unit vector, codeword). A direction's score sums its codeword scores."""
        return vectors.astype(np.float32) @ self._projections @ self._codebooks

    def best(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of each unit vector's `k` nearest directions, nearest first."""
        ids = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1))
        for part in self.part_scores(vectors):
            codewords, codeword_scores = _top_k(part, k)
            # The i-th best prefix with the j-th best codeword is dominated by i * j - 1 other combinations.
            ranks = np.outer(
                np.arange(ids.shape[1]) + 1, np.arange(codewords.shape[1]) + 1
            )
            prefix_idx, codeword_idx = np.nonzero(ranks <= k)
            top_idx, scores = _top_k(
                scores[:, prefix_idx] + codeword_scores[:, codeword_idx], k
            )
            ids = np.take_along_axis(
                ids[:, prefix_idx] * part.shape[1] + codewords[:, codeword_idx],
                top_idx,
                axis=1,
            )
        return ids, scores

    def decode(
        self, vectors: np.ndarray, height: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode unit vectors to (row indices, direction IDs): the top `_MIN_FILTERS` and any >= `height`."""
        matched_rows, matched_ids = [], []
        for start in range(0, len(vectors), _BATCH_ROWS):
            rows = np.arange(start, min(start + _BATCH_ROWS, len(vectors)))
            k = 2 * _MIN_FILTERS
            while len(rows):
                ids, scores = self.best(vectors[rows], k)
                is_match = (scores >= height) | (
                    np.arange(scores.shape[1]) < _MIN_FILTERS
                )
                has_more = is_match.sum(axis=1) == k
                is_match[has_more] = False
                matched_rows.append(np.repeat(rows, is_match.sum(axis=1)))
                matched_ids.append(ids[is_match])
                rows, k = rows[has_more], 4 * k
        return np.concatenate(matched_rows), np.concatenate(matched_ids)


@dataclass(frozen=True)
class CapFilters:
    """Spherical caps of a given `height` around each direction of several product codes, for any dimensionality."""

    parts: int
    codewords: int
    height: float
    code_count: int
    _codes: dict[int, list[ProductCode]] = field(default_factory=dict, repr=False)

    def passed_by(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's matching filters as (hashes, offsets). Filters differ by dimensionality."""
        dimensions = vectors.shape[1]
        rows = []
        hashes = []
        if dimensions not in self._codes:
            seeds = range(self.code_count)
            self._codes.clear()
            self._codes[dimensions] = [
                ProductCode(dimensions, self.parts, self.codewords, seed)
                for seed in seeds
            ]
        for seed, code in enumerate(self._codes[dimensions]):
            row_indices, direction_ids = code.decode(vectors, self.height)
            rows.append(row_indices)
            hashes.append(
                direction_ids
                ^ mix64(np.array([dimensions << 32 | seed], np.uint64)).view(np.int64)
            )
        rows = np.concatenate(rows)
        return np.concatenate(hashes)[
            np.argsort(rows, kind="stable")
        ], offsets_from_lengths(np.bincount(rows))


def design_filters(
    vector_count: int, dimensions: int, threshold: float, recall: float
) -> CapFilters:
    """Size filters for `vector_count` vectors so that a `recall` fraction of pairs at exactly `threshold` collide.

    The number of codes needed is estimated from random pairs. More similar pairs are missed far less often.
    """
    directions = max(vector_count, 1) * _DIRECTIONS_PER_VECTOR
    parts = max(math.ceil(math.log(directions, _MAX_CODEWORDS)), 2)
    codewords = math.ceil(directions ** (1 / parts))
    dimensions = max(dimensions, 2)

    planes = np.linalg.qr(
        np.random.default_rng(0).normal(size=(_TRIAL_PAIRS, dimensions, 2))
    ).Q
    samples = planes[:, :, 0], planes @ [threshold, math.sqrt(1 - threshold**2)]
    code = ProductCode(dimensions, parts, codewords, seed=0)
    height = float(
        np.quantile(
            code.best(samples[0], _MIN_FILTERS)[1][:, -1], 1 - _SHARE_ABOVE_MIN_FILTERS
        )
    )
    left_matches, right_matches = (
        set(zip(*code.decode(vectors, height))) for vectors in samples
    )
    miss_rate_per_code = 1 - (
        len({row for row, _ in left_matches & right_matches}) + 1
    ) / (_TRIAL_PAIRS + 2)
    return CapFilters(
        parts, codewords, height, math.ceil(math.log(1 - recall, miss_rate_per_code))
    )
