"""TF-IDF vectors over word shingles, and weighted MinHash signatures of those vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.arrays import offsets_from_lengths, concat_ranges
from lodgeline.llm.columns import iter_slices, text_or_empty
from lodgeline.llm.heavy_hitters import Counters
from lodgeline.llm.words import RangeHashes, Words, is_not_space, mix64

# A shingle found in at most this many documents is never treated as boilerplate, however small the corpus.
MIN_COMMON_DOCUMENTS = 32

# Shingles are hashed onto this many rows of random variates, which are drawn once per task.
_VARIATE_ROWS = 1 << 15


def count_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, their counts, and the per-text offsets.

    A text with fewer than `shingle_words` words produces a single shingle, even if it is empty.
    """
    words = Words(texts, is_not_space)
    word_counts = np.diff(words.bounds)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = word_counts - widths + 1
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    offsets = offsets_from_lengths(shingle_counts)
    hashes = (
        RangeHashes(words.hashes())
        .of(starts, starts + np.repeat(widths, shingle_counts))
        .view(np.int64)
    )
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_new = np.diff(hashes, prepend=0) != 0
    is_new[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_new)
    return (
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        np.searchsorted(run_starts, offsets),
    )


def _positions(shingles: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the index of each shingle in `vocabulary`, or `len(vocabulary)` if it is missing."""
    return (
        pc.index_in(pa.array(shingles), pa.array(vocabulary))
        .fill_null(len(vocabulary))
        .to_numpy()
    )


@dataclass(frozen=True)
class TfIdf:
    """IDF weights for a corpus's `common` shingles, scaled so that all other shingles have a weight of 1."""

    shingle_words: int
    common: np.ndarray
    common_weights: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingles, their TF-IDF weights, and the per-text offsets."""
        shingles, counts, offsets = count_shingles(texts, self.shingle_words)
        return (
            shingles,
            counts
            * np.append(self.common_weights, 1.0)[_positions(shingles, self.common)],
            offsets,
        )


def fit_tf_idf(docs: DataFrame, shingle_words: int, common_fraction: float) -> TfIdf:
    """Fit IDF weights of `1 + ln(N / max(df, floor))`, where the floor is `common_fraction` of all N documents.

    Without the floor, more near duplicates of a text would lower the weight of their shared shingles relative to
    their edits. It also bounds the table size: at most `shingles per document / common_fraction` can exceed the floor.
    A lossy counting pass over all texts finds at most twice that many candidates, and a second counts them exactly.
    """
    texts = docs.select(text_or_empty("text"))
    num_docs = texts.count()
    doc_freq_floor = max(common_fraction * num_docs, MIN_COMMON_DOCUMENTS)

    def iter_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            yield from (
                (len(part), count_shingles(part, shingle_words)[0])
                for part in iter_slices(batch.column(0))
            )

    def count_approx(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, texts_seen = Counters(), 0
        for text_count, shingles in iter_shingles(batches):
            texts_seen += text_count
            counters.add(shingles)
            counters.lower(
                int(doc_freq_floor / 2 * texts_seen / num_docs) - counters.lowered_by
            )
        yield counters.as_batch()

    def count_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = Counters()
        for _, shingles in iter_shingles(batches):
            counters.add(shingles[_positions(shingles, candidates) < len(candidates)])
        yield counters.as_batch()

    def collect_frequent(threshold: float, count_fn) -> list[np.ndarray]:
        totals = (
            texts.mapInArrow(count_fn, "key bigint, count bigint")
            .groupBy("key")
            .agg(F.sum("count").alias("count"))
        )
        return [
            column.to_numpy()
            for column in totals.where(F.col("count") > threshold).toArrow().columns
        ]

    candidates, _ = collect_frequent(doc_freq_floor / 2, count_approx)
    common, doc_freqs = collect_frequent(doc_freq_floor, count_exact)
    default_idf = 1 + math.log(max(num_docs / doc_freq_floor, 1))
    return TfIdf(
        shingle_words, common, (1 + np.log(num_docs / doc_freqs)) / default_idf
    )


@dataclass(frozen=True)
class WeightedMinHash:
    """Improved consistent weighted sampling (Ioffe, ICDM 2010), with the samples hashed into LSH bands.

    Two vectors collide on a sample with a probability equal to their weighted Jaccard similarity. With the default
    parameters, a pair with similarity 0.8 has a 1 in 20,000 chance of sharing no band.
    """

    bands: int = 25
    samples_per_band: int = 5
    seed: int = 0

    @cached_property
    def _variates(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The paper's r and beta, and its ln(a) at level t = 0, which corresponds to a weight of 1."""
        rng = np.random.default_rng(self.seed)

        def draw_uniform() -> np.ndarray:
            return rng.random(
                (_VARIATE_ROWS, self.bands * self.samples_per_band), np.float32
            )

        def draw_gamma() -> np.ndarray:
            return -np.log((1 - draw_uniform()) * (1 - draw_uniform()))

        r, beta = draw_gamma(), draw_uniform()
        return r, beta, np.log(draw_gamma()) - r * (1 - beta)

    def samples(
        self, shingles: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each vector's signature. Each sample hashes the shingle with the minimum ln(a) and its level t."""
        r, beta, unit_costs = self._variates
        rows = shingles & (_VARIATE_ROWS - 1)
        log_weights = np.log(weights).astype(np.float32)
        columns = np.arange(r.shape[1])

        def find_min_cost(start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
            if end - start > _VARIATE_ROWS:
                middle = (start + end) // 2
                (left, left_costs), (right, right_costs) = find_min_cost(
                    start, middle
                ), find_min_cost(middle, end)
                return np.where(left_costs <= right_costs, left, right), np.minimum(
                    left_costs, right_costs
                )
            costs = unit_costs[rows[start:end]]
            weighted = np.flatnonzero(log_weights[start:end])
            if len(weighted):
                row_ids = rows[start + weighted]
                costs[weighted] -= r[row_ids] * np.floor(
                    log_weights[start + weighted, None] / r[row_ids] + beta[row_ids]
                )
            min_indices = costs.argmin(axis=0)
            return start + min_indices, costs[min_indices, columns]

        selected = np.stack(
            [find_min_cost(start, end)[0] for start, end in pairwise(offsets.tolist())]
        )
        levels = np.floor(
            log_weights[selected] / r[rows[selected], columns]
            + beta[rows[selected], columns]
        )
        return mix64((shingles[selected] + levels.astype(np.int64)).view(np.uint64))

    def band_hashes(
        self, shingles: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each vector's LSH band hashes, computed from the band index and its samples."""
        samples = self.samples(shingles, weights, offsets)
        salted = mix64(samples + np.arange(samples.shape[1], dtype=np.uint64))
        return (
            salted.reshape(len(samples), self.bands, self.samples_per_band)
            .sum(axis=2)
            .view(np.int64)
        )
