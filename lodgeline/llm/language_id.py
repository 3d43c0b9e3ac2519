"""Language identification using averaged subword embeddings and a linear softmax (Joulin et al., EACL 2017).

Subwords are character n-grams (n = 1 to 4) of each word, padded with boundary markers and hashed into embedding
buckets. A holdout set is used to calibrate the softmax temperature and the rejection thresholds. A prediction is
rejected if its score is too low or if too few of the text's subwords were seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.arrays import (
    offsets_from_lengths,
    concat_ranges,
    reduce_rows,
    to_structs,
)
from lodgeline.llm.columns import (
    map_texts,
    iter_slices,
    text_or_empty,
    with_struct_fields,
)
from lodgeline.llm.sampling import balanced_sample
from lodgeline.llm.words import Words

UNDETERMINED = "und"

_SUBWORD_LENGTHS = (1, 2, 3, 4)
_BUCKET_BITS = 18
_DIMENSIONS = 16
# Vary the excerpt length so that training and calibration also include short, hard examples.
_EXCERPT_CHARACTERS = (16, 32, 64, 128, 256, 512)
_CALIBRATION_EVERY = 5
_MIN_CALIBRATION_SAMPLES = 100


def _hash_subwords(
    words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return subword hash buckets (one row per n-gram length) and the selected words' offsets into those rows.

    An n-gram of each length starts at the start marker and at every letter, and is truncated at the end marker.
    """
    sizes = words.ends[word_indices] - words.starts[word_indices] + 1
    starts = concat_ranges(words.starts[word_indices] - 1, sizes)
    limits = np.repeat(words.ends[word_indices] + 1, sizes)
    hashes = np.stack(
        [
            words.spellings.of(starts, np.minimum(starts + n, limits))
            for n in _SUBWORD_LENGTHS
        ]
    )
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64), offsets_from_lengths(sizes)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """A trained language classifier. Unseen subwords have a zero embedding and favour no language."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.5
    least_known: float = 0.5

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's uncalibrated logits and its fraction of known subwords (NaN if it has no subwords)."""
        words = Words(texts, str.isalpha)
        vocabulary = pa.array(words.hashes()).dictionary_encode()
        codes = vocabulary.indices.to_numpy()
        word_indices = np.empty(len(vocabulary.dictionary), np.int64)
        word_indices[codes] = np.arange(len(words))

        buckets, offsets = _hash_subwords(words, word_indices)
        word_sums = reduce_rows(
            np.add, sum(self.embeddings.take(row, axis=0) for row in buckets), offsets
        )
        text_sums = reduce_rows(
            np.add, word_sums.astype(np.float64).take(codes, axis=0), words.bounds
        )
        counts = reduce_rows(np.add, np.diff(offsets)[codes], words.bounds) * len(
            buckets
        )
        known_per_word = reduce_rows(
            np.add, np.count_nonzero(self.embeddings[buckets, 0], axis=0), offsets
        )
        coverage = reduce_rows(np.add, known_per_word[codes], words.bounds) / np.where(
            counts, counts, np.nan
        )
        return text_sums / np.maximum(counts, 1)[:, None] @ self.output, coverage

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `lang_pred`, `score` and `rejected` for each text."""
        logits, coverage = self.logits(texts)
        probs = _softmax(logits / self.temperature)
        languages = np.where(
            np.isnan(coverage),
            UNDETERMINED,
            np.array(self.languages)[probs.argmax(axis=1)],
        )
        scores = np.where(languages != UNDETERMINED, probs.max(axis=1), 0.0)
        rejected = (scores < self.least_score) | (coverage < self.least_known)
        return to_structs(
            lang_pred=pa.array(languages), score=scores, rejected=rejected
        )

    def descend(self, texts: pa.Array, labels: np.ndarray, rate: float) -> None:
        """Run one gradient descent step on the batch's cross-entropy loss."""
        words = Words(texts, str.isalpha)
        buckets, offsets = _hash_subwords(words, np.arange(len(words)))
        active_buckets, codes = np.unique(buckets.ravel(), return_inverse=True)
        text_indices = np.tile(
            np.repeat(words.text_of_word, np.diff(offsets)), len(buckets)
        )
        counts = np.bincount(
            text_indices * len(active_buckets) + codes,
            minlength=len(texts) * len(active_buckets),
        ).reshape(len(texts), -1)
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

        mean_embeddings = frequencies @ self.embeddings[active_buckets]
        logit_grads = _softmax(mean_embeddings @ self.output)
        logit_grads[np.arange(len(texts)), labels] -= 1
        # Each embedding contributes little to the mean, so it needs a much higher learning rate than the output layer.
        self.embeddings[active_buckets] -= (
            20 * rate * frequencies.T @ (logit_grads @ self.output.T)
        )
        self.output -= rate / len(texts) * mean_embeddings.T @ logit_grads

    def calibrate(self, texts: pa.Array, labels: np.ndarray, precision: float) -> None:
        """Fit the temperature and set the lowest score threshold (at least 0.5) that achieves `precision`."""
        logits, coverage = map(
            np.concatenate, zip(*map(self.logits, iter_slices(texts)))
        )
        self.least_known = min(
            float(np.nanquantile(coverage, 1 - precision)), self.least_known
        )
        # As in Platt scaling, smooth the labels to avoid overconfidence when the sample has no errors.
        smoothing = 1 / (len(texts) + 2)
        targets = np.eye(len(self.languages))[labels] * (
            1 - smoothing
        ) + smoothing / len(self.languages)
        temperatures = np.geomspace(0.1, 10, 61)
        losses = [
            -np.sum(targets * np.log(_softmax(logits / temperature) + 1e-300))
            for temperature in temperatures
        ]
        self.temperature = float(temperatures[np.argmin(losses)])

        scores = _softmax(logits / self.temperature).max(axis=1)
        descending_order = np.argsort(-scores, kind="stable")
        cumulative_correct = np.cumsum(
            (logits.argmax(axis=1) == labels)[descending_order]
        )
        valid_thresholds = scores[descending_order][
            cumulative_correct >= precision * np.arange(1, len(texts) + 1)
        ]
        self.least_score = max(float(valid_thresholds.min(initial=1)), self.least_score)


def _training_excerpts(labelled_docs: DataFrame, max_texts: int) -> pa.Table:
    """Sample excerpts as deterministically ordered rows of `lot` (the source text's hash), `lang` and `text`."""

    def extract_excerpt(length: Column) -> Column:
        start = F.pmod(
            F.xxhash64("lot", length),
            F.greatest(F.length("text") - length + 1, F.lit(1)),
        )
        return F.substring("text", start.cast("int") + 1, length)

    df = labelled_docs.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty("text").alias("text")
    )
    df = df.withColumn("lot", F.xxhash64("text"))
    df = df.select(
        "lot",
        "lang",
        F.transform(F.lit(list(_EXCERPT_CHARACTERS)), extract_excerpt).alias(
            "excerpts"
        ),
    )
    sample = balanced_sample(df, "lang", F.col("lot"), max_texts)
    excerpts = sample.select("lot", "lang", F.explode("excerpts").alias("text")).where(
        F.col("text").rlike(r"\p{L}")
    )
    return excerpts.distinct().orderBy(excerpts.columns).toArrow()


def train_language_model(
    labelled_docs: DataFrame,
    max_texts: int = 8000,
    precision: float = 0.99,
    steps: int = 1000,
    batch_size: int = 32,
) -> LanguageModel:
    """Train a classifier on the `text` and `lang` columns using SGD with linear learning rate decay.

    Samples up to `max_texts` rows, balanced across languages, and takes six excerpts of 16 to 512 characters from
    each at pseudo-random offsets. Texts are deduplicated. Null languages and excerpts without letters are dropped;
    if nothing remains, the model always predicts `und`. A fifth of the texts are held out for calibration, unless
    there are fewer than 100. Accepted predictions achieve approximately `precision` on the holdout excerpts.
    """
    examples = _training_excerpts(labelled_docs, max_texts)
    source_hashes, source_indices = np.unique(
        examples["lot"].to_numpy(), return_inverse=True
    )
    languages, labels = np.unique(examples["lang"].to_pylist(), return_inverse=True)
    languages = languages.tolist() or [UNDETERMINED]
    texts = examples["text"].combine_chunks()

    rng = np.random.default_rng(0)
    output_weights = rng.normal(
        scale=_DIMENSIONS**-0.5, size=(_DIMENSIONS, len(languages))
    )
    model = LanguageModel(
        languages,
        np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32),
        output_weights,
    )
    is_holdout = (source_indices % _CALIBRATION_EVERY == 0) & (
        len(source_hashes) >= _MIN_CALIBRATION_SAMPLES
    )
    for step in range(steps if len(texts) else 0):
        batch = rng.choice(np.flatnonzero(~is_holdout), batch_size)
        model.descend(texts.take(batch), labels[batch], rate=0.5 * (1 - step / steps))
    if is_holdout.any():
        model.calibrate(texts.filter(is_holdout), labels[is_holdout], precision)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full text, adding the predicted language `lang_pred`, a calibrated `score` and a `rejected` flag.

    Null texts and texts without letters are rejected as `und` with a score of 0. Ties between languages are broken
    alphabetically. Reads only the `text` column and does not shuffle.
    """
    return with_struct_fields(
        docs,
        map_texts(
            "text", model.predict, "lang_pred string, score double, rejected boolean"
        ),
    )
