"""Document toxicity scoring and toxic span detection with a conditional random field (CRF).

`train_toxicity_model` trains on texts annotated with toxic spans. If only document-level labels are available,
`spans_from_labels` derives spans from the words associated with the toxic class. Words are runs of letters and digits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.llm.arrays import from_lists, reduce_rows, to_lists, to_structs
from lodgeline.llm.columns import (
    map_texts,
    iter_slices,
    text_or_empty,
    with_struct_fields,
)
from lodgeline.llm.crf import FEATURES_PER_WORD, STEM_LENGTHS, SpanTagger, word_features
from lodgeline.llm.sampling import balanced_sample
from lodgeline.llm.shingles import count_shingles
from lodgeline.llm.words import RangeHashes, Words, mix64
from lodgeline.storage.scratch import materialize

TOXICITY_THRESHOLD = 0.5

_WINDOW_WORDS = 24
# Family-wise error rate: the probability that any word or stem is flagged as toxic by chance.
_FALSE_POSITIVE_PROBABILITY = 0.05
# Under the prior, one high-confidence word makes a document toxic regardless of its length.
_PRIOR_DOCUMENT_WEIGHTS = (2.0, 4.0, 0.0)
_PRIOR_STRENGTH = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level tagger and a logistic regression that converts its marginals into a document score.

    The regression uses an intercept, log evidence and log word count. Evidence is the sum of the marginals within
    spans, so document length alone does not increase it.
    """

    tagger: SpanTagger
    document_weights: tuple[float, float, float] = _PRIOR_DOCUMENT_WEIGHTS


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop texts that share a MinHash with an earlier one. Duplicates would make all their words look toxic."""

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        shingles, _, bounds = count_shingles(texts, 5)
        hashes = mix64(
            shingles.view(np.uint64)[:, None] + np.arange(4, dtype=np.uint64)
        ).view(np.int64)
        return pa.array(list(reduce_rows(np.minimum, hashes, bounds)))

    signatures = sample.select(
        "doc_id", map_texts("text", compute_minhashes, "array<bigint>").alias("draws")
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("draw"))
    duplicates = (
        signatures.select("doc_id", F.explode("draws").alias("draw"))
        .withColumn("first", min_doc_id)
        .where("doc_id > first")
    )
    return sample.join(F.broadcast(duplicates.select("doc_id")), "doc_id", "left_anti")


def find_toxic_words(sample: DataFrame, min_lift: float = 8) -> list[str]:
    """Return the words that are overrepresented in the `toxic` texts of a bounded sample.

    A word must be at least `min_lift` times as frequent in toxic texts as in clean ones. The difference must be
    statistically significant for either the word or its stem, so rare variants of a common insult are also found.
    """
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    counts = sample.select("toxic", F.explode(words).alias("word")).groupBy("word")
    counts = counts.agg(
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_clean"),
    )
    counts = materialize(counts, "word-counts")
    vocab_size, total_toxic, total_clean = counts.agg(
        F.count("*"), F.sum("in_toxic"), F.sum("in_clean")
    ).first()
    if not total_toxic or not total_clean:
        return []

    def meets_min_lift(toxic: Column, clean: Column) -> Column:
        return toxic / total_toxic >= min_lift * clean / total_clean

    def log_likelihood_ratio(toxic: Column, clean: Column) -> Column:
        rate = F.nullif(toxic + clean, F.lit(0)) / (total_toxic + total_clean)
        return toxic * F.ln(toxic / total_toxic / rate) + F.coalesce(
            clean * F.ln(clean / total_clean / rate), F.lit(0)
        )

    padded_word = F.concat("word", F.lit(" "))
    forms = F.array_distinct(
        F.array(
            padded_word,
            *[F.left(padded_word, F.lit(length)) for length in STEM_LENGTHS],
        )
    )
    form_window = Window.partitionBy("form")
    pooled_counts = (F.col("pooled_toxic"), F.col("pooled_clean"))
    # Exclude each stem's most frequent word, otherwise one insult would flag every word with the same prefix.
    top_word_count = F.when(
        F.col("form") != padded_word, F.max("in_toxic").over(form_window)
    ).otherwise(0)
    toxic_words = (
        counts.withColumn("form", F.explode(forms))
        .withColumn(
            "pooled_toxic", F.sum("in_toxic").over(form_window) - top_word_count
        )
        .withColumn("pooled_clean", F.sum("in_clean").over(form_window))
        .where(
            meets_min_lift(F.col("in_toxic"), F.col("in_clean"))
            & meets_min_lift(*pooled_counts)
        )
        .where(
            log_likelihood_ratio(*pooled_counts)
            > math.log(vocab_size / _FALSE_POSITIVE_PROBABILITY)
        )
    )
    return sorted({row.word for row in toxic_words.select("word").collect()})


def _build_spans(
    words: Words, first: np.ndarray, last: np.ndarray, **extra_fields: np.ndarray
) -> pa.ListArray:
    starts, ends = words.offsets(first, last)
    return to_lists(
        to_structs(start=starts, end=ends, **extra_fields),
        np.searchsorted(first, words.bounds),
    )


def spans_from_labels(
    docs: DataFrame, labels: DataFrame, max_documents: int = 10_000
) -> DataFrame:
    """Return `text`, `toxic` and derived `spans` for a sample of at most `max_documents` labelled documents.

    `labels` has `doc_id` and `toxic` columns. Null labels and ids are dropped. An id with conflicting labels is
    treated as toxic, and an id with multiple texts uses the lexicographically greatest.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels = balanced_sample(
        materialize(doc_labels, "verdicts"),
        "toxic",
        F.xxhash64("doc_id"),
        max_documents,
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
    )
    sample = materialize(
        sample.agg(F.max(text_or_empty("text")).alias("text")), "labelled-sample"
    )
    sample = materialize(_deduplicate_sample(sample), "distinct-sample")
    toxic_hashes = Words(
        pa.array([" ".join(find_toxic_words(sample))]), str.isalnum
    ).hashes()

    def annotate_spans(texts: pa.Array) -> pa.Array:
        words = Words(texts, str.isalnum)
        toxic_indices = np.flatnonzero(np.isin(words.hashes(), toxic_hashes))
        return _build_spans(words, toxic_indices, toxic_indices)

    spans = map_texts(
        F.when(F.col("toxic"), F.col("text")),
        annotate_spans,
        "array<struct<start: bigint, end: bigint>>",
    )
    return materialize(
        sample.select("text", "toxic", spans.alias("spans")), "marked-sample"
    )


def _tagged_windows(texts: pa.Array, spans: pa.ListArray) -> pa.RecordBatch:
    words = Words(texts, str.isalnum)
    text_indices = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
    text_starts = words.text_starts[text_indices]
    text_ends = words.text_starts[text_indices + 1] - 1
    starts, ends = (
        np.sort((text_starts + offsets.to_numpy()).clip(text_starts, text_ends))
        for offsets in spans.flatten().flatten()
    )
    tags = np.searchsorted(starts, words.ends, "left") > np.searchsorted(
        ends, words.starts, "right"
    )

    positions = np.arange(len(words)) - words.bounds[words.text_of_word]
    bounds = np.append(np.flatnonzero(positions % _WINDOW_WORDS == 0), len(words))
    features = word_features(words)
    content_hashes = RangeHashes((features.sum(axis=0) + tags).view(np.uint64))
    return pa.record_batch(
        {
            "lot": content_hashes.of(bounds[:-1], bounds[1:]).view(np.int64),
            "features": to_lists(
                features.T.ravel().astype(np.int32), bounds * FEATURES_PER_WORD
            ),
            "tags": to_lists(tags.astype(np.int8), bounds),
            "has_span": reduce_rows(np.maximum, tags, bounds),
        }
    )


def train_tagger(annotated_docs: DataFrame, max_windows: int = 40_000) -> SpanTagger:
    """Fit a tagger on `text` and `spans`, where each span has a `start` and an exclusive `end` in code points.

    Words that overlap a span are labelled toxic; null and empty spans are ignored. Texts are split into 24-word
    windows, and at most `max_windows` are collected, about half of them containing toxic words. If there are no
    toxic words, the tagger never tags anything.
    """

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_slices(batch["text"]):
                yield _tagged_windows(
                    texts, batch["spans"][offset : offset + len(texts)]
                )
                offset += len(texts)

    valid_spans = F.filter("spans", lambda span: span["start"] < span["end"])
    spans = F.coalesce(
        F.transform(valid_spans, lambda span: F.struct(span["start"], span["end"])),
        F.array(),
    )
    windows = annotated_docs.select(
        text_or_empty("text").alias("text"), spans.alias("spans")
    ).mapInArrow(
        split_into_windows,
        "lot bigint, features array<int>, tags array<tinyint>, has_span boolean",
    )
    sample = balanced_sample(windows, "has_span", F.col("lot"), max_windows).toArrow()
    (features, _), (tags, bounds) = (
        from_lists(sample[name].combine_chunks()) for name in ("features", "tags")
    )
    return SpanTagger().fit(features.reshape(-1, FEATURES_PER_WORD).T, tags, bounds)


def _tag(
    texts: pa.Array, tagger: SpanTagger
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Return each text's spans, evidence (the highest marginal if it has no spans) and word count."""
    words = Words(texts, str.isalnum)
    is_first_word = words.opens_text()
    marginals = tagger.marginals(word_features(words), is_first_word)
    is_toxic = marginals >= TOXICITY_THRESHOLD
    continues_span = is_toxic & np.roll(is_toxic, 1) & ~is_first_word
    first = np.flatnonzero(is_toxic & ~continues_span)
    last = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    spans = _build_spans(
        words, first, last, probability=np.maximum.reduceat(marginals, first)
    )

    span_marginal_sums = reduce_rows(np.add, marginals * is_toxic, words.bounds)
    evidence = np.maximum(
        span_marginal_sums, reduce_rows(np.maximum, marginals, words.bounds)
    )
    return spans, evidence, np.diff(words.bounds)


def _document_features(evidence: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(evidence)),
            np.log(np.maximum(evidence, 1e-9)),
            np.log1p(word_counts),
        ]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def train_toxicity_model(
    annotated_docs: DataFrame, max_windows: int = 40_000, max_documents: int = 100_000
) -> ToxicityModel:
    """Fit a tagger (see `train_tagger`) and then a document classifier on `text`, `spans` and `toxic`.

    The classifier learns how much evidence implies a toxic label from at most `max_documents` with detected spans.
    """
    tagger = train_tagger(annotated_docs, max_windows)

    def compute_stats(texts: pa.Array) -> pa.Array:
        _, evidence, word_counts = _tag(texts, tagger)
        return to_structs(evidence=evidence, words=word_counts)

    doc_stats = with_struct_fields(
        annotated_docs.dropna(subset="toxic"),
        map_texts("text", compute_stats, "evidence double, words bigint"),
    )
    with_spans = doc_stats.where(F.col("evidence") >= TOXICITY_THRESHOLD).withColumn(
        "lot", F.xxhash64("text")
    )
    sample = with_spans.select(
        "lot", F.col("toxic").cast("int"), "evidence", "words"
    ).orderBy("lot", "toxic")
    _, labels, *stats = (
        column.to_numpy() for column in sample.limit(max_documents).toArrow().columns
    )
    features = _document_features(*stats)

    # Damped Newton's method on the log-likelihood with a Gaussian prior.
    weights = prior = np.array(_PRIOR_DOCUMENT_WEIGHTS)
    for _ in range(100):
        probabilities = _logistic(features @ weights)
        gradient = features.T @ (labels - probabilities) - _PRIOR_STRENGTH * (
            weights - prior
        )
        neg_hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(neg_hessian, gradient)
        weights = weights + step / max(2, 2 * np.abs(step).max())
    intercept, evidence_weight, length_weight = weights.tolist()
    if length_weight > 0:
        # Extra non-toxic words must not raise the score, so fold this weight into the intercept at the median length.
        intercept = intercept + length_weight * float(np.median(features[:, 2]))
        length_weight = 0.0
    return ToxicityModel(tagger, (intercept, evidence_weight, length_weight))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level `score` from 0 to 1 and `toxic_spans`, without a shuffle.

    A span is a run of words with marginals of at least 0.5. It has a `start` and exclusive `end` in code points, and
    its highest marginal as `probability`. A text with no spans scores its highest marginal; null texts and texts
    with no words score 0. Identical texts get identical results regardless of other columns.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        spans, evidence, word_counts = _tag(texts, model.tagger)
        probabilities = _logistic(
            _document_features(evidence, word_counts) @ model.document_weights
        )
        return to_structs(
            score=np.where(evidence >= TOXICITY_THRESHOLD, probabilities, evidence),
            toxic_spans=spans,
        )

    result_schema = "score double, toxic_spans array<struct<start: bigint, end: bigint, probability: double>>"
    return with_struct_fields(docs, map_texts("text", score_batch, result_schema))
