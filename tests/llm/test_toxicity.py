"""Test the CRF against brute-force enumeration and toxicity scores against held-out labels. Insults are synthetic."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from lodgeline.llm import queries
from lodgeline.llm.crf import SpanTagger
from lodgeline.llm.toxicity import (
    score_toxicity,
    spans_from_labels,
    train_toxicity_model,
)
from lodgeline.sources.tables import create_small_dataframe
from tests.llm.building import (
    assert_conflicting_columns_unchanged,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

FEATURES = np.arange(14).reshape(2, 7)
SEQUENCE_START_MASK = np.array([True, False, False, False, True, True, False])


def make_random_tagger() -> SpanTagger:
    rng = np.random.default_rng(7)
    return SpanTagger(rng.normal(size=14), np.array([-0.5]), rng.normal(size=(2, 2)))


def enumerate_tag_probabilities(tagger: SpanTagger) -> dict[tuple, float]:
    def score_sequence(tags: tuple) -> float:
        path = [
            0,
            *itertools.chain(
                *[
                    (0, tag) if is_start else (tag,)
                    for tag, is_start in zip(tags, SEQUENCE_START_MASK)
                ]
            ),
            0,
        ]
        transition_score = sum(
            tagger.transitions[transition] for transition in itertools.pairwise(path)
        )
        return np.exp(
            transition_score
            + np.dot(tags, tagger.weights[FEATURES].sum(axis=0) + tagger.bias)
        )

    scores = {
        tags: score_sequence(tags)
        for tags in itertools.product([0, 1], repeat=len(SEQUENCE_START_MASK))
    }
    return {tags: score / sum(scores.values()) for tags, score in scores.items()}


def test_marginals_match_brute_force_enumeration():
    tagger = make_random_tagger()
    expected = sum(
        np.array(tags) * probability
        for tags, probability in enumerate_tag_probabilities(tagger).items()
    )
    assert tagger.marginals(FEATURES, SEQUENCE_START_MASK) == pytest.approx(expected)


def test_log_likelihood_gradient_matches_finite_differences():
    tagger = make_random_tagger()
    tags = (0, 1, 1, 0, 1, 0, 1)
    residuals, transition_gradients = tagger.gradient(
        FEATURES, SEQUENCE_START_MASK, np.array(tags)
    )
    baseline = np.log(enumerate_tag_probabilities(tagger)[tags])
    for params, gradients in (
        (tagger.weights, residuals),
        (tagger.transitions, transition_gradients),
    ):
        for index, gradient in np.ndenumerate(gradients):
            params[index] += 1e-6
            assert (
                np.log(enumerate_tag_probabilities(tagger)[tags]) - baseline
            ) / 1e-6 == pytest.approx(gradient, abs=1e-4)
            params[index] -= 1e-6


def test_model_learns_context_from_spans_and_scores_edge_cases(spark):
    def make_example(seed: int) -> tuple:
        prefix = prose(seed, seed % 17) + " "
        phrase = ["rotten turnip", "rotten plank", "boiled turnip"][seed % 3]
        spans = [(len(prefix), len(prefix + phrase))] if seed % 3 == 0 else None
        return f"{prefix}{phrase} {prose(-seed - 1000, 9)}", spans, seed % 3 == 0

    schema = "text string, spans array<struct<start: int, end: int>>, toxic boolean"
    examples = [*map(make_example, range(600)), (None, [(5, 99), None], None)]
    model = train_toxicity_model(create_small_dataframe(spark, examples, schema))
    long_text = prose(1, 200_000)
    texts = [
        "🙂 you ROTTEN turnip!",
        "a boiled turnip, a rotten plank",
        None,
        "",
        "?!",
        long_text,
        f"{long_text} rotten turnip",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (7, texts[0])])
    )
    rows = sorted(
        score_toxicity(docs_df.withColumn("score", docs_df.text), model).collect()
    )

    spans = [
        [row.text[span.start : span.end] for span in row.toxic_spans] for row in rows
    ]
    assert spans == [
        ["ROTTEN turnip"],
        [],
        [],
        [],
        [],
        [],
        ["rotten turnip"],
        ["ROTTEN turnip"],
    ]
    assert [row.score >= 0.5 for row in rows] == [
        bool(doc_spans) for doc_spans in spans
    ]
    assert [row.score for row in rows[2:5]] == [0, 0, 0] and rows[0].score == rows[
        7
    ].score
    assert_conflicting_columns_unchanged(rows)


def test_spans_from_labels_tags_only_insults_despite_near_duplicates(spark):
    rng = random.Random(8)
    insults = [f"zorglub{suffix}" for suffix in "abcdefghijklmnopqrstuvwxyz"]
    toxic_texts = [
        f"{prose(seed, 30)} {rng.choice(insults)} {prose(-seed - 1000, 30)}"
        for seed in range(40)
    ]
    texts = [
        *toxic_texts,
        *[f"{toxic_texts[0]} innocent {seed}" for seed in range(60)],
        *[prose(s, 60) for s in range(100, 400)],
    ]
    labels = [
        *[(doc_id, int(doc_id < 100)) for doc_id in range(400)],
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    tagged_df = spans_from_labels(
        make_documents_df(spark, enumerate(texts)),
        create_small_dataframe(spark, labels, "doc_id long, toxic int"),
    )
    span_texts = [
        row.text[span.start : span.end]
        for row in tagged_df.collect()
        for span in row.spans
    ]
    assert len(span_texts) >= 40 and set(span_texts) <= set(insults)


def test_held_out_accuracy(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    rows = (
        scores_df.where("held_out")
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01
