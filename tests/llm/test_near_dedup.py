"""Tests for weighted MinHash deduplication, checked against brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodgeline.llm.near_dedup import (
    NearDuplicateRule,
    drop_near_duplicates,
    near_duplicate_classes,
)
from lodgeline.llm.shingles import MIN_COMMON_DOCUMENTS, WeightedMinHash, fit_tf_idf
from lodgeline.llm.tiles import compare_in_tiles
from tests.comparing import assert_same_rows
from tests.llm.building import (
    assert_conflicting_columns_unchanged,
    make_documents_df,
    prose,
    find_connected_components,
    with_conflicting_columns,
    generate_words,
)


def replace_random_words(words: list[str], num_edits: int, seed: int) -> list[str]:
    edit_indices = set(random.Random(seed).sample(range(len(words)), num_edits))
    return [
        f"edit{seed}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def generate_near_duplicate_texts() -> list[str]:
    """Generate variants around the similarity threshold, an edit chain, and templated, repetitive and unrelated texts."""
    variants = [
        replace_random_words(generate_words(1, 150), seed % 6, seed)
        for seed in range(90)
    ]
    edit_chain = itertools.accumulate(
        range(100, 112),
        lambda words, seed: replace_random_words(words, 3, seed),
        initial=generate_words(2, 200),
    )
    templated = [
        generate_words(3, 80) + generate_words(seed, 15) for seed in range(200, 240)
    ]
    repetitive = [generate_words(4, 20) * repeats for repeats in (10, 11, 30)]
    return [
        " ".join(words) for words in (*variants, *edit_chain, *templated, *repetitive)
    ] + [prose(s, 40) for s in range(5, 50)]


def compute_reference_tf_idf(texts: list[str]) -> list[dict]:
    shingle_counts = [
        Counter(zip(*[text.lower().split()[offset:] for offset in range(5)]))
        for text in texts
    ]
    doc_freqs = Counter(shingle for shingles in shingle_counts for shingle in shingles)
    idf = {
        shingle: 1 + math.log(len(texts) / max(doc_freq, MIN_COMMON_DOCUMENTS))
        for shingle, doc_freq in doc_freqs.items()
    }
    return [
        {shingle: count * idf[shingle] for shingle, count in shingles.items()}
        for shingles in shingle_counts
    ]


def weighted_jaccard_similarity(left: dict, right: dict) -> float:
    intersection = sum(
        min(weight, right.get(shingle, 0)) for shingle, weight in left.items()
    )
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


@pytest.mark.parametrize("crowded", [False, True])
def test_duplicate_classes_match_brute_force(request, spark, crowded):
    if crowded:
        request.getfixturevalue("as_if_large")
    texts = generate_near_duplicate_texts()
    vectors = compute_reference_tf_idf(texts)
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (left, right)
        for left, right in pairs
        if weighted_jaccard_similarity(vectors[left], vectors[right]) >= 0.8
    ]
    class_ids = find_connected_components(range(len(texts)), edges)
    class_sizes = Counter(class_ids.values())
    assert 20 < max(class_sizes.values()) < 90

    rule = NearDuplicateRule(block_texts=8) if crowded else NearDuplicateRule()
    expected = [
        (doc_id, class_id, class_sizes[class_id], doc_id == class_id)
        for doc_id, class_id in class_ids.items()
    ]
    assert_same_rows(
        near_duplicate_classes(make_documents_df(spark, enumerate(texts)), rule),
        expected,
    )


def test_tf_idf_weights_use_exact_document_frequencies(spark):
    texts = generate_near_duplicate_texts()
    _, weights, offsets = fit_tf_idf(
        make_documents_df(spark, enumerate(texts)), 5, 0.01
    ).vectors(pa.array(texts))
    default_idf = 1 + math.log(len(texts) / MIN_COMMON_DOCUMENTS)
    for vector, (start, end) in zip(
        compute_reference_tf_idf(texts), itertools.pairwise(offsets)
    ):
        assert sorted(weights[start:end] * default_idf) == pytest.approx(
            sorted(vector.values())
        )


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(2)
    min_hash = WeightedMinHash()
    collision_rates = []
    similarities = []
    for _ in range(60):
        shingles = np.sort(rng.integers(-(2**63), 2**63, 100))
        weights = rng.choice([0.3, 1.0, 1.0, 2.0, 7.0], (2, 100))
        left_signature, right_signature = min_hash.samples(
            np.tile(shingles, 2), weights.ravel(), np.array([0, 100, 200])
        )
        collision_rates.append(np.mean(left_signature == right_signature))
        similarities.append(weights.min(axis=0).sum() / weights.max(axis=0).sum())
    assert np.mean(collision_rates) == pytest.approx(np.mean(similarities), abs=0.02)


def test_keeps_one_row_per_class_for_edge_cases(spark):
    long_words = generate_words(7, 100_000)
    short_words = generate_words(8, 13)
    texts = [
        None,
        "",
        " \n",
        "Two  words",
        "two words",
        "two others",
        " ".join(long_words),
        " ".join(replace_random_words(long_words, 50, 1)),
    ]
    threshold_rows = [
        (10, " ".join(short_words)),
        (11, " ".join([*short_words[:-1], "changed"])),
    ]
    rows = [
        *enumerate(texts),
        *threshold_rows,
        *[(20, "repeated")] * 3,
        (20, "same id"),
        (None, "no id"),
    ]
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [0, 3, 5, 6, 10, 20, 20, None]
    )
    assert_conflicting_columns_unchanged(deduplicated_rows)


def test_tiles_are_bounded_and_compare_each_pair_once_except_within_core(spark):
    nodes_df = spark.range(60).toDF("node")
    members_df = nodes_df.withColumns(
        {"group": F.lit(1), "in_core": nodes_df.node < 25, "load": F.lit(0.1)}
    )

    def list_pairs(tile):
        node_pairs = tile.rows["node"].to_numpy()[np.argwhere(tile.due_pairs())]
        return pa.table(
            {
                "low": node_pairs.min(axis=1),
                "high": node_pairs.max(axis=1),
                "rows": np.full(len(node_pairs), len(tile.rows)),
            }
        )

    compared_pairs = compare_in_tiles(
        members_df, nodes_df, list_pairs, "low long, high long, rows long"
    ).collect()
    assert sorted(row[:2] for row in compared_pairs) == [
        pair for pair in itertools.combinations(range(60), 2) if pair[1] >= 25
    ]
    assert max(row.rows for row in compared_pairs) < 35
