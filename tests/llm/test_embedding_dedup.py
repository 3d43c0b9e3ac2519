"""Tests for embedding deduplication with spherical-cap filters, checked against brute-force cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lodgeline.llm.cap_filters import ProductCode, design_filters, normalize_rows
from lodgeline.llm.embedding_dedup import link_embeddings
from lodgeline.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.building import find_connected_components, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def generate_clustered_vectors() -> np.ndarray:
    """Generate exact duplicates, a dense cluster with outliers, a chain along an arc and unrelated vectors."""
    rng = np.random.default_rng(4)
    centroids = normalize_rows(rng.normal(size=(204, 32)))
    cluster = centroids[0] + rng.normal(size=(120, 32)) * rng.choice(
        [0.01, 0.02, 0.05], (120, 1)
    )
    angles = np.arange(12)[:, None] * 0.22
    arc = np.cos(angles) * centroids[1] + np.sin(angles) * centroids[2]
    vectors = np.vstack(
        [
            cluster * 3,
            cluster[:5],
            cluster[:5],
            arc,
            np.tile(centroids[3], (50, 1)),
            centroids[4:],
        ]
    )
    return rng.permutation(vectors).astype(np.float32)


@pytest.mark.parametrize("crowded", [False, True])
def test_links_and_components_match_brute_force(request, spark, crowded):
    if crowded:
        request.getfixturevalue("as_if_large")
    vectors = generate_clustered_vectors()
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, component_id, vec_id == component_id)
        for vec_id, component_id in component_ids.items()
    ]
    embeddings_df = create_small_dataframe(
        spark, list(enumerate(vectors.tolist())), SCHEMA
    ).repartition(3)
    if crowded:
        assert_same_rows(
            link_embeddings(embeddings_df, recall=1 - 1e-8, block_rows=16), expected
        )
    else:
        # Over a thousand of these pairs are barely above the threshold, so the default recall may miss one or two.
        actual = sorted(link_embeddings(embeddings_df).collect())
        missed_links = [
            expected_row[1] - row.n_links
            for row, expected_row in zip(actual, expected, strict=True)
        ]
        assert min(missed_links) == 0 and sum(missed_links) <= 0.001 * sum(
            expected_row[1] for expected_row in expected
        )
        assert [row[2:] for row in actual] == [
            expected_row[2:] for expected_row in expected
        ]


def test_invalid_vectors_have_no_links_and_duplicate_rows_are_counted(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38, 1e37]),
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_small_dataframe(
            spark, [*enumerate(invalid_vectors), *valid_rows], SCHEMA
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22, 23)
    ]
    assert_same_rows(
        link_embeddings(embeddings_df),
        [*singletons, (20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False)],
    )


def test_list_decoding_finds_all_codewords_above_threshold():
    code = ProductCode(30, 3, 20, seed=0)
    vectors = normalize_rows(np.random.default_rng(5).normal(size=(50, 30)))
    row_indices, codeword_ids = code.decode(vectors, height=2.5)
    for row_index, (first, second, third) in enumerate(
        code.part_scores(vectors).transpose(1, 0, 2).astype(float)
    ):
        scores = np.add.outer(np.add.outer(first, second), third).ravel()
        assert set(codeword_ids[row_indices == row_index]) == set(
            np.argsort(-scores)[: max(np.sum(scores >= 2.5), 8)]
        )


@pytest.mark.parametrize("vector_count", [1000, 10**8])
def test_filter_recall_at_threshold_holds_across_dataset_sizes(vector_count):
    filters = design_filters(vector_count, 64, threshold=0.95, recall=0.999)
    planes = np.linalg.qr(np.random.default_rng(6).normal(size=(1000, 64, 2))).Q
    paired_vectors = planes[:, :, 0], planes @ [0.95, math.sqrt(1 - 0.95**2)]
    filter_hashes = [
        np.split(hashes, offsets[1:-1])
        for hashes, offsets in map(filters.passed_by, paired_vectors)
    ]
    assert (
        np.mean([bool(set(left) & set(right)) for left, right in zip(*filter_hashes)])
        >= 0.99
    )
