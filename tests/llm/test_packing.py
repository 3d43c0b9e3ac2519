"""Test packing against the reference tokenizer, optimal packings and naive best-fit decreasing."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgeline.llm import queries
from lodgeline.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from lodgeline.llm.packing_plan import PackingPlan, dominant_set
from lodgeline.llm.vocabularies import TextEncoder, tokenizer_file
from tests.comparing import assert_same_rows
from tests.llm.building import (
    assert_conflicting_columns_unchanged,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


@cache
def encoders(name: str) -> tuple[TextEncoder, Tokenizer]:
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    reference_tokenizer.encode_special_tokens = True
    return TextEncoder(tokenizer_file(name)), reference_tokenizer


def encode_text(text: str | None, name: str = queries.PACKING_TOKENIZER) -> list[int]:
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def compute_min_bins(
    lengths: list[int], capacity: int, free_space: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    candidate_bins = enumerate((*free_space, capacity))
    states = {
        tuple(sorted((*free_space[:i], free - first, *free_space[i + 1 :])))
        for i, free in candidate_bins
    }
    return min(
        compute_min_bins(rest, capacity, state) for state in states if state[0] >= 0
    )


def get_packed_sequences(plan: PackingPlan) -> list[list[int]]:
    sequences = [[] for _ in range(plan.sequences)]
    for placement in plan.placements:
        for sequence in sequences[placement.first_sequence :][: placement.sequences]:
            assert sum(sequence) == placement.offset
            sequence += [placement.length] * placement.each
    return sequences


def assert_contiguous_packing(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(2, 20), min_size=1, max_size=8))
def test_dominant_set_reduction_preserves_optimal_bin_count(lengths):
    if members := dominant_set(np.bincount(lengths, minlength=21), lengths[0]):
        remaining = list((Counter(lengths) - Counter(members)).elements())
        assert len(remaining) + len(members) == len(lengths) and sum(members) <= 20
        assert 1 + compute_min_bins(remaining, 20) == compute_min_bins(lengths, 20)


def test_reduction_handles_singles_pairs_triples_and_large_counts():
    assert dominant_set(np.bincount([11, 5, 4, 4, 3], minlength=21), 11) == (11, 5, 4)
    assert dominant_set(np.bincount([11, 3, 3, 3], minlength=21), 11) is None
    assert PackingPlan({15: 10**12, 5: 10**12, 20: 3}, 20).fixed == 10**12 + 3


@pytest.mark.parametrize("seed", range(20))
def test_packing_after_reduction_matches_naive_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 101), 12), k=300)
    plan = PackingPlan(Counter(lengths), 100)
    sequences = get_packed_sequences(plan)
    assert (
        sorted(sum(sequences, [])) == sorted(lengths)
        and max(map(sum, sequences)) <= 100
    )
    bin_loads = []
    for length in sorted(sum(sequences[plan.fixed :], []), reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= 100), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    assert sorted(map(sum, sequences[plan.fixed :])) == sorted(bin_loads)


FRAGMENTS = [*"aB1.,;'^ \n\t\x0b\x1c\xa0ΣİJ̌é中🙂", "'s", "Word", "<|endoftext|>"]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_by_distinct_words_matches_reference_tokenizer(name, texts):
    assert encoders(name)[0].sees_only_words == (name == queries.PACKING_TOKENIZER)
    assert encoders(name)[0].encode(pa.array(texts)).to_pylist() == [
        encode_text(text, name) for text in texts
    ]


def test_documents_are_chunked_only_when_too_long_and_packed_contiguously(
    spark, tmp_path
):
    texts = [
        None,
        "",
        "a " * 2047,
        "a " * 2048,
        prose(1, 50_000),
        *[prose(seed, 9 * seed) for seed in range(80)],
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for doc_id, text in rows:
        ids = np.array([*encode_text(text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(ids[start:][:2048]),
                    zlib.crc32(ids[start:][:2048]),
                )
            )

    packed = queries.packed_pieces(spark, str(tmp_path)).collect()
    assert_same_rows([row[:5] for row in packed], expected)
    assert (
        assert_contiguous_packing(packed, 2048)
        <= sum(row.length for row in packed) // 2048 + 2
    )


def test_sequences_concatenate_chunk_token_ids_in_order(spark):
    texts = [prose(seed, seed) for seed in range(12)]
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, enumerate(texts)),
        tokenizer_file(queries.PACKING_TOKENIZER),
        64,
    )
    sequences = assemble_sequences(pack_chunks(chunks_df, 64)).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(12)
    )
    for row in sequences:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == sum(
            [[*encode_text(texts[i]), 0] for i in row.doc_ids], []
        )


def test_identical_chunks_are_assigned_distinct_positions(spark):
    length = F.when(F.col("id") < 4000, 3).otherwise(7)
    chunks_df = spark.range(5000).select(
        length.alias("length"), F.lit(1).alias("offset")
    )
    packed = pack_chunks(with_conflicting_columns(chunks_df), 10).collect()
    assert (len(packed), assert_contiguous_packing(packed, 10)) == (5000, 2000)
    assert_conflicting_columns_unchanged(packed)
    with pytest.raises(ValueError, match="from 1 to 5"):
        pack_chunks(chunks_df, 5)
