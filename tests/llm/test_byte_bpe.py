"""Tests that byte-level BPE encoding by tree reduction matches whole-text encoding with tiktoken."""

from __future__ import annotations

import base64
import hashlib
from functools import cache

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgeline.llm import queries
from lodgeline.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decoded_bytes, encode_texts
from lodgeline.llm.vocabularies import tokenizer_file
from tests.comparing import assert_same_rows
from tests.llm.building import (
    assert_conflicting_columns_unchanged,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [*"as1.'= \n\t\x1c\x85\xa0é́中🙂\U000e0080"]
FRAGMENTS += ["'ll", "'re", "the", "0000", "aaaa", "    ", "\n\n\n", "===="]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join) | st.text()


@cache
def whole_text_encoding(name: str = queries.BYTE_RANKS) -> tiktoken.Encoding:
    pairs = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def tree_encoding(leaf_size: int, name: str = queries.BYTE_RANKS) -> ByteBpe:
    return ByteBpe(tokenizer_file(name), leaf_size)


@pytest.mark.parametrize(
    ("leaf_size", "name"), [(1, queries.BYTE_RANKS), (9, "byte_bpe_multi_50k.tiktoken")]
)
@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(leaf_size, name, text):
    token_ids = tree_encoding(leaf_size, name).encode(text)
    assert token_ids == whole_text_encoding(name).encode_ordinary(text)
    assert tree_encoding(leaf_size, name).decode(token_ids) == text.encode()


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS, TEXTS, TEXTS)
def test_join_is_associative(first, second, third):
    encode = whole_text_encoding().encode_ordinary
    join = tree_encoding(1).join
    a = encode(first)
    b = encode(second)
    c = encode(third)
    assert join(join(a, b), c) == join(a, join(b, c)) == encode(first + second + third)


@pytest.mark.parametrize(
    "unit",
    ["a", "ab", " ", "\n", "7", "=", "'s", "' ", "中文", prose(1, 40).replace(" ", "")],
)
def test_encodes_long_repeated_patterns(unit):
    text = "x" + unit * (9001 // len(unit)) + "y"
    assert tree_encoding(100).encode(text) == whole_text_encoding().encode_ordinary(
        text
    )


def test_merges_long_text_segments_across_tasks(spark, as_if_large):
    long_text = prose(2, 5000) + "\n🙂" * 300
    rows = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (4, long_text),
        (4, long_text),
        (None, long_text[:701]),
        (5, long_text[:700]),
    ]
    bpe = ByteBpe(tokenizer_file(queries.BYTE_RANKS))
    encoded_df = encode_texts(
        with_conflicting_columns(make_documents_df(spark, rows)),
        bpe,
        segment_characters=700,
    )
    result = encoded_df.withColumn("decoded", decoded_bytes("token_ids", bpe)).collect()
    assert_same_rows([row[:2] for row in result], rows)
    assert all(
        row.token_ids == whole_text_encoding().encode_ordinary(row.text or "")
        for row in result
    )
    assert all(row.decoded == (row.text or "").encode() for row in result)
    assert_conflicting_columns_unchanged(result)


def test_sample_documents_round_trip(spark, sample_dir):
    def compute_token_count_and_digests(text: str) -> tuple:
        token_ids = whole_text_encoding().encode_ordinary(text)
        return len(token_ids), *[
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        ]

    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    assert_same_rows(
        queries.byte_bpe_round_trip(spark, sample_dir),
        [(row.doc_id, *compute_token_count_and_digests(row.text)) for row in docs],
    )
