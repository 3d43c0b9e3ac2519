"""Byte-level BPE as a monoid: a text is encoded by merging the encodings of its two halves.

A merge re-encodes a window around the split point and expands it until both window boundaries are provably stable.
There are two kinds of boundary:

- A hard boundary lies between two characters that the split pattern always separates. No BPE merge crosses it.
- A soft boundary lies well inside a run of one character class, where the pattern can't split. It is stable if the
  window's outermost token is unchanged. This holds because a token sequence is the encoding of its bytes if and
  only if each adjacent pair is, and every pair then appears in the left, right or window encoding.

The merge is therefore exact and associative. Each task tree-reduces whole texts; for a very long text, the upper
levels of the tree merge segments encoded by several tasks.
"""

from __future__ import annotations

import base64
import math
import operator
import unicodedata
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.arrays import to_structs
from lodgeline.llm.columns import (
    map_texts,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from lodgeline.operators.joins import join_lookup
from lodgeline.storage.scratch import materialize

# Pre-tokenization pattern for GPT-2 and related vocabularies. The boundary rules below assume this pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern never needs more context than the length of its longest contraction.
_CONTEXT_CHARACTERS = 3
_CONTEXT_TOKENS = 4 * _CONTEXT_CHARACTERS
_CONTROL_SPACES = "\t\n\v\f\r\x85"


def _character_class(character: str) -> str | None:
    """Return `L` (letter), `N` (number), `Z` (whitespace) or `other`; None if unassigned in this Unicode version."""
    category = "Z" if character in _CONTROL_SPACES else unicodedata.category(character)
    if category == "Cn":
        return None
    return category[0] if category[0] in "LNZ" else "other"


def reduce_tree[Part](
    parts: Sequence[Part], combine: Callable[[Part, Part], Part]
) -> Part:
    """Reduce a non-empty sequence in order, using a balanced binary tree."""
    if len(parts) == 1:
        return parts[0]
    middle = len(parts) // 2
    return combine(
        reduce_tree(parts[:middle], combine), reduce_tree(parts[middle:], combine)
    )


class ByteBpe:
    """Tokenizer for a `.tiktoken` ranks file. tiktoken encodes leaves and windows; special tokens are unsupported."""

    def __init__(self, ranks_path: str | Path, leaf_size: int = 1024):
        self._ranks_file = Path(ranks_path).read_bytes()
        self._leaf_size = leaf_size

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        fields = self._ranks_file.split()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2])
        }
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def _leaves(self, items: Sequence) -> list:
        """Split a sequence into chunks of nearly equal size. Empty input yields one empty chunk."""
        count = max(math.ceil(len(items) / self._leaf_size), 1)
        return [
            items[len(items) * index // count : len(items) * (index + 1) // count]
            for index in range(count)
        ]

    def encode(self, text: str) -> list[int]:
        """Encode text as token IDs."""
        return reduce_tree(
            [self._encoding.encode_ordinary(leaf) for leaf in self._leaves(text)],
            self.join,
        )

    def decode(self, ids: list[int]) -> bytes:
        """Decode token IDs to bytes. Raises `KeyError` for an ID that is not in the vocabulary."""
        return reduce_tree(
            [self._encoding.decode_bytes(leaf) for leaf in self._leaves(ids)],
            operator.add,
        )

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Merge the encodings of two texts into the encoding of their concatenation."""
        radius = 1
        while True:
            start, is_hard_start = self._edge(left, max(len(left) - radius, 0), -1)
            end, is_hard_end = self._edge(right, min(radius, len(right)), 1)
            window = self._encoding.encode_ordinary(
                self._encoding.decode_bytes(left[start:] + right[:end]).decode()
            )
            if (is_hard_start or window[0] == left[start]) and (
                is_hard_end or window[-1] == right[end - 1]
            ):
                return left[:start] + window + right[end:]
            radius = 2 * max(len(left) - start, end)

    def _edge(self, ids: list[int], position: int, step: int) -> tuple[int, bool]:
        """Scan from `position` to the first boundary and return `(position, is_hard)`. Both text ends are hard."""
        while 0 < position < len(ids):
            next_bytes = self._encoding.decode_bytes(
                ids[position : position + _CONTEXT_TOKENS]
            )
            is_continuation_byte = next_bytes[0] & 0xC0 == 0x80
            if not is_continuation_byte:
                prev_bytes = self._encoding.decode_bytes(
                    ids[max(position - _CONTEXT_TOKENS, 0) : position]
                )
                before = prev_bytes.decode(errors="ignore")[-_CONTEXT_CHARACTERS:]
                after = next_bytes.decode(errors="ignore")[:_CONTEXT_CHARACTERS]
                prev_class = _character_class(before[-1])
                next_class = _character_class(after[0])
                if prev_class and next_class:
                    may_be_contraction = before[-1] == "'" and next_class == "L"
                    if prev_class not in (next_class, "Z") and not may_be_contraction:
                        return position, True
                    if [*map(_character_class, before + after)] == [prev_class] * (
                        2 * _CONTEXT_CHARACTERS
                    ):
                        return position, False
            position += step
        return position, True


def _encode_column(text: Column | str, bpe: ByteBpe) -> Column:
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [np.array(bpe.encode(text), np.int32) for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    return map_texts(text, encode, "array<int>")


def _encode_distributed(
    texts: DataFrame, bpe: ByteBpe, segment_characters: int
) -> DataFrame:
    """Encode (`key`, `text`) rows as (`key`, `ids`), distributing each text's segments across the cluster."""

    @F.arrow_udf("array<int>")
    def merge_segments(rows: pa.Array) -> pa.Array:
        merged = [
            np.array(reduce_tree(segments.as_py(), bpe.join), np.int32)
            for segments in rows
        ]
        return pa.array(merged, pa.list_(pa.int32()))

    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{segment_characters}}}"), 0)
    segments = texts.select(
        "key", F.posexplode(chunks).alias("index", "text")
    ).dropDuplicates(["key", "index"])
    encoded = segments.select(
        "key",
        F.struct("index", _encode_column("text", bpe).alias("ids")).alias("segment"),
    )
    grouped = encoded.groupBy("key").agg(
        F.sort_array(F.collect_list("segment")).alias("segments")
    )
    return materialize(
        grouped.select("key", merge_segments("segments.ids").alias("ids")),
        "long-encodings",
    )


def _decode_rows(rows: pa.Array, bpe: ByteBpe) -> pa.Array:
    return pa.array(
        [bpe.decode(ids.values.to_numpy().tolist()) for ids in rows], pa.binary()
    )


def encode_texts(
    docs: DataFrame,
    bpe: ByteBpe,
    round_trip: bool = False,
    segment_characters: int = 1 << 16,
) -> DataFrame:
    """Add `token_ids` for each full text. Null or empty text yields no tokens; duplicate rows get the same IDs.

    With `round_trip`, also add a `decoded` column computed in the same Python worker, which uses half the memory
    of a separate `decoded_bytes` call. Only texts longer than `segment_characters` are shuffled.
    """

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def with_decoded_bytes(rows: pa.Array) -> pa.Array:
        return to_structs(token_ids=rows, decoded=_decode_rows(rows, bpe))

    def pack(ids: Column) -> Column:
        return (
            with_decoded_bytes(ids) if round_trip else F.struct(ids.alias("token_ids"))
        )

    text = text_or_empty("text")
    key = unique_column_name(docs, "key")
    ids = unique_column_name(docs, "ids")
    is_long = (F.octet_length(text) > segment_characters) & (
        F.length(text) > segment_characters
    )
    long_docs = docs.where(is_long).withColumn(key, F.sha2(text, 256))
    encodings = _encode_distributed(
        long_docs.select(key, text).toDF("key", "text"), bpe, segment_characters
    )
    long_docs = with_struct_fields(
        join_lookup(long_docs, encodings.toDF(key, ids), [key]), pack(F.col(ids))
    )
    return with_struct_fields(
        docs.where(~is_long), pack(_encode_column("text", bpe))
    ).union(long_docs.drop(key, ids))


def decoded_bytes(token_ids: Column | str, bpe: ByteBpe) -> Column:
    """Decode a column of token ID arrays to bytes. A null array decodes to empty bytes."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return _decode_rows(rows, bpe)

    return decode(F.coalesce(token_ids, F.array().cast("array<int>")))
