"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length.

Chunks are counted by length, and `PackingPlan` bin-packs the histogram using dominance reduction followed by best
fit. Each chunk is assigned a slot in the plan by its rank among chunks of the same length. The whole corpus is thus
a single bin-packing problem, and no capacity is wasted at partition boundaries.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, readable with `numpy.frombuffer`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.llm.arrays import offsets_from_lengths, from_lists, concat_ranges
from lodgeline.llm.columns import iter_slices, text_or_empty
from lodgeline.llm.packing_plan import PackingPlan, Placement
from lodgeline.llm.vocabularies import TextEncoder
from lodgeline.sources.tables import create_small_dataframe
from lodgeline.storage.scratch import materialize

DEFAULT_CAPACITY = 2048

# Larger batches re-encode fewer repeated words but use more memory.
_ENCODE_BYTES = 3 << 20
# Chunks of the same length are salted into slices for ranking. There are at most this many, plus one per length.
_MAX_SLICES = 1 << 16
_MIN_SLICE_ROWS = 128


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = DEFAULT_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents into rows of `doc_id`, `piece` (0-based), `start` (token offset), `length` and `token_ids`.

    `end_id` is appended to each document, so null or empty text yields a single one-token chunk. Every chunk except a
    document's last has `capacity` tokens. Each row is a separate document regardless of id; other columns are ignored.
    """
    encoder = TextEncoder(tokenizer_path)

    def build_chunks(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        token_ids, offsets = from_lists(encoder.encode(texts))
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), counts)
        chunk_indices = concat_ranges(np.zeros_like(counts), counts)
        lengths = np.minimum(
            doc_lengths[doc_indices] - chunk_indices * capacity, capacity
        )
        buffers = [
            None,
            pa.py_buffer(
                (offsets_from_lengths(lengths) * token_ids.itemsize).astype(np.int32)
            ),
            pa.py_buffer(token_ids),
        ]
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": lengths,
                "token_ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_slices(batch["text"], _ENCODE_BYTES):
                yield build_chunks(
                    batch["doc_id"][row_offset : row_offset + len(texts)], texts
                )
                row_offset += len(texts)

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty("text").alias("text"),
    )
    return texts.mapInArrow(
        chunk_partition,
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
    )


def _rank_within_length(chunks: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Add a 0-based `rank` among chunks of the same length, salting the window to handle skewed lengths."""
    rows_per_slice = max(_MIN_SLICE_ROWS, sum(length_counts.values()) / _MAX_SLICES)
    slice_counts = [
        (length, math.ceil(count / rows_per_slice))
        for length, count in length_counts.items()
    ]
    slice_counts = create_small_dataframe(
        chunks.sparkSession, slice_counts, "length bigint, slices bigint"
    )
    salted_chunks = chunks.join(F.broadcast(slice_counts), "length").withColumn(
        "slice", F.pmod(F.xxhash64("row"), "slices")
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    slice_offsets = (
        salted_chunks.groupBy("length", "slice")
        .count()
        .select("length", "slice", preceding_count.alias("earlier"))
    )
    rank_in_slice = (
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("row")) - 1
    )
    return salted_chunks.join(
        F.broadcast(slice_offsets), ["length", "slice"]
    ).withColumn("rank", F.col("earlier") + rank_in_slice)


def pack_chunks(chunks: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence. `length` must be between 1 and `capacity`.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length, including duplicate rows, fill
    that length's slots in arbitrary order. The size of collected and broadcast data is bounded by `capacity`.
    """
    input_columns = F.struct("*").alias("own")
    length = F.col("length").cast("bigint").alias("length")
    row_id = F.monotonically_increasing_id().alias("row")
    staged_chunks = materialize(
        chunks.drop("sequence_id", "offset").select(input_columns, length, row_id),
        "pieces",
    )
    length_counts = dict(staged_chunks.groupBy("length").count().collect())
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_small_dataframe(
        chunks.sparkSession, PackingPlan(length_counts, capacity).placements, schema
    )

    slot = F.col("rank") - F.col("first_rank")
    chunks_per_sequence = F.col("each")
    assigned_chunks = (
        _rank_within_length(staged_chunks, length_counts)
        .join(F.broadcast(plan), "length")
        .where(slot.between(0, chunks_per_sequence * plan.sequences - 1))
    )
    return assigned_chunks.select(
        "own.*",
        (
            F.col("first_sequence") + F.call_function("div", slot, chunks_per_sequence)
        ).alias("sequence_id"),
        (F.col("offset") + slot % chunks_per_sequence * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate `token_ids` per `sequence_id`, keeping the chunks' `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids",
                F.lit(b""),
                lambda acc, token_ids: F.concat(acc, token_ids),
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
