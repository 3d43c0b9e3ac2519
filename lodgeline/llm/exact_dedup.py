"""Exact deduplication with separate handling of heavy hitters.

Texts are duplicates if they match after ASCII lowercasing, and the row with the largest `doc_id` is kept.
The IDs to keep for frequent digests are broadcast, so duplicates of a very common text are never shuffled.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.llm.columns import map_texts
from lodgeline.llm.heavy_hitters import find_heavy_hitters, with_group_measures
from lodgeline.storage.scratch import materialize


def normalized_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of the UTF-8 text after lowercasing ASCII letters only."""

    def compute_digests(texts: pa.Array) -> pa.Array:
        lowercased = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
        return pa.array(
            [hashlib.sha256(text).digest() for text in lowercased], pa.binary()
        )

    return map_texts(text, compute_digests, "binary")


def _digest_table(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select("doc_id", normalized_digest("text").alias("digest")), "digests"
    )


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `keep_id` (its group's retained ID), `group_size`, `kept` and binary `digest`.

    Null and empty texts form one group. Duplicate rows are all counted and get the same result. A null `doc_id`
    ranks last. No text is shuffled, and other columns are ignored.
    """
    grouped = with_group_measures(
        _digest_table(docs),
        ["digest"],
        keep_id=F.max("doc_id"),
        group_size=F.count("*"),
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return grouped.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the full row with the largest `doc_id` in each duplicate group. Ties are broken arbitrarily."""
    heavy_hitters = find_heavy_hitters(
        _digest_table(docs), ["digest"], keep_id=F.max("doc_id")
    )
    doc_id = F.col("doc.doc_id")
    keep_id = F.col("keep_id")
    candidates = (
        docs.select(
            F.struct("*").alias("doc"), normalized_digest("text").alias("digest")
        )
        .join(F.broadcast(heavy_hitters), "digest", "left")
        .where(keep_id.isNull() | (doc_id == keep_id))
    )
    rank = F.row_number().over(Window.partitionBy("digest").orderBy(doc_id.desc()))
    return candidates.withColumn("rank", rank).where(F.col("rank") == 1).select("doc.*")
