"""Detect the few duplicate application numbers so that unique records can take a fast path.

Application numbers are compared by 64-bit hash to reduce shuffle size. A hash collision only sends a unique
record through the slower duplicate-handling path, so results remain exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.operators.joins import is_broadcastable, join_lookup, prefilter
from lodgeline.storage.scratch import materialize

_HASH = "number_hash"


def _with_hash(df: DataFrame) -> DataFrame:
    return df.withColumn(_HASH, F.xxhash64("application_number"))


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    counts = _with_hash(df).groupBy(_HASH).count()
    return materialize(
        counts.where(F.col("count") > 1).select(_HASH), "repeated-numbers"
    )


def with_duplicate_flag(df: DataFrame) -> DataFrame:
    """Add a `maybe_repeated` flag, which is false only if the row's application number is unique."""
    duplicate_flags = _find_duplicate_hashes(df).withColumn(
        "maybe_repeated", F.lit(True)
    )
    return (
        join_lookup(_with_hash(df), duplicate_flags, [_HASH], "left")
        .drop(_HASH)
        .fillna(False, ["maybe_repeated"])
    )


def filter_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Keep all rows with a duplicate application number (nulls compare equal). Drop others only when it is cheap."""
    if is_broadcastable(df):
        return df
    return prefilter(_with_hash(df), _find_duplicate_hashes(df), _HASH).drop(_HASH)
