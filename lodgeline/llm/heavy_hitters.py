"""Detect skewed keys that would overload a task, so their rows can be processed without a shuffle.

Each task builds a Misra-Gries summary of its keys. The summaries are merged, and the few candidate heavy hitters
are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.operators.skew import shuffle_parallelism
from lodgeline.storage.scratch import materialize


class Counters:
    """Approximate per-key counts, each underestimating the true count by at most `lowered_by`."""

    def __init__(self) -> None:
        self.keys = self.counts = np.empty(0, np.int64)
        self.seen = self.lowered_by = 0

    def add(self, keys: np.ndarray) -> None:
        """Increment the counter for each occurrence of a key."""
        batch_keys, counts = np.unique(keys, return_counts=True)
        merged = np.concatenate([self.keys, batch_keys])
        order = np.argsort(merged, kind="stable")
        self.keys, start_indices = np.unique(merged[order], return_index=True)
        self.counts = np.add.reduceat(
            np.concatenate([self.counts, counts])[order], start_indices
        )
        self.seen += len(keys)

    def lower(self, amount: int) -> None:
        """Decrement all counters by `amount` and evict those that reach zero."""
        keep_mask = self.counts > amount
        self.keys, self.counts = self.keys[keep_mask], self.counts[keep_mask] - amount
        self.lowered_by += amount

    def shrink_to(self, capacity: int) -> None:
        """Apply the Misra-Gries decrement. Each unit of error discards more than `capacity` key occurrences."""
        if len(self.counts) > capacity:
            self.lower(int(np.partition(self.counts, -capacity - 1)[-capacity - 1]))

    def as_batch(self) -> pa.RecordBatch:
        """Return the counters as a record batch with `key` and `count` columns."""
        return pa.record_batch({"key": self.keys, "count": self.counts})


def _heavy_hitter_candidates(hashed_keys: DataFrame, k: int) -> DataFrame:
    """Return at most `k` keys, including every key that accounts for more than 2 / `k` of the rows.

    The merged summaries undercount each key by at most 1 / `k` of the rows. Such a key therefore has an estimated
    frequency above 1 / `k`, which fewer than `k` keys can have.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = Counters()
        for batch in batches:
            counters.add(batch.column(0).to_numpy())
            counters.shrink_to(k)
        counters.lower(counters.seen // k - counters.lowered_by)
        yield counters.as_batch()

    totals = (
        hashed_keys.mapInArrow(summarize, "key bigint, count bigint")
        .groupBy("key")
        .agg(F.sum("count").alias("n"))
    )
    return (
        totals.orderBy(F.desc("n"), "key")
        .limit(k)
        .select(F.col("key").alias("candidate_hash"))
    )


def find_heavy_hitters(
    rows: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the keys and exact `measures` of groups larger than a quarter of an average shuffle partition.

    There are always fewer than four such groups per partition on average, so the result is safe to broadcast.
    `rows` is scanned three times and should be materialized.
    """
    max_groups = 4 * shuffle_parallelism(rows.sparkSession)
    key_hash = F.xxhash64(*keys)
    candidates = _heavy_hitter_candidates(rows.select(key_hash), 2 * max_groups)
    aggregated = (
        rows.join(
            F.broadcast(candidates), key_hash == F.col("candidate_hash"), "left_semi"
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("group_rows"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
    )
    skewed = aggregated.where(F.col("group_rows") > max(rows.count() / max_groups, 1))
    return materialize(skewed.drop("group_rows"), "heavy-groups")


def with_group_measures(
    rows: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Add group-level aggregates to each row of a materialized table. Keys must be non-null.

    Skewed groups get their aggregates from a broadcast join. Only the remaining rows are shuffled.
    """
    skewed = F.broadcast(find_heavy_hitters(rows, keys, **measures))
    windowed = {
        name: measure.over(Window.partitionBy(*keys))
        for name, measure in measures.items()
    }
    return (
        rows.join(skewed, list(keys), "left_anti")
        .withColumns(windowed)
        .unionByName(rows.join(skewed, list(keys)))
    )
