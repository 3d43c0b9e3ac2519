"""Exact pairwise comparison within candidate groups, using bounded-size tasks and without a row per pair.

Each group is split into blocks, and a tile holds one or two blocks. Most groups fit in a single small tile. A large
group may have a core, whose members are already known to be in the same cluster. Core blocks are never compared with
each other, so the cost for a group of very close duplicates is linear rather than quadratic in its size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.operators.joins import join_lookup
from lodgeline.storage.scratch import materialize


@dataclass(frozen=True)
class Tile:
    """A batch of rows to compare. Row `i` is compared with every row from `first_partner[i]` onward."""

    rows: pa.RecordBatch
    first_partner: np.ndarray

    def due_pairs(self) -> np.ndarray:
        """Return a square boolean mask of the pairs to compare."""
        return np.arange(len(self.rows)) >= self.first_partner[:, None]


def merge_classes(labels: np.ndarray, row: int, neighbors: np.ndarray) -> None:
    """Merge the clusters of `row` and its `neighbors` in place. A cluster's label is its lowest row index."""
    is_merged = np.zeros(len(labels), bool)
    is_merged[labels[row]] = is_merged[labels[neighbors]] = True
    labels[is_merged[labels]] = is_merged.argmax()


def _build_tile(table: pa.Table) -> Tile:
    (batch,) = table.sort_by("in_second_block").combine_chunks().to_batches()
    in_second_block = batch["in_second_block"].to_numpy(zero_copy_only=False)
    if batch["first_block"][0] == batch["second_block"][0]:
        return Tile(batch, np.arange(len(batch)) + 1)
    return Tile(
        batch, np.where(in_second_block, len(batch), np.count_nonzero(~in_second_block))
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Return one row per member and tile it belongs to. Core blocks are numbered after the non-core blocks."""
    in_core, non_core_blocks, core_blocks, block, partner = map(
        F.col, ["in_core", "loose_blocks", "core_blocks", "block", "partner"]
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.least("load", F.lit(1.0))).otherwise(0))
        )

    sizes = members.groupBy("group").agg(
        count_blocks(~in_core).alias("loose_blocks"),
        count_blocks(in_core).alias("core_blocks"),
    )
    large_groups = materialize(
        sizes.where((non_core_blocks > 1) | (core_blocks > 0)), "crowded-groups"
    )
    node_hash = F.xxhash64("node")
    return (
        join_lookup(members, large_groups, ["group"], "left")
        .fillna({"loose_blocks": 1, "core_blocks": 0})
        .where(non_core_blocks > 0)
        .withColumn(
            "block",
            F.when(in_core, non_core_blocks + F.pmod(node_hash, core_blocks)).otherwise(
                F.pmod(node_hash, non_core_blocks)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_core, non_core_blocks).otherwise(
                        non_core_blocks + core_blocks
                    )
                    - 1,
                )
            ),
        )
        .select(
            "group",
            "node",
            F.least(block, partner).alias("first_block"),
            F.greatest(block, partner).alias("second_block"),
            (block > partner).alias("in_second_block"),
        )
    )


def compare_in_tiles(
    members: DataFrame,
    nodes: DataFrame,
    compare: Callable[[Tile], pa.Table],
    result_schema: str,
) -> DataFrame:
    """Apply `compare` to every tile. Each pair in a group is compared exactly once, unless both are in its core.

    `members` has `group`, `node`, `in_core` and `load`, the fraction of a block that the node occupies. `nodes` has
    one row per `node`, with the columns that `compare` reads.
    """
    tiles = (
        _assign_tiles(members)
        .join(nodes, "node")
        .groupBy("group", "first_block", "second_block")
    )

    def compare_tile(table: pa.Table) -> pa.Table:
        return compare(_build_tile(table))

    return tiles.applyInArrow(compare_tile, result_schema)
