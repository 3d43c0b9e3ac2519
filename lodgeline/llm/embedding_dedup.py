"""Near-duplicate embedding detection using spherical-cap filters, verified by double-precision cosine similarity.

1. Identical vectors are deduplicated into one node, and each node is list-decoded to its matching filters.
2. Nodes within a filter are compared in tiles. Each pair is counted only in its first shared filter.
3. Nodes within half the threshold angle of an oversized filter's centroid form a clique. By the triangle inequality
   they are all linked, so their links are counted without pairwise comparison.

No step emits a row per pair: each tile returns a link count and one connected node for each node.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.arrays import from_lists, to_lists
from lodgeline.llm.cap_filters import CapFilters, design_filters, normalize_rows
from lodgeline.llm.tiles import Tile, compare_in_tiles, merge_classes
from lodgeline.operators.components import connected_components
from lodgeline.operators.joins import broadcast_if_small, join_lookup
from lodgeline.storage.scratch import materialize


def _fingerprint() -> Column:
    """Return a 128-bit hash of the embedding if it is finite and non-zero, otherwise null."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    hashes = [
        F.xxhash64(F.lit(salt), "embedding").alias(salt) for salt in ("high", "low")
    ]
    return F.when(is_valid, F.struct(*hashes)).alias("fingerprint")


def _dot(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _matching_filters(filters: CapFilters) -> Column:
    @F.arrow_udf("array<bigint>")
    def decode(embeddings: pa.Array) -> pa.Array:
        values, offsets = from_lists(embeddings)
        lengths, filter_lists = np.diff(offsets), []
        for length in np.unique(lengths):
            vectors = values[offsets[:-1][lengths == length, None] + np.arange(length)]
            filter_lists.append(to_lists(*filters.passed_by(normalize_rows(vectors))))
        return pa.concat_arrays(filter_lists).take(
            np.argsort(np.argsort(lengths, kind="stable"))
        )

    return decode("embedding")


def _build_nodes(df: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Return one row per distinct valid vector, with its `node` ID, `copies` count, `first_id` and `filters`."""
    valid = df.where(F.col("fingerprint").isNotNull())
    modal_size = (
        valid.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dimensions, count = modal_size or (1, 0)
    distinct = valid.groupBy("fingerprint").agg(
        F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    filters = _matching_filters(design_filters(count, dimensions, threshold, recall))
    return materialize(
        distinct.withColumns(
            {"node": F.monotonically_increasing_id(), "filters": filters}
        ),
        "vectors",
    )


def _build_group_members(nodes: DataFrame) -> DataFrame:
    """Return `group`, `node` and `count` for shared filters, keeping the first of filters with identical members."""
    members = nodes.select("node", F.explode("filters").alias("group"))
    digest = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(salt), "node")) for salt in ("high", "low")]
    )
    shared = (
        members.groupBy("group")
        .agg(F.count("*").alias("count"), digest.alias("roll"))
        .where(F.col("count") > 1)
    )
    distinct = (
        shared.groupBy("roll", "count").agg(F.min("group").alias("group")).drop("roll")
    )
    return materialize(
        join_lookup(members, materialize(distinct, "shared-filters"), ["group"]),
        "filter-members",
    )


def _find_cliques(members: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Group nodes by their largest filter and return `node`, `copies` and `clique` for those near the centroid."""
    largest_groups = members.groupBy("node").agg(
        F.max(F.struct("count", "group"))["group"].alias("clique")
    )
    assigned = largest_groups.join(nodes.select("node", "copies", "embedding"), "node")
    assigned = materialize(
        assigned.withColumn("norm", F.sqrt(_dot("embedding", "embedding"))),
        "crowded-vectors",
    )
    centroids = (
        assigned.select(
            "clique", "norm", F.posexplode("embedding").alias("axis", "value")
        )
        .groupBy("clique", "axis")
        .agg(F.avg(F.try_divide("value", "norm")).alias("mean"))
        .groupBy("clique")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias(
                "centre"
            )
        )
    )
    cosine = F.try_divide(
        _dot("embedding", "centre"), F.col("norm") * F.sqrt(_dot("centre", "centre"))
    )
    is_close = ~F.isnan(cosine) & (cosine >= math.cos(math.acos(threshold) / 2) + 1e-9)
    clique_members = join_lookup(
        assigned, materialize(centroids, "centres"), ["clique"]
    ).where(is_close)
    return materialize(clique_members.select("node", "copies", "clique"), "cliques")


def _shares_earlier_filter(tile: Tile) -> np.ndarray:
    """Return a mask of the tile's pairs that share a filter with a smaller ID than the tile's own."""
    filters, offsets = from_lists(tile.rows["filters"])
    _, inverse, counts = np.unique(filters, return_inverse=True, return_counts=True)
    is_relevant = (filters < tile.rows["group"][0].as_py()) & (counts[inverse] > 1)
    shared, columns = np.unique(inverse[is_relevant], return_inverse=True)
    membership = np.zeros((len(tile.rows), len(shared)), np.float32)
    membership[
        np.repeat(np.arange(len(tile.rows)), np.diff(offsets))[is_relevant], columns
    ] = 1
    return membership @ membership.T > 0


def _link_tile(threshold: float, tile: Tile) -> pa.Table:
    nodes, copies, cliques = (
        tile.rows[name].to_numpy() for name in ("node", "copies", "clique_root")
    )
    vectors = normalize_rows(
        tile.rows["embedding"].flatten().to_numpy().reshape(len(nodes), -1)
    )
    adjacency = (
        tile.due_pairs()
        & (vectors @ vectors.T >= threshold)
        & (cliques[:, None] != cliques)
    )
    if adjacency.any():
        adjacency &= ~_shares_earlier_filter(tile)
    component_labels = np.arange(len(nodes))
    for row in np.flatnonzero(adjacency.any(axis=1)):
        merge_classes(component_labels, row, np.flatnonzero(adjacency[row]))
    link_counts = (adjacency | adjacency.T) @ copies
    return pa.table(
        {"node": nodes, "root": nodes[component_labels], "links": link_counts}
    ).filter(link_counts > 0)


def _find_links(nodes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Return rows with a `node`, a connected `root` and a partial count of `links` to other nodes' vectors."""
    members = _build_group_members(nodes)
    cliques = _find_cliques(
        members.where(F.col("count") > block_rows), nodes, threshold
    )
    clique_sizes = cliques.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    clique_links = join_lookup(
        cliques, materialize(clique_sizes, "clique-sizes"), ["clique"]
    )
    clique_links = clique_links.select(
        "node", "root", (F.col("total") - F.col("copies")).alias("links")
    )
    clique_links = materialize(clique_links, "clique-links")

    roots = broadcast_if_small(clique_links.select("node", "root"))
    member_roots = members.join(roots, "node", "left")
    cores = (
        member_roots.dropna(subset="root")
        .groupBy("group")
        .agg(F.mode("root").alias("core_root"))
    )
    flagged = join_lookup(
        member_roots, materialize(cores, "cores"), ["group"], "left", counted_on=members
    ).select(
        "group",
        "node",
        F.coalesce(F.col("root") == F.col("core_root"), F.lit(False)).alias("in_core"),
        F.lit(1 / block_rows).alias("load"),
    )
    payloads = nodes.join(roots, "node", "left").select(
        "node",
        "embedding",
        "filters",
        "copies",
        F.coalesce("root", "node").alias("clique_root"),
    )
    tile_links = compare_in_tiles(
        flagged,
        payloads,
        partial(_link_tile, threshold),
        "node long, root long, links long",
    )
    return materialize(tile_links.unionByName(clique_links), "vector-links")


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    block_rows: int = 512,
) -> DataFrame:
    """Link near-duplicates and return `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Pairs below `threshold` are never linked. Recall is about `recall` at the threshold and higher above it.
    Each component is identified by its smallest `vec_id`, and rows with that ID are kept. Vectors that are null,
    empty or zero, or contain a null or non-finite value, are never linked; nor are vectors of different lengths.
    Each row counts as a separate vector, even if it is a duplicate or has a null ID. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    fingerprinted = vectors.select("vec_id", "embedding", _fingerprint())
    nodes = _build_nodes(fingerprinted, threshold, recall)
    links = _find_links(nodes, threshold, block_rows)
    components = connected_components(links.select("node", "root")).toDF(
        "node", "component"
    )

    linked = (
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(broadcast_if_small(components), "node", "left")
        .select(
            "fingerprint",
            "first_id",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    linked = materialize(linked.where(F.col("n_links") > 0), "linked-vectors")
    labels = materialize(
        linked.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "component-names",
    )
    labelled = materialize(
        join_lookup(linked, labels, ["component"]).drop("component", "first_id"),
        "named-vectors",
    )

    component_id = F.coalesce("component_id", "vec_id")
    return join_lookup(
        fingerprinted.drop("embedding"), labelled, ["fingerprint"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
