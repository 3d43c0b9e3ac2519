"""Near-duplicate detection using weighted MinHash over TF-IDF shingles, verified by exact weighted Jaccard similarity.

1. Deduplicate identical texts into one node. Nodes that share an LSH band are candidates.
2. Choose the best-connected member of each band bucket as its leader, and group buckets by leader. A cluster of
   near-duplicates is then compared roughly once instead of once per band.
3. In large groups, assign members that match the leader to the core, and prune members with too many unique
   shingles to match any other. Both steps are exact and run in linear time.
4. Compare each group's remaining pairs in tiles, emitting only the edges that connect different classes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.llm.arrays import (
    offsets_from_lengths,
    from_lists,
    reduce_rows,
    to_lists,
    to_structs,
)
from lodgeline.llm.columns import map_texts, text_or_empty, with_struct_fields
from lodgeline.llm.shingles import TfIdf, WeightedMinHash, fit_tf_idf
from lodgeline.llm.tiles import Tile, compare_in_tiles, merge_classes
from lodgeline.operators.components import connected_components
from lodgeline.operators.joins import broadcast_if_small, join_lookup
from lodgeline.storage.scratch import materialize


@dataclass(frozen=True)
class NearDuplicateRule:
    """Matching settings. Texts match if the weighted Jaccard similarity of their shingles is at least `threshold`.

    Text is lowercased and split on whitespace. Shingles with a document frequency above `common_share` are
    down-weighted. Each task compares two blocks of about `block_texts` texts or `block_shingles` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    common_share: float = 0.01
    min_hash: WeightedMinHash = field(default_factory=WeightedMinHash)
    block_texts: int = 512
    block_shingles: int = 500_000

    @property
    def least_similarity(self) -> float:
        """The threshold minus a floating-point tolerance, so pairs exactly at the threshold still match."""
        return self.threshold - 1e-12

    def holds(self, overlap, combined_weight):
        """Check whether two texts match, given their weighted intersection and the sum of their total weights."""
        return overlap >= self.least_similarity * (combined_weight - overlap)


def _text_key() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty("text"), 256), 1, 32)).alias(
        "text_key"
    )


def _compute_signatures(
    docs: DataFrame, tf_idf: TfIdf, rule: NearDuplicateRule
) -> DataFrame:
    def hash_batch(texts: pa.Array) -> pa.Array:
        shingles, weights, offsets = tf_idf.vectors(texts)
        bands = rule.min_hash.band_hashes(shingles, weights, offsets)
        load = np.maximum(np.diff(offsets) / rule.block_shingles, 1 / rule.block_texts)
        return to_structs(
            bands=to_lists(bands.ravel(), np.arange(len(texts) + 1) * bands.shape[1]),
            load=load,
        )

    signatures = with_struct_fields(
        docs.select("doc_id", "text"),
        map_texts("text", hash_batch, "bands array<bigint>, load double"),
    )
    return materialize(
        signatures.select("doc_id", _text_key(), "bands", "load"), "signatures"
    )


def _find_candidates(signatures: DataFrame) -> DataFrame:
    """Return distinct texts with colliding `bands`, each with a `node` id and its summed bucket sizes (`meetings`)."""
    texts = (
        signatures.drop("doc_id")
        .dropDuplicates(["text_key"])
        .withColumn("node", F.monotonically_increasing_id())
    )
    texts = materialize(texts, "distinct-signatures")
    node_bands = texts.select("node", F.explode("bands").alias("band"))
    shared_bands = materialize(
        node_bands.groupBy("band").count().where(F.col("count") > 1), "shared-bands"
    )
    collisions = (
        join_lookup(node_bands, shared_bands, ["band"])
        .groupBy("node")
        .agg(F.collect_list("band").alias("bands"), F.sum("count").alias("meetings"))
    )
    return materialize(collisions.join(texts.drop("bands"), "node"), "candidates")


def _group_candidates(candidates: DataFrame) -> DataFrame:
    """Return rows of `group`, `node` and `load`, such that any two nodes sharing a band also share a group."""
    node_bands = candidates.withColumn("band", F.explode("bands")).drop("bands")
    leaders = node_bands.groupBy("band").agg(
        F.max(F.struct("meetings", "text_key", "node"))["node"].alias("group")
    )
    members = join_lookup(
        node_bands.select("band", "node", "load"),
        materialize(leaders, "leaders"),
        ["band"],
    )
    return materialize(members.drop("band").distinct(), "groups")


def _build_shingle_vectors(
    docs: DataFrame, candidates: DataFrame, tf_idf: TfIdf
) -> DataFrame:
    def vectorize_batch(texts: pa.Array) -> pa.Array:
        shingles, weights, offsets = tf_idf.vectors(texts)
        total = reduce_rows(np.add, weights, offsets)
        return to_structs(
            shingles=to_lists(shingles, offsets),
            weights=to_lists(weights, offsets),
            total=total,
        )

    texts = join_lookup(
        docs.select(_text_key(), "text"),
        candidates.select("text_key", "node"),
        ["text_key"],
    )
    vector = map_texts(
        "text",
        vectorize_batch,
        "shingles array<bigint>, weights array<double>, total double",
    )
    return materialize(
        texts.dropDuplicates(["node"]).select("node", vector.alias("vector")),
        "shingle-vectors",
    )


def _compute_overlaps(ones: pa.Array, others: pa.Array) -> pa.Array:
    def compute_overlap(left: pa.StructScalar, right: pa.StructScalar) -> float:
        _, left_indices, right_indices = np.intersect1d(
            left["shingles"].values,
            right["shingles"].values,
            assume_unique=True,
            return_indices=True,
        )
        return np.minimum(
            left["weights"].values.to_numpy()[left_indices],
            right["weights"].values.to_numpy()[right_indices],
        ).sum()

    return pa.array(map(compute_overlap, ones, others), pa.float64())


def _classify_large_group_members(
    members: DataFrame, vectors: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Flag members of multi-block groups that match the leader (`in_core`) or cannot match any other (`hopeless`)."""
    large_groups = (
        members.groupBy("group")
        .agg(F.sum("load").alias("blocks"))
        .where(F.col("blocks") > 1)
    )
    leaders = materialize(
        large_groups.select("group").join(vectors.toDF("group", "leader"), "group"),
        "crowd-leaders",
    )
    member_vectors = join_lookup(
        members.drop("load"), leaders.select("group"), ["group"], "left_semi"
    ).join(vectors, "node")

    unique_shingle_weights = (
        member_vectors.select(
            "group", "node", F.inline(F.arrays_zip("vector.shingles", "vector.weights"))
        )
        .groupBy("group", "shingles")
        .agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("weights").alias("weight"),
        )
        .where(F.col("holders") == 1)
        .groupBy("group", "node")
        .agg(F.sum("weight").alias("own_weight"))
    )
    overlap = F.arrow_udf(_compute_overlaps, "double")("vector", "leader")
    total = F.col("vector.total")
    leader_comparisons = join_lookup(
        member_vectors, leaders, ["group"], counted_on=members
    ).select(
        "group",
        "node",
        total,
        rule.holds(overlap, total + F.col("leader.total")).alias("in_core"),
    )
    is_prunable = 1 - F.col("own_weight") / F.col("total") < rule.least_similarity
    member_stats = leader_comparisons.join(
        unique_shingle_weights, ["group", "node"], "left"
    )
    return materialize(
        member_stats.select("group", "node", "in_core", is_prunable.alias("hopeless")),
        "crowd-verdicts",
    )


def _link_tile(rule: NearDuplicateRule, tile: Tile) -> pa.Table:
    """Return edges that produce the same connected components as all matching pairs in the tile."""
    vectors = tile.rows["vector"]
    shingles, offsets = from_lists(vectors.field("shingles"))
    weights = vectors.field("weights").flatten().to_numpy()
    totals = vectors.field("total").to_numpy()

    # Only shingles that occur more than once can overlap, and only texts with enough shared weight can match.
    _, codes, doc_counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = doc_counts[codes] > 1
    can_match = (
        reduce_rows(np.add, weights * is_shared, offsets)
        >= rule.least_similarity * totals
    )
    keep_mask = is_shared & np.repeat(can_match, np.diff(offsets))
    codes = codes[keep_mask]
    weights = weights[keep_mask]
    offsets = offsets_from_lengths(keep_mask)[offsets]

    classes = np.arange(len(totals))
    dense_weights = np.zeros(len(doc_counts))
    for row in np.flatnonzero(can_match):
        start = tile.first_partner[row]
        row_slice = slice(offsets[row], offsets[row + 1])
        if (can_match[start:] & (classes[start:] != classes[row])).any():
            dense_weights[codes[row_slice]] = weights[row_slice]
            min_weights = np.minimum(
                dense_weights[codes[offsets[start] :]], weights[offsets[start] :]
            )
            dense_weights[codes[row_slice]] = 0
            overlaps = reduce_rows(
                np.add, min_weights, offsets[start:] - offsets[start]
            )
            merge_classes(
                classes,
                row,
                start
                + np.flatnonzero(rule.holds(overlaps, totals[row] + totals[start:])),
            )
    nodes = tile.rows["node"].to_numpy()
    is_linked = nodes != nodes[classes]
    return pa.table({"one": nodes[is_linked], "other": nodes[classes][is_linked]})


def _find_duplicate_components(
    docs: DataFrame, rule: NearDuplicateRule
) -> tuple[DataFrame, DataFrame]:
    """Return every row's `doc_id` and `text_key`, and the connected `component` of each text that matches another."""
    tf_idf = fit_tf_idf(docs, rule.shingle_words, rule.common_share)
    signatures = _compute_signatures(docs, tf_idf, rule)
    candidates = _find_candidates(signatures)
    members = _group_candidates(candidates)
    vectors = _build_shingle_vectors(docs, candidates, tf_idf)

    member_flags = _classify_large_group_members(members, vectors, rule)
    flagged_members = members.join(
        broadcast_if_small(member_flags), ["group", "node"], "left"
    ).fillna(False)
    edges = compare_in_tiles(
        flagged_members.where("NOT hopeless"),
        vectors,
        partial(_link_tile, rule),
        "one long, other long",
    )
    components = connected_components(
        edges.union(member_flags.where("in_core").select("group", "node"))
    )
    text_components = candidates.join(
        broadcast_if_small(components.toDF("node", "component")), "node"
    )
    return signatures.select("doc_id", "text_key"), materialize(
        text_components.select("text_key", "component"), "linked-texts"
    )


def _summarize_classes(doc_keys: DataFrame, text_components: DataFrame) -> DataFrame:
    """Return the `class_size` and `first` row (by id, then text key) for each `text_key` in a multi-row class."""
    texts = (
        doc_keys.groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .join(broadcast_if_small(text_components), "text_key", "left")
        .where(F.col("component").isNotNull() | (F.col("copies") > 1))
        .withColumn(
            "component", F.coalesce("component", -1 - F.monotonically_increasing_id())
        )
    )
    texts = materialize(texts, "duplicated-texts")
    summaries = texts.groupBy("component").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"),
        F.sum("copies").alias("class_size"),
    )
    classes = join_lookup(
        texts.select("text_key", "component"),
        materialize(summaries, "class-sizes"),
        ["component"],
    )
    return materialize(classes.drop("component"), "classes")


def near_duplicate_classes(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Assign each row to a near-duplicate class, returning `doc_id`, `class_id`, `class_size` and `kept`.

    `class_id` is the smallest `doc_id` in the connected component (nulls first), and `kept` marks rows with that id.
    Texts shorter than a shingle match only if they have the same words, so null, empty and blank texts form one
    class. Duplicate rows are all counted and get the same result. Other columns are ignored.
    """
    doc_keys, text_components = _find_duplicate_components(docs, rule)
    class_id = F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(
        F.col("first.doc_id")
    )
    return join_lookup(
        doc_keys, _summarize_classes(doc_keys, text_components), ["text_key"], "left"
    ).select(
        "doc_id",
        class_id.alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        class_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Keep exactly one row per near-duplicate class, choosing the smallest `doc_id` and preserving all columns."""
    classes = _summarize_classes(*_find_duplicate_components(docs, rule)).select(
        "text_key", "first"
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), _text_key())
    classified_docs = join_lookup(keyed_docs, classes, ["text_key"], "left")
    rank = F.row_number().over(Window.partitionBy("text_key").orderBy("doc.doc_id"))
    canonical_docs = classified_docs.where(
        F.struct("doc.doc_id", "text_key") == F.col("first")
    ).withColumn("rank", rank)
    return (
        classified_docs.where(F.col("first").isNull())
        .select("doc.*")
        .union(canonical_docs.where("rank = 1").select("doc.*"))
    )
