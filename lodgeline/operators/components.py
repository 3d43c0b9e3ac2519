"""Connected components by randomised contraction, based on Bögeholz, Brand and Todor (ICDE 2020).

Each vertex gets a seeded hash and selects the neighbour with the smallest hash. It then merges into that neighbour
or that neighbour's own selection, whichever has the smaller hash. A star graph contracts in one iteration, and any
other graph shrinks by a constant factor in expectation, so a path of n vertices takes about log n iterations, not n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.operators.joins import join_lookup
from lodgeline.storage.scratch import materialize


def _simple_graph(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("one", "other").where(F.col("one") != F.col("other"))
    canonical_edges = non_loop_edges.select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    )
    return materialize(canonical_edges.distinct(), "edges")


def _representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_vertex(vertex_col: str) -> Column:
        return F.xxhash64(F.lit(seed), vertex_col)

    neighbours = edges.select(
        F.stack(F.lit(2), "one", "other", "other", "one").alias("vertex", "neighbour")
    )
    min_neighbours = neighbours.groupBy("vertex").agg(
        F.min_by("neighbour", hash_vertex("neighbour")).alias("choice")
    )
    min_neighbours = materialize(min_neighbours, "choices")
    two_hop_paths = join_lookup(
        min_neighbours, min_neighbours.toDF("choice", "next_choice"), ["choice"]
    )
    representative = F.when(
        hash_vertex("choice") < hash_vertex("next_choice"), F.col("choice")
    ).otherwise(F.col("next_choice"))
    return materialize(
        two_hop_paths.select("vertex", representative.alias("merged_into")),
        "representatives",
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    merged = edges
    for end in ("one", "other"):
        merged = join_lookup(
            merged, representatives.toDF(end, f"merged_{end}"), [end], counted_on=edges
        )
    return _simple_graph(merged.select("merged_one", "merged_other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `vertex` and `component` for an edge list with two columns of the same type.

    Each component is identified by one of its vertices. Vertices linked only to themselves or to null are omitted.
    """
    edges = _simple_graph(edges)
    contractions = []
    while not edges.isEmpty():
        contractions.append(_representatives(edges, seed=len(contractions)))
        edges = _contract_edges(edges, contractions[-1])

    labels = (contractions.pop() if contractions else edges).toDF("vertex", "component")
    for representatives in reversed(contractions):
        propagated_labels = join_lookup(
            representatives,
            labels.toDF("merged_into", "component"),
            ["merged_into"],
            "left",
        )
        component = F.coalesce("component", "merged_into").alias("component")
        labels = materialize(
            propagated_labels.select("vertex", component), "components"
        )
    return labels
