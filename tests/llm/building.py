"""Builders for small test corpora. All words, texts and toxic terms are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.sources.tables import create_small_dataframe

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "doc digest rank first key row own result identity stretches cut version node count lot rest text_key group "
    "slice lines stamp scope fingerprint"
).split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds are unlikely to share a word 5-gram."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    """Return the output of `generate_words` as a space-separated string."""
    return " ".join(generate_words(seed, count))


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return create_small_dataframe(
        spark, list(rows), "doc_id bigint, text string"
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column per conflicting name, plus one with a dot in its name. Each column's value is its own name."""
    return df.select(
        "*",
        *[F.lit(name).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]],
    )


def assert_conflicting_columns_unchanged(rows: Sequence) -> None:
    """Assert that `rows` is non-empty and the columns added by `with_conflicting_columns` are unchanged."""
    assert rows and all(
        row[name] == name
        for row in rows
        for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    )


def find_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node_id: {node_id} for node_id in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(component) for node_id, component in components.items()}
