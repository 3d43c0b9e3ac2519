"""Tests for exact deduplication, checked against reference SQL, and for the heavy-hitter detection it uses."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgeline.llm import queries
from lodgeline.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from lodgeline.llm.heavy_hitters import Counters, find_heavy_hitters
from tests.comparing import assert_same_rows
from tests.llm.building import (
    assert_conflicting_columns_unchanged,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

LONG_TEXT = prose(1, 300_000)
EDGE_CASE_ROWS = [
    *[
        (doc_id, "One Very Common Text" if doc_id % 2 else "one very common TEXT")
        for doc_id in range(100, 300)
    ],
    *[(doc_id, prose(doc_id, 5)) for doc_id in range(300, 700)],
    *enumerate(
        [
            None,
            "",
            " ",
            "Été",
            "été",
            "éTé",
            LONG_TEXT,
            LONG_TEXT.upper(),
            LONG_TEXT + "!",
        ]
    ),
    (20, "twice"),
    (20, "twice"),
    (20, "same id"),
    (None, "twice"),
    (None, "no id"),
]


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_ROWS, []], ids=["sample", "odd", "empty"]
)
def test_duplicate_groups_match_reference_sql(spark, sample_dir, tmp_path, rows):
    data_dir = sample_dir if rows is None else str(tmp_path)
    if rows is not None:
        with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
            f"{data_dir}/documents.parquet"
        )
    with duckdb.connect() as connection:
        parquet_path = f"{data_dir}/documents.parquet" + (
            "" if rows is None else "/*.parquet"
        )
        connection.read_parquet(parquet_path).create_view("documents")
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL)
        result_df = queries.exact_duplicates(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_keeps_one_complete_row_per_duplicate_group(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_rows = drop_exact_duplicates(
        with_conflicting_columns(docs_df)
    ).collect()
    representatives = (
        exact_duplicate_groups(docs_df).select("keep_id", "digest").distinct().collect()
    )
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        row.keep_id for row in representatives
    )
    assert (299, "One Very Common Text") in [row[:2] for row in deduplicated_rows]
    assert_conflicting_columns_unchanged(deduplicated_rows)


def test_counters_stay_within_size_and_error_bounds():
    keys = np.random.default_rng(1).zipf(1.3, 50_000)
    counters = Counters()
    for batch in np.array_split(keys, 37):
        counters.add(batch)
        counters.shrink_to(20)
    estimates = dict(zip(counters.keys, counters.counts))
    assert len(estimates) <= 20 and counters.lowered_by <= len(keys) / 21
    assert all(
        0 <= count - estimates.get(key, 0) <= counters.lowered_by
        for key, count in Counter(keys).items()
    )


@pytest.mark.parametrize("partitions", [1, 12])
def test_finds_heavy_hitters_with_exact_counts(spark, partitions):
    id_col = F.col("id")
    key = (
        F.when(id_col < 10_000, -1)
        .when(id_col % 5 == 0, -2)
        .otherwise(id_col - id_col % 3)
    )
    skewed_df = spark.range(30_000, numPartitions=partitions).select(key.alias("key"))
    assert_same_rows(
        find_heavy_hitters(skewed_df, ["key"], size=F.count("*")),
        [(-1, 10_000), (-2, 4000)],
    )
