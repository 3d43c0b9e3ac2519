"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgeline.operators.joins import is_broadcastable, join_lookup, join_null_safe
from lodgeline.session import session_settings
from lodgeline.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows


@pytest.fixture(params=[30, 3], ids=["spread", "in_one_partition"])
def rows(spark, request):
    """Return skewed rows: a third are duplicates with key 0, a third have a null key, and the rest have unique keys."""
    key = F.when(F.col("id") < 1000, 0).when(F.col("id") >= 2000, F.col("id"))
    return spark.range(0, 3000, numPartitions=request.param).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return create_small_dataframe(
        spark,
        [(0, "hot"), (0, "again"), (2500, "cold"), (-1, "unused")],
        "key bigint, value string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, rows, lookup, how):
    assert_same_rows(
        join_lookup(rows, lookup, ["key"], how),
        join_null_safe(rows, lookup, ["key"], how),
    )


def test_salting_distributes_hot_key_across_partitions(
    spark, as_if_large, rows, lookup
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = join_lookup(rows, lookup, ["key"], "left").where(
            "value IS DISTINCT FROM 'again'"
        )
        partition_counts = joined_df.groupBy("key", F.spark_partition_id()).count()
        assert partition_counts.agg(F.max("count")).first()[0] <= 300


def test_exploded_dataframe_is_not_broadcastable(lookup):
    assert is_broadcastable(lookup)
    assert not is_broadcastable(
        lookup.withColumn(
            "page", F.explode(F.sequence(F.col("key"), F.col("key") + 5_000_000))
        )
    )
