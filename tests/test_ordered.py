"""Tests that ordered scans over skewed groups split into slices match a sequential scan of each group."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.operators import ordered
from lodgeline.operators.skew import hot_key_task_count
from lodgeline.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows


@pytest.fixture
def events() -> list[tuple]:
    rng = random.Random(3)
    keys = [
        rng.choice(["hot", None, f"cold-{rng.randint(1, 150)}"]) for _ in range(900)
    ]
    return [
        (key, time, rng.choice([None, rng.randint(-500, 500)]))
        for time, key in enumerate(keys)
    ]


def make_events_df(spark, events) -> DataFrame:
    return create_small_dataframe(
        spark, events, "key string, time int, value int"
    ).repartition(4)


def test_scans_match_python_reference(spark, as_if_large, events):
    time, value = F.col("time"), F.col("value")
    groups = ordered.build_ordered_groups(
        make_events_df(spark, events * 2), ["key"], ["time"], DataFrame.distinct
    )
    scanned = groups.where(~time.between(200, 700)).scan(
        greatest=ordered.max_before(value),
        least=ordered.min_before(value),
        total=ordered.sum_before(value),
        before=ordered.previous(time),
        after=ordered.lead(time),
    )

    filtered_events = [event for event in events if not 200 <= event[1] <= 700]
    expected = []
    for event in filtered_events:
        group = [other for other in filtered_events if other[0] == event[0]]
        index = group.index(event)
        preceding_values = [other[2] for other in group[:index] if other[2] is not None]
        padded_times = [None, *[other[1] for other in group], None]
        extremes = max(preceding_values, default=None), min(
            preceding_values, default=None
        )
        expected.append(
            (
                *event,
                *extremes,
                sum(preceding_values),
                padded_times[index],
                padded_times[index + 2],
            )
        )
    assert_same_rows(scanned.rows(), expected)


def test_skewed_groups_are_split_into_slices(spark, as_if_large, events):
    groups = ordered.build_ordered_groups(
        make_events_df(spark, events), ["key"], ["time"]
    )
    assert groups.ordinary.where("key = 'hot' OR key IS NULL").isEmpty()
    assert groups.ordinary.count() > 200
    assert (
        groups.sliced.groupBy("order_slice").count().agg(F.max("count")).first()[0]
        < len(events) / 6
    )


def test_row_numbering_without_partition_keys_in_descending_order(spark, as_if_large):
    numbered_df = ordered.build_ordered_groups(
        spark.range(500), [], [F.desc("id")]
    ).numbered("position")
    assert_same_rows(
        numbered_df, [(500 - position, position) for position in range(1, 501)]
    )


def test_uniform_or_small_tables_have_no_hot_keys(spark):
    assert hot_key_task_count(spark.range(500_000), ["id"]) is None
    assert (
        hot_key_task_count(spark.range(100).withColumn("key", F.lit(1)), ["key"])
        is None
    )
