"""Tests that incrementally merging deliveries gives the same result as a full rebuild."""

from __future__ import annotations

import math
import random
from datetime import datetime

import pytest

from lodgeline.operators import marts
from lodgeline.operators.merge import with_null_delivery_id, merge_deliveries
from lodgeline.operators.staging import stage_with_types
from lodgeline.plans import updates
from lodgeline.storage.warehouse import WarehouseSnapshot
from tests.awkward import generate_edge_case_tables
from tests.building import make_delivery, make_input_df, record
from tests.comparing import assert_same_rows

COUNCIL = updates.LIVE_COUNCIL_MART
CATEGORY = updates.LIVE_CATEGORY_MART
TABLE = updates.LiveTable("applications", [COUNCIL, CATEGORY])


def make_snapshot_df(spark, rows):
    return stage_with_types(make_input_df(spark, "raw_applications", rows))


def make_deliveries_df(spark, rows):
    return stage_with_types(
        make_input_df(spark, "application_updates", rows), "delivery_id", "received_at"
    )


def test_out_of_order_and_duplicate_batches_match_full_rebuild(spark, warehouse):
    tables = generate_edge_case_tables(seed=2)
    snapshot_df = make_snapshot_df(spark, tables["raw_applications"])
    rows = tables["application_updates"]
    with warehouse.update() as update:
        TABLE.start(update, with_null_delivery_id(snapshot_df))
    for batch in (
        rows[300:],
        rows[:150],
        rows[:150],
        [],
        random.Random(1).sample(rows, 99),
        rows[150:300],
    ):
        with warehouse.update() as update:
            TABLE.merge_batch(update, make_deliveries_df(spark, batch))

    merged_df = merge_deliveries(snapshot_df, make_deliveries_df(spark, rows))
    stored_tables = warehouse.tables()
    assert_same_rows(stored_tables.read(TABLE.name), merged_df)
    assert_same_rows(COUNCIL.read(stored_tables), marts.council_activity(merged_df))
    assert_same_rows(
        CATEGORY.read(stored_tables), marts.category_activity_from_unique(merged_df)
    )
    null_key_delivery_ids = {
        row["delivery_id"]
        for row in rows
        if row["planningportalapplicationnumber"] is None
    }
    assert sorted(
        row.delivery_id for row in stored_tables.read(TABLE.set_aside).collect()
    ) == sorted(null_key_delivery_ids)


@pytest.mark.parametrize("mistyped_cost", [1e25, math.nan])
def test_replaced_record_is_fully_retracted_from_aggregates(
    spark, warehouse, mistyped_cost
):
    snapshot_rows = [
        record("stays", "Alder", cost=0.01, updated="2025-06-01T00:00:00"),
        record("costly", "Alder", cost=mistyped_cost),
        record("stays too", "Birch", cost=None),
        record("latest", "Birch", cost=5, updated="2025-09-09T00:00:00"),
        record("alone", "Cedar"),
    ]
    updated_keys = ("costly", "latest", "alone")
    deliveries = [
        make_delivery(index, key, "Dale", cost=1, updated="2026-01-01T00:00:00")
        for index, key in enumerate(updated_keys)
    ]
    tables = TABLE.catch_up(
        warehouse,
        make_snapshot_df(spark, snapshot_rows),
        make_deliveries_df(spark, deliveries),
        batches=1,
    )
    assert_same_rows(
        COUNCIL.read(tables).select("council_name", *marts.MEASURES),
        [
            ("Alder", 1, 0.01, 0.01, datetime(2025, 6, 1)),
            ("Birch", 1, None, None, datetime(2025, 1, 1)),
            ("Dale", 3, 3.0, 1.0, datetime(2026, 1, 1)),
        ],
    )


def test_recompute_reads_only_affected_bucket_after_rebucketing(
    spark, warehouse, monkeypatch
):
    latest_records = [
        record(key, updated="2025-09-09T00:00:00") for key in ("late", "latest")
    ]
    snapshot_df = make_snapshot_df(
        spark, [*[record(f"PAN-{index}") for index in range(200)], *latest_records]
    )
    deliveries = [
        make_delivery(index, key, "Dale", updated="2026-01-01T00:00:00")
        for index, key in enumerate(["late", "latest"])
    ]
    bucket_counts = []
    original_read_buckets = WarehouseSnapshot.read_buckets

    def spy_read_buckets(tables, name, buckets):
        bucket_counts.append(len(buckets))
        return original_read_buckets(tables, name, buckets)

    monkeypatch.setattr(WarehouseSnapshot, "read_buckets", spy_read_buckets)
    table = updates.LiveTable("applications", [COUNCIL])
    with warehouse.update() as update:
        monkeypatch.setattr("lodgeline.storage.warehouse.buckets_for", lambda rows: 2)
        table.start(update, with_null_delivery_id(snapshot_df))
        monkeypatch.setattr("lodgeline.storage.warehouse.buckets_for", lambda rows: 8)
        for delivery in deliveries:
            table.merge_batch(update, make_deliveries_df(spark, [delivery]))
    assert bucket_counts == [2, 8, 1]
    rebuilt_df = marts.council_activity(
        merge_deliveries(snapshot_df, make_deliveries_df(spark, deliveries))
    )
    assert_same_rows(COUNCIL.read(warehouse.tables()), rebuilt_df)


def test_failed_merge_leaves_table_and_mart_unchanged(spark, warehouse, monkeypatch):
    snapshot_df = make_snapshot_df(spark, [record()])
    deliveries_df = make_deliveries_df(spark, [make_delivery(1, status="Withdrawn")])

    def read_statuses():
        table_and_mart = warehouse.read(TABLE.name), COUNCIL.read(warehouse.tables())
        return [df.first().application_status for df in table_and_mart]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(updates, "with_stale_recounted", lambda *_: 1 / 0)
        TABLE.catch_up(warehouse, snapshot_df, deliveries_df, batches=1)
    assert read_statuses() == ["Determined"] * 2
    TABLE.catch_up(warehouse, snapshot_df, deliveries_df, batches=1)
    assert read_statuses() == ["Withdrawn"] * 2
