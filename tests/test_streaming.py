"""Tests that streaming queries produce exactly-once output across failures and restarts."""

from __future__ import annotations

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lodgeline.errors import LodgelineError
from lodgeline.queries import streams
from lodgeline.queries.catalog import all_queries
from lodgeline.schemas import INPUT_TABLES
from lodgeline.session import session_settings
from lodgeline.storage.warehouse import Warehouse
from lodgeline.streaming import deliveries
from lodgeline.streaming.inputs import (
    MAX_BATCH_BYTES_SETTING,
    replay_table_as_stream,
    read_parquet_stream,
)
from lodgeline.streaming.job import StreamJob
from tests.building import make_arrow_table, make_delivery, page, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows

STREAMING_QUERY_NAMES = [name for name in all_queries() if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    query = getattr(streams, name)
    original_commit = Warehouse._commit
    for fail_after_commit in (False, True):

        def fail_in_second_batch(
            self, before, after, fail_after_commit=fail_after_commit
        ):
            is_second_batch = 1 in after["notes"].values()
            if fail_after_commit or not is_second_batch:
                original_commit(self, before, after)
            if is_second_batch:
                raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Warehouse, "_commit", fail_in_second_batch)
            query(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        query(spark, awkward_dir, str(tmp_path)),
        getattr(streams, f"{name.upper()}_SQL"),
        awkward_dir,
    )


def test_late_arriving_delivery_corrects_earlier_transitions(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_and_get_transitions(*rows):
        pq.write_table(
            make_arrow_table("application_updates", rows),
            input_dir / f"{rows[0]['delivery_id']}.parquet",
        )
        job = deliveries.status_transitions(
            read_parquet_stream(spark, str(input_dir), "application_updates")
        )
        intervals_df = (
            job.catch_up(warehouse).read(deliveries.STATUS_INTERVALS).orderBy("version")
        )
        return [
            tuple(row)
            for row in intervals_df.select(
                "previous_status", "application_status"
            ).collect()
        ]

    lodged = make_delivery(1, status="Lodged", updated="2026-01-01T00:00:00")
    determined = make_delivery(2, status="Determined", updated="2026-01-09T00:00:00")
    assert ingest_and_get_transitions(lodged, determined) == [
        (None, "Lodged"),
        ("Lodged", "Determined"),
    ]
    late_delivery = make_delivery(3, status="Assessed", updated="2026-01-05T00:00:00")
    assert ingest_and_get_transitions(late_delivery) == [
        (None, "Lodged"),
        ("Lodged", "Assessed"),
        ("Assessed", "Determined"),
    ]


def test_invalid_input_is_quarantined_with_reasons(spark, warehouse, tmp_path):
    invalid_delivery = make_delivery(
        3,
        types=["Pool", "Pool"],
        LodgementDate="2025-02-01",
        DeterminationDate="2025-01-01",
    )
    input_dir = write_tables(
        tmp_path / "data",
        application_updates=[
            make_delivery(1, None),
            make_delivery(2),
            invalid_delivery,
            invalid_delivery,
            make_delivery(1, None),
        ],
        feed_pages=[
            page(1, 1, []),
            page(1, 2, "made-up error page"),
            page(1, 3, None, None),
        ],
    )
    for query in (
        streams.stream_dedup_updates,
        streams.stream_quality_monitor,
        streams.stream_page_ingest,
    ):
        query(spark, input_dir, warehouse.root)
    assert_same_rows(
        warehouse.read(deliveries.UNUSABLE_DELIVERIES).select("delivery_id"), [(1,)]
    )
    assert_same_rows(
        warehouse.read(deliveries.FAILING_DELIVERIES).select("delivery_id", "reasons"),
        [(1, ["null_field"]), (3, ["bad_category", "negative_timeline"])],
    )
    assert_same_rows(
        warehouse.read("quarantined_pages").select("body", "verdict"),
        [("made-up error page", "not_json"), (None, "no_answer")],
    )


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_resumed_stream_ingests_files_added_to_single_file_table(
    spark, awkward_dir, tmp_path, name
):
    input_dir = tmp_path / "data"
    tables = {
        table: pq.read_table(f"{awkward_dir}/{table}.parquet") for table in INPUT_TABLES
    }
    source_table = {
        "stream_page_ingest": "feed_pages",
        "stream_snapshot_refresh": "ingest_runs",
    }
    source_table = source_table.get(name, "application_updates")
    split_index = len(tables[source_table]) // 8
    for table, rows in tables.items():
        (input_dir / f"{table}.parquet").mkdir(parents=True)
        pq.write_table(
            rows[:split_index] if table == source_table else rows,
            input_dir / f"{table}.parquet" / "first.parquet",
        )

    query = partial(
        getattr(streams, name), spark, str(input_dir), str(tmp_path / "out")
    )
    query()
    pq.write_table(
        tables[source_table][split_index:],
        input_dir / f"{source_table}.parquet" / "later.parquet",
    )
    assert_matches_sql(query(), getattr(streams, f"{name.upper()}_SQL"), awkward_dir)


def test_micro_batches_respect_byte_limit_and_inherit_shuffle_partitions(
    spark, warehouse, tmp_path
):
    def collect_partition_counts(name: str, settings: dict[str, str]) -> list[str]:
        partition_counts = []

        def record_partition_count(_, batch_df):
            partition_counts.append(
                batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )

        with session_settings(
            spark, {"spark.sql.shuffle.partitions": "77", **settings}
        ):
            stream_df = replay_table_as_stream(
                spark, str(tmp_path), "application_updates", str(tmp_path / name)
            )
            StreamJob(name, stream_df, record_partition_count).catch_up(warehouse)
        return partition_counts

    (tmp_path / "application_updates.parquet").mkdir()
    for index in range(6):
        arrow_table = make_arrow_table("application_updates", [make_delivery(index)])
        pq.write_table(
            arrow_table, tmp_path / "application_updates.parquet" / f"{index}.parquet"
        )
    assert collect_partition_counts("roomy", {}) == ["77"] * 3
    assert (
        collect_partition_counts("tight", {MAX_BATCH_BYTES_SETTING: "1"}) == ["77"] * 6
    )


def test_resuming_stream_without_checkpoint_raises(spark, warehouse, awkward_dir):
    with warehouse.update() as update:
        update.set_note("batch:latest_state", 0)
    with pytest.raises(LodgelineError, match="would repeat rows"):
        streams.stream_latest_state(spark, awkward_dir, warehouse.root)
