"""Tests for atomic warehouse commits, bucketed upserts and scratch storage."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lodgeline.errors import CommitConflictError, LodgelineError, MissingTableError
from lodgeline.session import run_concurrently
from lodgeline.sources.tables import read_table, create_small_dataframe
from lodgeline.storage.scratch import materialize, scratch_path, scratch_scope
from lodgeline.storage.warehouse import Warehouse
from tests.comparing import assert_same_rows, get_physical_plan, written_plans


def test_failed_write_commits_no_tables(spark, warehouse):
    warehouse.replace("first", spark.range(1))
    failing_df = spark.range(100).where(
        F.assert_true(F.col("id") < 99, "lost").isNull()
    )
    with pytest.raises(Exception, match="lost"), warehouse.update() as txn:
        txn.replace("first", spark.range(5))
        txn.replace("second", failing_df)
    assert warehouse.tables().names() == ["first"]
    assert warehouse.read("first").count() == 1


def test_new_session_reads_latest_version(spark, warehouse):
    for row_count in range(1, 7):
        warehouse.replace("numbers", spark.range(row_count))
        assert (
            Warehouse(spark.newSession(), warehouse.root).read("numbers").count()
            == row_count
        )


def test_previous_snapshot_remains_readable_after_replace(spark, warehouse):
    previous_df = warehouse.replace("numbers", spark.range(2))
    previous_folders = warehouse.tables().folders("numbers")
    warehouse.replace("numbers", previous_df.union(previous_df))
    assert (previous_df.count(), warehouse.read("numbers").count()) == (2, 4)
    assert warehouse.superseded_folders() == previous_folders


def test_upsert_replaces_all_rows_for_matching_key(spark, warehouse):
    expected = []
    for batch in (
        [],
        [("a", 1), ("a", 2), ("b", 3), (None, 4)],
        [("a", 5)],
        [("a", 6), ("a", 6), (None, 7)],
        [],
    ):
        with warehouse.update() as txn:
            txn.upsert(
                "state",
                create_small_dataframe(spark, batch, "key string, value int"),
                "key",
            )
        expected = [
            row for row in expected if row[0] is None or row[0] not in dict(batch)
        ] + batch
        assert_same_rows(warehouse.read("state"), expected)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_upsert_rewrites_only_affected_buckets_without_shuffling_target(
    spark, warehouse, as_if_large
):
    with warehouse.update() as txn:
        txn.upsert(
            "state", spark.range(1000).withColumn("stored_value", F.lit("old")), "id"
        )
    previous_folders = warehouse.tables().folders("state")
    updates_df = create_small_dataframe(
        spark, [(7, "new")], "id bigint, stored_value string"
    )
    with written_plans() as plans, warehouse.update() as txn:
        assert txn.look_up("state", updates_df, updates_df.columns).collect() == [
            (7, "old")
        ]
        txn.upsert("state", updates_df, "id")

    (rewritten_folder,) = set(previous_folders) - set(
        warehouse.tables().folders("state")
    )
    assert len(previous_folders) > 1 and warehouse.superseded_folders() == [
        rewritten_folder
    ]
    assert dict(warehouse.read("state").groupBy("stored_value").count().collect()) == {
        "old": 999,
        "new": 1,
    }
    assert not re.search("Exchange|Join", get_physical_plan(warehouse.read("state")))
    join_plans = [plan for plan in plans[spark] if "lodgeline_buckets" in plan]
    assert len(join_plans) == 2
    for plan in join_plans:
        plan_above_scan = re.search(
            r"SortMergeJoin(.*?)Scan parquet \S*lodgeline_buckets", plan, re.DOTALL
        )[1]
        assert "Bucketed: true" in plan and "Exchange" not in plan_above_scan


def test_skewed_key_is_spread_across_buckets_and_fully_replaced(
    spark, tmp_path, as_if_large
):
    warehouse = Warehouse(spark, str(tmp_path / "odd name's 100%"))
    skewed_df = spark.range(3000, numPartitions=1).select(
        F.greatest("id", F.lit(999)).alias("key")
    )
    with warehouse.update() as txn:
        txn.upsert("state", skewed_df, "key")
        assert (
            txn.read("state")
            .where("key = 999")
            .select(F.input_file_name())
            .distinct()
            .count()
            > 1
        )
        assert txn.look_up("state", skewed_df.limit(1), ["key"]).count() == 1000
        txn.upsert("state", skewed_df.limit(1), "key")
    assert warehouse.read("state").count() == 2001


def test_upsert_stays_correct_after_key_becomes_skewed(spark, warehouse, as_if_large):
    with warehouse.update() as txn:
        for batch_df in (
            spark.range(100),
            spark.range(500).select((F.col("id") * 0).alias("id")),
            spark.range(100),
        ):
            txn.upsert("state", batch_df, "id")
    assert_same_rows(warehouse.read("state"), spark.range(100))


def test_repeated_appends_trigger_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr("lodgeline.storage.warehouse.MAX_APPENDED_PARTS", 4)
    for i in range(7):
        with warehouse.update() as txn:
            assert txn.append("numbers", spark.range(i, i + 1)).count() == 1
    assert_same_rows(warehouse.read("numbers"), spark.range(7))
    assert len(warehouse.tables().folders("numbers")) == 4


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(LodgelineError, match="must match"), warehouse.update() as txn:
        txn.append("numbers", spark.range(1).toDF("other"))


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse):
    with warehouse.update() as txn:
        txn.replace("mine", spark.range(1))
        warehouse.replace("theirs", spark.range(2))
    assert warehouse.tables().names() == ["mine", "theirs"]

    with pytest.raises(CommitConflictError), warehouse.update() as txn:
        txn.replace("theirs", spark.range(3))
        warehouse.replace("theirs", spark.range(4))
    assert warehouse.read("theirs").count() == 4


def test_missing_table_error_includes_table_name(spark, warehouse, tmp_path):
    with pytest.raises(MissingTableError, match="council_mart"):
        warehouse.read("council_mart")
    with pytest.raises(MissingTableError, match="raw_applications"):
        read_table(spark, str(tmp_path), "raw_applications")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 3
    assert all(
        f"/{Path(checkpoint_dir).name}/" in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        applicationId="made-up-application",
        master="yarn",
        getCheckpointDir=lambda: None,
    )
    with pytest.raises(LodgelineError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "numbers")


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def write_scratch_file() -> Path:
        return Path(
            urlparse(materialize(spark.range(3), "numbers").inputFiles()[0]).path
        )

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert (
        unscoped_path.exists()
        and write_scratch_file().exists()
        and not any(path.exists() for path in scoped_paths)
    )
