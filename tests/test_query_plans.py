"""Tests for physical plan properties that results and timings on small tables would not reveal."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lodgeline.operators import filters, marts
from lodgeline.operators.joins import broadcast_if_small
from lodgeline.operators.staging import stage_with_types
from lodgeline.queries import audits, ingestion, projects, staging
from lodgeline.queries.inputs import read_applications, read_raw
from lodgeline.sources.envelopes import is_valid_page, validate_pages, raw_records
from lodgeline.sources.tables import read_table
from tests.comparing import (
    assert_matches_sql,
    assert_scalable,
    get_physical_plan,
    written_plans,
)


def get_read_schemas(df) -> str:
    return " ".join(re.findall(r"ReadSchema: (.*)", get_physical_plan(df)))


def test_council_mart_reads_five_columns_and_shuffles_once(spark, sample_dir):
    mart = marts.council_activity(read_applications(spark, sample_dir))
    assert get_read_schemas(mart).count(",") == 4
    assert len(re.findall(r"\) Exchange", get_physical_plan(mart))) == 1


def test_category_mart_from_unique_records_has_no_join(spark, sample_dir):
    assert "Join" not in get_physical_plan(
        marts.category_activity_from_unique(
            stage_with_types(read_raw(spark, sample_dir))
        )
    )


@pytest.mark.parametrize(
    "query", [projects.modification_links, projects.probable_resubmissions]
)
def test_parcel_scan_prunes_address_field(spark, sample_dir, query):
    read_schemas = get_read_schemas(query(spark, sample_dir))
    assert "lotplan" in read_schemas and "fulladdress" not in read_schemas


def test_body_is_parsed_once_and_run_filter_is_pushed_down(spark, sample_dir):
    pages = read_table(spark, sample_dir, "feed_pages")
    for df in (
        validate_pages(pages).where(is_valid_page()),
        raw_records(pages).dropna(),
    ):
        plan = get_physical_plan(df.where(F.col("run_id") == 2))
        assert plan.count("parseJson") == 1 and "EqualTo(run_id,2)" in plan
    assert (
        get_physical_plan(ingestion.audit_page_completeness(spark, sample_dir)).count(
            "parseJson"
        )
        == 1
    )


def test_join_side_above_threshold_is_not_broadcast(spark, sample_dir, as_if_large):
    labels = read_table(spark, sample_dir, "allowed_labels")
    assert "Broadcast" not in get_physical_plan(
        labels.join(broadcast_if_small(labels), "label")
    )


@pytest.mark.parametrize("query", [staging.sample_by_council, audits.profile_columns])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, sample_dir))
    )


def test_deduplication_and_window_share_one_shuffle(spark, sample_dir):
    assert (
        len(
            re.findall(
                r"\) Exchange",
                get_physical_plan(projects.probable_resubmissions(spark, sample_dir)),
            )
        )
        == 1
    )


def test_plan_check_detects_cross_join_in_write_plan(spark, warehouse):
    with written_plans() as plans:
        published_df = warehouse.replace(
            "pairs", spark.range(3).crossJoin(spark.range(3).toDF("other"))
        )
    assert_scalable(get_physical_plan(published_df))
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        assert_scalable(*plans[spark])


def test_saved_filters_use_single_scan_without_shuffle_or_join(
    spark, sample_dir, as_if_large
):
    plan = get_physical_plan(staging.filter_source_fields(spark, sample_dir))
    assert plan.count("ReadSchema") == 1 and not re.search("Exchange|Join", plan)


def test_saved_filters_batched_across_scans_match_sql(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(filters, "FILTERS_PER_SCAN", 7)
    assert_matches_sql(
        staging.filter_source_fields(spark, sample_dir),
        staging.FILTER_SOURCE_FIELDS_SQL,
        sample_dir,
    )
