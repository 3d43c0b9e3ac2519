"""Test the models and their data tests using five records with manually computed expected marts."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lodgeline.errors import DataTestError
from lodgeline.operators import checks, filters, marts, staging
from lodgeline.plans import build
from tests.building import make_flattened_df, make_input_df, record
from tests.comparing import assert_same_rows

NEW = "Development Application"
MODIFICATION = "Modification Application"
REVIEW = "Review of determination"
VALID_RECORDS = [
    record(
        "A-1",
        cost=100,
        updated="2025-01-01T00:00:00",
        types=["Dwelling", "Pool"],
        parcels=["1/P"],
    ),
    record("A-2", cost=None, updated="2025-02-01T10:00:00.5"),
    record("A-3", cost=300.5, updated="2024-12-31T23:59:59.999", types=[]),
    record(
        "A-4",
        "Birch",
        "Cancelled",
        MODIFICATION,
        None,
        "2025-03-01T08:00:00.037",
        ["Pool"],
    ),
    record("A-5", "Birch", "Determined", REVIEW, 0, "2025-03-02T09:00:00", None),
]
EXPECTED_COUNCIL_MART = [
    (
        "Alder",
        "Determined",
        NEW,
        3,
        400.5,
        200.25,
        datetime(2025, 2, 1, 10, 0, 0, 500_000),
    ),
    (
        "Birch",
        "Cancelled",
        MODIFICATION,
        1,
        None,
        None,
        datetime(2025, 3, 1, 8, 0, 0, 37_000),
    ),
    ("Birch", "Determined", REVIEW, 1, 0.0, 0.0, datetime(2025, 3, 2, 9)),
]
EXPECTED_CATEGORY_MART = [
    (
        "Alder",
        "Dwelling",
        "Determined",
        2,
        100.0,
        100.0,
        datetime(2025, 2, 1, 10, 0, 0, 500_000),
    ),
    ("Alder", "Pool", "Determined", 1, 100.0, 100.0, datetime(2025, 1, 1)),
    (
        "Birch",
        "Pool",
        "Cancelled",
        1,
        None,
        None,
        datetime(2025, 3, 1, 8, 0, 0, 37_000),
    ),
]


def make_raw_df(spark, *extra_records):
    return make_input_df(spark, "raw_applications", [*VALID_RECORDS, *extra_records])


def test_valid_input_passes_all_18_data_tests(spark, warehouse):
    report = build.build(warehouse, make_raw_df(spark))
    assert (
        report.passed
        and len([result for result in report.results if result.check_name != "build"])
        == 18
    )
    assert_same_rows(warehouse.read(marts.COUNCIL_MART), EXPECTED_COUNCIL_MART)
    assert_same_rows(warehouse.read(marts.CATEGORY_MART), EXPECTED_CATEGORY_MART)
    assert (
        spark.table("stg_applications").count(),
        spark.table("stg_categories").count(),
    ) == (5, 4)


@pytest.mark.parametrize(
    ("fault", "model", "check_name"),
    [
        (record(None, types=[]), "applications", "not_null:application_number"),
        (record("X", council=None), "applications", "not_null:council_name"),
        (record("X", status=None), "applications", "not_null:application_status"),
        (record("X", kind=None), "applications", "not_null:application_type"),
        (record("X", updated="soon"), "applications", "not_null:date_last_updated"),
        (record("A-1", types=[]), "applications", "unique"),
        (record("X", types=[None]), "categories", "not_null:development_type"),
        (record("X", types=["Pool", "Pool"]), "categories", "unique"),
    ],
)
def test_invalid_record_fails_data_test_and_skips_downstream_marts(
    spark, warehouse, fault, model, check_name
):
    with warehouse.update() as update:
        update.replace_all(
            {marts.COUNCIL_MART: spark.range(1), marts.CATEGORY_MART: spark.range(1)}
        )
    report = build.build(warehouse, make_raw_df(spark, fault))

    assert [result for result in report.results if result.status == "fail"] == [
        (model, check_name, "fail", 1)
    ]
    skipped = {
        marts.CATEGORY_MART,
        *([marts.COUNCIL_MART] if model == "applications" else []),
    }
    assert {
        result.model for result in report.results if result.status == "skipped"
    } == skipped
    assert {
        name
        for name in warehouse.tables().names()
        if warehouse.read(name).columns == ["id"]
    } == skipped
    with pytest.raises(DataTestError, match=check_name):
        report.raise_on_failure()


def test_mart_data_tests_detect_invalid_rows(spark):
    mart_df = marts.category_activity(
        staging.stage_with_types(make_raw_df(spark, record("X", council=None)))
    )
    undercounted_df = mart_df.withColumn(
        "application_count", F.col("application_count") - 1
    )
    report = build.run_tests(undercounted_df, checks.CATEGORY_MART_TESTS)
    failure_counts = {
        result.check_name: result.n
        for result in report.results
        if result.status == "fail"
    }
    assert failure_counts == {"not_null:council_name": 1, "positive_count": 3}


def test_duplicate_record_counts_once_but_quadruples_total_cost(spark):
    mart_df = marts.category_activity(
        staging.stage_with_types(make_raw_df(spark, VALID_RECORDS[0]))
    )
    pool_row = mart_df.where(
        "council_name = 'Alder' AND development_type = 'Pool'"
    ).first()
    assert (pool_row.application_count, pool_row.total_development_cost) == (1, 400.0)


def test_quarantines_invalid_records_unchanged_and_builds_from_valid_records(
    spark, warehouse
):
    invalid_records = [
        record("X", parcels=["9/P"]),
        record("X", status=None),
        record("Y", types=[None, None]),
    ]
    assert build.build_from_accepted(
        warehouse, make_raw_df(spark, *invalid_records)
    ).passed
    assert_same_rows(warehouse.read(marts.COUNCIL_MART), EXPECTED_COUNCIL_MART)
    assert_same_rows(warehouse.read(marts.CATEGORY_MART), EXPECTED_CATEGORY_MART)

    quarantined_df = warehouse.read(build.QUARANTINED_RECORDS)
    assert_same_rows(
        quarantined_df.drop("reasons"),
        make_input_df(spark, "raw_applications", invalid_records),
    )
    assert sorted(row.reasons for row in quarantined_df.collect()) == [
        ["null:application_status", "repeated:application_number"],
        ["null:development_type", "repeated:development_type"],
        ["repeated:application_number"],
    ]


def test_strict_staging_rejects_unparseable_timestamp_but_allows_null(spark):
    assert (
        len(
            staging.stage_applications(
                make_raw_df(spark, record(updated=None)), strict=True
            ).collect()
        )
        == 6
    )
    with pytest.raises(Exception, match="Unreadable update time: '2025-01-01'"):
        staging.stage_applications(
            make_raw_df(spark, record(updated="2025-01-01")), strict=True
        ).collect()


def test_staging_drops_unknown_source_columns(spark):
    assert (
        len(
            staging.stage_applications(
                make_raw_df(spark).withColumn("applicant", F.lit("private"))
            ).columns
        )
        == 8
    )


@pytest.mark.parametrize(
    ("day", "kept"), [(" 2025-01-01 ", 4), ("2025-03-02", 1), (" ", 6), (None, 6)]
)
def test_updated_since_is_inclusive_and_optional(spark, day, kept):
    applications_df = staging.stage_applications(
        make_raw_df(spark, record(updated=None))
    )
    assert filters.updated_since(applications_df, day).count() == kept


def test_filter_records_applies_criteria_and_rejects_unknown_filters(spark):
    records_df = make_flattened_df(spark, VALID_RECORDS)
    since = date(2025, 1, 1)
    filtered_df = filters.filter_records(
        records_df, councils=["Alder"], statuses=[], cost_to=300.5, updated_from=since
    )
    assert [row.application_number for row in filtered_df.collect()] == ["A-1"]
    with pytest.raises(ValueError, match="council"):
        filters.filter_records(records_df, council="Alder")
