"""Small test cases with expected results computed by hand, independently of the queries and their SQL."""

from __future__ import annotations

from datetime import date

import pytest

from lodgeline.errors import DataTestError
from lodgeline.plans import timeline_report
from lodgeline.queries import audits, projects, publishing, quality, timelines, volumes
from tests.building import make_delivery, record, write_tables
from tests.comparing import assert_same_rows


def make_dated_record(
    application_number: str | None,
    lodgement_date: str | None,
    decision_date: str | None,
    *args,
    **fields,
) -> dict:
    dates = {"LodgementDate": lodgement_date, "DeterminationDate": decision_date}
    return record(
        application_number,
        *args,
        **{"DevelopmentCategory": "Residential", **dates, **fields},
    )


def make_allowed_label_rows(**labels: str) -> list[dict]:
    return [{"field_name": name, "label": label} for name, label in labels.items()]


@pytest.fixture(scope="module")
def eight_records(tmp_path_factory) -> str:
    records = [
        make_dated_record("same day", "2024-01-10", "2024-01-10"),
        make_dated_record("over a leap day", "2024-02-20", "2024-03-01"),
        make_dated_record("slow", "2024-03-01", "2024-04-20", types=["Pool", None]),
        make_dated_record("backwards", "2024-03-05", "2024-03-04", types=[]),
        make_dated_record(
            "unreadable decision", "2024-03-31", "2024-02-30", status="Withdrawn"
        ),
        make_dated_record(
            "no lodgement", None, "2024-01-01", "Birch", updated="2025-12-30T12:00:00"
        ),
        *[make_dated_record("early", "2021-06-30", "2021-07-02")] * 2,
    ]
    labels = make_allowed_label_rows(
        council="Alder",
        status="Determined",
        category="Residential",
        development_type="Dwelling",
    )
    updates = [
        make_delivery(1, "slow"),
        make_delivery(2, "new"),
        make_delivery(3, "new"),
        make_delivery(4, None),
    ]
    data_dir = tmp_path_factory.mktemp("eight")
    return write_tables(
        data_dir,
        raw_applications=records,
        allowed_labels=labels,
        application_updates=updates,
    )


def test_timelines_use_calendar_days_and_first_exclusion_reason(spark, eight_records):
    assert_same_rows(
        timelines.timeline_days(spark, eight_records).drop(
            "council_name", "lodgement_date", "decision_date"
        ),
        [
            ("same day", 0, None),
            ("over a leap day", 10, None),
            ("slow", 50, None),
            ("backwards", None, "negative timeline"),
            ("unreadable decision", None, "missing decision date"),
            ("no lodgement", None, "missing lodgement date"),
            *[("early", 2, None)] * 2,
        ],
    )
    assert_same_rows(
        timelines.timeline_exclusions(spark, eight_records),
        [
            ("Determined", None, 5, 5 / 7),
            ("Determined", "negative timeline", 1, 1 / 7),
            ("Determined", "missing lodgement date", 1, 1 / 7),
            ("Withdrawn", "missing decision date", 1, 1.0),
        ],
    )


def test_timeline_statistics_ignore_excluded_records(spark, eight_records):
    assert_same_rows(
        timelines.timeline_summary(spark, eight_records).drop("development_category"),
        [
            ("Alder", date(2024, 1, 1), 3, 0, 1, 1, 20.0, 0, 10.0, 42.0, 50, False),
            ("Alder", date(2021, 4, 1), 2, 0, 0, 0, 2.0, 2, 2.0, 2.0, 2, True),
            ("Birch", None, 0, 1, 0, 0, *[None] * 6),
        ],
    )
    survival_df = timelines.timeline_survival(spark, eight_records).drop(
        "application_type"
    )
    assert_same_rows(
        survival_df,
        [(0, 6, 1, 5 / 6), (2, 5, 2, 3 / 6), (10, 3, 1, 2 / 6), (50, 2, 1, 1 / 6)],
    )


def test_first_extract_checklist_and_audit_counts(spark, eight_records):
    assert dict(audits.first_extract_checklist(spark, eight_records).collect()) == {
        "records": 8,
        "repeated_rows": 1,
        "repeated_numbers": 1,
        "councils": 2,
        "incomplete": 1,
        "unreadable_dates": 1,
        "negative_timelines": 1,
        "one_date_only": 2,
        "unknown_categories": 0,
        "unknown_types": 8,
        "unknown_statuses": 1,
        "before_mandate": 2,
    }
    date_order_df = audits.audit_date_order(spark, eight_records)
    assert_same_rows(
        date_order_df, [("Alder", 5, 1, 0, 1, 0), ("Birch", 0, 0, 1, 0, 0)]
    )
    duplicates_df = audits.audit_duplicates(spark, eight_records)
    assert_same_rows(
        duplicates_df, [("Alder", 7, 1, 0, 1, 0), ("Birch", 1, 0, 0, 0, 0)]
    )
    fanout_df = audits.profile_category_fanout(spark, eight_records)
    assert_same_rows(fanout_df, [(0, 1, 0.125, 0), (1, 6, 0.75, 6), (2, 1, 0.125, 2)])


def test_volumes_and_backlog(spark, eight_records):
    yearly_df = volumes.volume_by_period(spark, eight_records).where(
        "grain = 'year' AND dimension = 'council'"
    )
    expected = [
        (date(2021, 1, 1), "Alder", 2),
        (date(2024, 1, 1), "Alder", 5),
        (None, "Birch", 1),
    ]
    assert_same_rows(yearly_df.drop("grain", "dimension"), expected)
    backlog_df = volumes.undecided_backlog_by_month(spark, eight_records)
    expected_backlog = [
        (date(2021, 6, 30), 2, 0.0),
        (date(2024, 2, 29), 1, 9.0),
        (date(2024, 3, 31), 1, 30.0),
    ]
    assert_same_rows(backlog_df, [("Alder", *row) for row in expected_backlog])
    trend_df = volumes.volume_trend(spark, eight_records).where(
        "month_start IN ('2024-03-01', '2025-02-01')"
    )
    assert_same_rows(
        trend_df,
        [
            ("Alder", date(2024, 3, 1), 3, 5, None),
            ("Alder", date(2025, 2, 1), 0, 3, 0.0),
        ],
    )


def test_freshness_and_referential_integrity(spark, eight_records):
    freshness_df = quality.dq_freshness(spark, eight_records).select(
        "council_name", "age_hours", "verdict"
    )
    assert_same_rows(
        freshness_df,
        [(None, 36.0, "warn"), ("Birch", 36.0, "warn"), ("Alder", 365 * 24.0, "error")],
    )
    assert_same_rows(
        quality.dq_relationships(spark, eight_records),
        [
            ("update_to_application", "new", 2),
            ("application_to_council", "Birch", 1),
            ("category_to_type", "Pool", 1),
        ],
    )


def test_charts_sort_by_count_desc_then_label_and_rankings_keep_top_20(spark, tmp_path):
    names = [f"N{i:02}" for i in range(23)]
    records = [record(name, name, types=[name]) for name in reversed(names)]
    records += [
        record(f"W{i}", "N22", "Withdrawn", "Review", types=["N21"]) for i in range(2)
    ]
    records += [
        record(f"C{i}", "N20", "Cancelled", "Appeal", types=["N20"]) for i in range(2)
    ]
    data_dir = write_tables(tmp_path, raw_applications=records)

    baseline_counts = [(name, 1) for name in names]
    assert publishing.topk_councils(spark, data_dir).collect() == [
        ("N20", 3),
        ("N22", 3),
        *baseline_counts[:18],
    ]
    assert publishing.topk_categories(spark, data_dir).collect() == [
        ("N20", 3),
        ("N21", 3),
        *baseline_counts[:18],
    ]
    assert (
        publishing.topk_councils(spark, data_dir, "Determined").collect()
        == baseline_counts[:20]
    )
    assert publishing.topk_categories(spark, data_dir, "Withdrawn").collect() == [
        ("N21", 2)
    ]
    status_totals_df = publishing.agg_status_totals(spark, data_dir)
    assert status_totals_df.collect() == [
        ("Determined", 23),
        ("Cancelled", 2),
        ("Withdrawn", 2),
    ]
    assert publishing.agg_type_totals(spark, data_dir).collect()[1:] == [
        ("Appeal", 2),
        ("Review", 2),
    ]
    top_councils_df = publishing.dashboard_charts(spark, data_dir).where(
        "chart = 'council' AND position = 1"
    )
    expected = [
        (None, "N20", 3),
        ("Determined", "N00", 1),
        ("Withdrawn", "N22", 2),
        ("Cancelled", "N20", 2),
    ]
    assert_same_rows(top_councils_df.drop("chart", "position"), expected)


def test_links_resubmissions_and_modifications_on_same_parcel(spark, tmp_path):
    def make_parcel_record(
        application_number: str, lodgement_date: str, parcel: str = "1/A", **fields
    ) -> dict:
        return record(
            application_number,
            parcels=[parcel],
            SubmissionDate=lodgement_date,
            LodgementDate=lodgement_date,
            **fields,
        )

    modification_fields = {"kind": "Modification Application"}
    records = [
        make_parcel_record("first", "2024-01-01"),
        make_parcel_record("second", "2024-03-31"),
        make_parcel_record("third", "2024-06-30"),
    ]
    records += [
        make_parcel_record("change", "2024-06-30", **modification_fields),
        make_parcel_record("elsewhere", "2024-06-30", "2/B", **modification_fields),
    ]
    data_dir = write_tables(tmp_path, raw_applications=records)
    assert_same_rows(
        projects.probable_resubmissions(spark, data_dir),
        [("second", "first", "Alder", 100.0, 90)],
    )
    links_df = projects.modification_links(spark, data_dir).drop("lodgement_date")
    assert_same_rows(links_df, [("change", "second", 91), ("elsewhere", None, None)])


def test_volume_shift_to_slower_council_is_attributed_to_mix_effect(spark, tmp_path):
    records = [
        make_dated_record("a", "2023-01-01", "2023-01-11"),
        make_dated_record("b", "2023-01-01", "2023-01-31", "Birch"),
    ]
    records += [
        make_dated_record("c", "2024-01-01", "2024-01-19"),
        *[make_dated_record("d", "2024-01-01", "2024-01-31", "Birch")] * 3,
    ]
    effects_df = timelines.timeline_mix_effects(
        spark, write_tables(tmp_path, raw_applications=records)
    )
    assert_same_rows(
        effects_df.where("dimension = 'council'").drop("dimension"),
        [
            (2024, "Alder", 1, 1, -3.5, 3.0, False),
            (2024, "Birch", 3, 1, 7.5, 0.0, False),
        ],
    )


def test_report_deduplicates_applications_and_is_unchanged_by_failed_run(
    spark, tmp_path, monkeypatch
):
    records = [
        make_dated_record("a", "2021-08-01", None),
        make_dated_record("b", "2021-06-01", "2021-06-05", " ALDER "),
        record(None),
    ]
    decision_update = make_delivery(
        1, "a", LodgementDate="2021-08-01", DeterminationDate="2021-08-08"
    )
    data_dir = write_tables(
        tmp_path / "data",
        raw_applications=records,
        application_updates=[decision_update],
    )
    report_df = timelines.publish_timeline_report(spark, data_dir, str(tmp_path)).where(
        "dimension = 'council'"
    )

    original_yearly_report = timeline_report.yearly_report
    monkeypatch.setattr(
        timeline_report,
        "yearly_report",
        lambda staged_df, labels: original_yearly_report(staged_df.limit(1), labels),
    )
    with pytest.raises(DataTestError, match="counts 1 of 2"):
        timelines.publish_timeline_report(spark, data_dir, str(tmp_path))
    assert_same_rows(
        report_df, [("council", "alder", 2021, 2, 0, 0, 0, 2, 5.5, 5.5, True)]
    )
