"""Tests for ingestion from the feed into the raw table. The feed, its URL and its responses are fake."""

from __future__ import annotations

import io
import json
import urllib.error
from datetime import datetime

import pytest

from lodgeline.operators import runs as run_operators
from lodgeline.plans import ingest
from lodgeline.plans.fetch import fetch_runs
from lodgeline.queries import ingestion
from lodgeline.queries.inputs import read_runs_and_pages
from lodgeline.queries.sql_parts import RUNS
from lodgeline.session import session_settings
from lodgeline.sources.feed import HttpFeed
from lodgeline.sources.saved_files import read_saved_responses
from tests.building import make_feed_record, make_input_df, page, run, write_tables
from tests.comparing import assert_same_rows, run_duckdb_query


def ingest_rows(warehouse, runs, pages):
    spark = warehouse.spark
    return ingest.ingest_runs(
        warehouse,
        make_input_df(spark, "ingest_runs", runs),
        make_input_df(spark, "feed_pages", pages),
    )


def read_raw_application_numbers(warehouse) -> list[str]:
    return sorted(
        row.planningportalapplicationnumber
        for row in warehouse.read(ingest.RAW_TABLE).collect()
    )


def make_fake_feed(
    total_pages=3, report_total=True, trouble=None, pause_seconds=0.0, connections=1
) -> HttpFeed:
    """Build a feed that returns one record per page and echoes each request. `trouble` injects a failure on page 2."""

    def open_url(request, timeout):
        headers = {name.lower(): value for name, value in request.header_items()}
        page_number = int(headers["pagenumber"])
        if (page_number, trouble) == (2, "timeout"):
            raise TimeoutError
        if (page_number, trouble) == (2, "refusal"):
            raise urllib.error.HTTPError(
                request.full_url, 503, "busy", {}, io.BytesIO(b"try later")
            )
        envelope = {
            "Echo": {**headers, "timeout": timeout},
            "TotalPages": total_pages if report_total else None,
            "Application": (
                [{"PlanningPortalApplicationNumber": f"P-{page_number}"}]
                if page_number <= total_pages
                else []
            ),
        }
        response = io.BytesIO(
            b"<html>"
            if (page_number, trouble) == (2, "html")
            else json.dumps(envelope).encode()
        )
        response.status = 200
        return response

    return HttpFeed(
        "https://feed.example/applications",
        pause_seconds,
        connections=connections,
        open_url=open_url,
    )


def test_only_newer_complete_nonempty_run_replaces_raw_table(warehouse):
    ingest_rows(warehouse, [run(2, 1)], [page(2, 1, [make_feed_record("first")])])
    pages = [
        page(1, 1, [make_feed_record("old")]),
        page(3, 1, [make_feed_record("part")]),
        page(3, 2, "<html>"),
        page(4, 1, []),
    ]
    outcomes = ingest_rows(warehouse, [run(1, 1), run(3, 2), run(4, 1)], pages)
    assert_same_rows(
        outcomes.select("run_id", "outcome"),
        [(1, "loaded"), (3, "failed"), (4, "empty")],
    )
    assert read_raw_application_numbers(warehouse) == ["first"]

    pages = [
        page(5, 1, [make_feed_record("new")], TotalPages=1),
        page(5, 2, [make_feed_record("past the end")]),
    ]
    ingest_rows(warehouse, [run(5)], pages)
    assert read_raw_application_numbers(warehouse) == ["new"]


def test_rerun_after_failure_is_idempotent(warehouse, monkeypatch):
    records = [make_feed_record("a"), None]
    runs = [run(1, 1), run(2, 2)]
    pages = [page(1, 1, records), page(2, 1, "cut off {"), page(2, 2, "busy", 503)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest, "load_raw_table", lambda *_: 1 / 0)
        ingest_rows(warehouse, runs, pages)
    assert warehouse.tables().names() == [ingest.PAGE_ARCHIVE]

    for _ in range(2):
        ingest_rows(warehouse, runs, pages)
    assert_same_rows(
        warehouse.read(ingest.PAGE_ARCHIVE).select("body"),
        [(pages[0]["body"],), ("cut off {",), (None,)],
    )
    assert warehouse.read(ingest.LOADED_RECORDS).count() == 2
    assert warehouse.read(ingest.INGEST_LOG).count() == 2


def test_loaded_records_are_saved_in_full_as_json_lines(spark, warehouse, awkward_dir):
    ingest.ingest_runs(warehouse, *read_runs_and_pages(spark, awkward_dir))
    saved = [
        tuple(json.loads(line).values())
        for (line,) in warehouse.read(ingest.LOADED_RECORDS).collect()
    ]
    join_keys = "run_id, page_number, position"
    expected_sql = f"SELECT {join_keys}, coalesce(record, 'null') FROM json_records SEMI JOIN loaded_records USING ({join_keys})"
    _, expected = run_duckdb_query(f"WITH {RUNS} {expected_sql}", awkward_dir)
    assert sorted(saved) == sorted((*row[:3], json.loads(row[3])) for row in expected)


def test_run_outcomes_are_computed_across_page_blocks(spark, monkeypatch):
    monkeypatch.setattr(run_operators, "PAGES_PER_BLOCK", 4)
    runs = [run(1, None), run(2, None), run(3, 80), run(4, None), run(5, None)]
    pages = [
        *[page(1, page_number, [{}]) for page_number in range(1, 61)],
        *[page(2, page_number, [{}]) for page_number in (*range(1, 5), *range(9, 20))],
        *[page(3, page_number, [{}]) for page_number in range(1, 61)],
        *[page(4, page_number, [{}], TotalPages=8) for page_number in range(1, 20)],
        *[
            page(5, page_number, [{}], 500 if page_number == 12 else 200)
            for page_number in range(1, 13)
        ],
    ]
    outcomes = run_operators.run_outcomes(
        make_input_df(spark, "ingest_runs", runs),
        make_input_df(spark, "feed_pages", pages),
    )
    actual = outcomes.orderBy("run_id").select("record_count", "failed_page").collect()
    assert actual == [(60, None), (4, 5), (50, None), (8, None), (11, 12)]


def test_find_latest_loaded_runs_searches_back_to_oldest_run(spark):
    runs = make_input_df(
        spark, "ingest_runs", [run(run_id, 1) for run_id in range(200)]
    )
    pages = [
        page(0, 1, [make_feed_record()]),
        page(150, 1, [make_feed_record()] * 2),
        page(199, 1, [make_feed_record(status=None)]),
    ]
    pages = make_input_df(spark, "feed_pages", pages)
    assert [
        loaded_run.run_id
        for loaded_run in run_operators.find_latest_loaded_runs(runs, pages, 4)
    ] == [199, 150, 0]
    assert [
        loaded_run.run_id
        for loaded_run in run_operators.find_latest_loaded_runs(
            runs, pages, tested=True
        )
    ] == [0]


def test_sample_run_sends_settings_as_headers(warehouse):
    outcome = ingest.ingest(
        warehouse, make_fake_feed(), sample_size=500, updated_from=" 2025-01-01 "
    )
    (archived_page,) = warehouse.read(ingest.PAGE_ARCHIVE).collect()
    echo = json.loads(archived_page.body)["Echo"]
    assert json.loads(echo.pop("filters")) == {
        "filters": {"ApplicationLastUpdatedFrom": "2025-01-01"}
    }
    assert echo == {"pagesize": "100", "pagenumber": "1", "timeout": 30}
    assert outcome.outcome == "loaded" and read_raw_application_numbers(warehouse) == [
        "P-1"
    ]


def test_snapshot_run_is_rate_limited_and_stops_at_last_page(spark):
    fetched_df = fetch_runs(
        make_input_df(spark, "ingest_runs", [run(1, 10)]),
        make_fake_feed(pause_seconds=0.3),
    )
    pages = fetched_df.orderBy("page_number").collect()
    assert [row.page_number for row in pages] == [1, 2, 3]
    assert (pages[2].fetched_at - pages[1].fetched_at).total_seconds() >= 0.3
    assert json.loads(json.loads(pages[0].body)["Echo"]["filters"]) == {"filters": {}}


@pytest.mark.parametrize("report_total", [True, False])
def test_fetches_all_pages_over_multiple_connections(warehouse, report_total):
    outcome = ingest.ingest(
        warehouse, make_fake_feed(6, report_total, connections=2), page_count=None
    )
    assert outcome.outcome == "loaded"
    assert read_raw_application_numbers(warehouse) == [
        f"P-{page_number}" for page_number in range(1, 7)
    ]


@pytest.mark.parametrize(
    ("trouble", "status"), [("timeout", None), ("refusal", 503), ("html", 200)]
)
def test_failed_request_aborts_run(warehouse, trouble, status):
    outcome = ingest.ingest(warehouse, make_fake_feed(trouble=trouble), page_count=3)
    assert (outcome.outcome, outcome.failed_page) == ("failed", 2)
    assert_same_rows(
        warehouse.read(ingest.PAGE_ARCHIVE).select("page_number", "http_status"),
        [(1, 200), (2, status)],
    )
    assert not warehouse.tables().has(ingest.RAW_TABLE)


def test_successful_retry_after_http_error_is_archived_and_loaded(spark, warehouse):
    runs = make_input_df(spark, "ingest_runs", [run(1, 3)])
    feeds = [
        make_fake_feed(trouble=failure_mode)
        for failure_mode in ("refusal", "refusal", None, "refusal")
    ]
    outcomes = [
        ingest.ingest_runs(warehouse, runs, fetch_runs(runs, feed)).first().outcome
        for feed in feeds
    ]
    assert outcomes == ["failed", "failed", "loaded", "loaded"]
    assert read_raw_application_numbers(warehouse) == ["P-1", "P-2", "P-3"]
    archived_df = warehouse.read(ingest.PAGE_ARCHIVE).select(
        "page_number", "http_status"
    )
    assert_same_rows(archived_df, [(1, 200), (2, 503), (2, 200), (3, 200)])
    assert (
        warehouse.read(ingest.LOADED_RECORDS).count(),
        warehouse.read(ingest.INGEST_LOG).count(),
    ) == (3, 1)


def test_live_runs_stop_requesting_at_failure_or_page_limit(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(tmp_path, ingest_runs=[run(1, 4), run(2, 1)])
    monkeypatch.setattr(
        ingestion, "HttpFeed", lambda url: make_fake_feed(4, trouble="refusal")
    )
    with session_settings(
        spark, {ingestion.FEED_URL_SETTING: "https://feed.example/applications"}
    ):
        requests_df = ingestion.ingest_live_feed(spark, input_dir).select(
            "run_id", "page_number", "verdict"
        )
    assert_same_rows(requests_df, [(1, 1, "ok"), (1, 2, "http_error"), (2, 1, "ok")])


def test_requests_are_planned_but_not_sent_without_feed_url(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, ingest_runs=[run(1, 2), run(2, 0, sample_size=7), run(3, None)]
    )
    planned_df = ingestion.ingest_live_feed(spark, input_dir).select(
        "run_id", "page_number", "page_size", "verdict"
    )
    expected_requests = [(1, 1, 100), (1, 2, 100), (2, 1, 7), (3, 1, 100)]
    assert_same_rows(
        planned_df, [(*request, "not_sent") for request in expected_requests]
    )


def test_saved_responses_are_ingested_with_filenames_as_archive_labels(
    spark, warehouse, tmp_path
):
    files = {
        "da_sample_20250307T091502Z_raw.json": page(
            0, 0, [make_feed_record("sampled")]
        ),
        "da_snapshot_20250308T010000Z_page001_raw.json": page(
            0, 0, [make_feed_record("one")]
        ),
        "da_snapshot_20250308T010000Z_page002_raw.json": page(
            0, 0, [make_feed_record("two")]
        ),
        "da_snapshot_20250309T010000Z_page001_raw.json": page(
            0, 0, [make_feed_record("broke off")]
        ),
    }
    for filename, response in {
        **files,
        "da_sample_20250307T091502Z_loaded.json": {"body": "[]"},
    }.items():
        (tmp_path / filename).write_text(response["body"])
    outcomes = ingest.ingest_runs(
        warehouse, *read_saved_responses(spark, str(tmp_path), page_count=2)
    )
    assert outcomes.orderBy("started_at").select("started_at", "outcome").collect() == [
        (datetime(2025, 3, 7, 9, 15, 2), "loaded"),
        (datetime(2025, 3, 8, 1), "loaded"),
        (datetime(2025, 3, 9, 1), "failed"),
    ]
    assert read_raw_application_numbers(warehouse) == ["one", "two"]
    assert {
        row.archive_label for row in warehouse.read(ingest.PAGE_ARCHIVE).collect()
    } == set(files)
