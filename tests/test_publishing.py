"""Tests for the dashboard export, the refresh pipeline and the CLI that runs them."""

from __future__ import annotations

import csv
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lodgeline import cli
from lodgeline.operators import marts
from lodgeline.operators.staging import stage_with_types
from lodgeline.plans import export, ingest, refresh
from lodgeline.queries import publishing
from lodgeline.storage.files import TemporaryFolder
from lodgeline.storage.site import CsvFile, Site
from tests.building import (
    make_feed_record,
    make_input_df,
    page,
    record,
    run,
    write_tables,
)
from tests.comparing import assert_matches_sql


@pytest.fixture
def site(spark, tmp_path) -> Site:
    return Site(spark, str(tmp_path / "site"))


def read_csv_rows(site: Site, name: str) -> list[dict]:
    """Read a published CSV file without Spark, as a downstream consumer would."""
    with Path(site.root, f"{name}.csv").open(encoding="utf-8", newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def read_site_files(site: Site) -> dict[str, str]:
    """Return the contents of each site file by name, excluding the checksums Hadoop writes for local files."""
    return {
        path.name: path.read_text()
        for path in Path(site.root).iterdir()
        if path.suffix != ".crc"
    }


def test_export_overwrites_previous_export_with_sorted_aggregate_csv(
    spark, site, tmp_path
):
    publishing.export_dashboard_snapshot(
        spark, write_tables(tmp_path / "old", raw_applications=[record()]), site.root
    )
    councils = [" padded ", 'a "quoted", name', "back\\slash", "line\r\nbreak", "É"]
    records = [
        record(f"SECRET-{council}", council, parcels=["SECRET/P"])
        for council in reversed(councils)
    ]
    publishing.export_dashboard_snapshot(
        spark, write_tables(tmp_path / "new", raw_applications=records), site.root
    )

    for name, keys in (
        (export.COUNCIL_FILE, marts.COUNCIL_KEYS),
        (export.CATEGORY_FILE, marts.CATEGORY_KEYS),
    ):
        rows = read_csv_rows(site, name)
        assert list(rows[0]) == [*keys, *marts.MEASURES]
        assert [row["council_name"] for row in rows] == councils
    assert read_csv_rows(site, export.METADATA_FILE)[0]["total_applications"] == "5"
    assert sorted(read_site_files(site)) == [
        "category_activity.csv",
        "council_activity.csv",
        "snapshot_metadata.csv",
    ]
    assert "SECRET" not in str(read_site_files(site))

    dashboard = export.Dashboard(site)
    assert dashboard.summary().distinct_councils == 5
    assert dashboard.status_choices().collect() == [
        ("category", "Determined"),
        ("council", "Determined"),
    ]


def test_costs_round_trip_without_scientific_notation(spark, site, tmp_path):
    costs = {"a": 42526649.94999999, "b": 1e22, "c": -1.5e-7, "d": 100.0, "e": math.inf}
    input_dir = write_tables(
        tmp_path / "data",
        raw_applications=[record(name, name, cost=costs[name]) for name in costs],
    )
    exported_df = publishing.export_dashboard_snapshot(spark, input_dir, site.root)
    written_costs = [
        row["total_development_cost"]
        for row in read_csv_rows(site, export.COUNCIL_FILE)
    ]
    assert written_costs == [
        "42526649.94999999",
        "10000000000000000000000.0",
        "-0.00000015",
        "100.0",
        "Infinity",
    ]
    assert (
        dict(exported_df.select("council_name", "total_development_cost").collect())
        == costs
    )


def test_export_writes_given_provenance_and_leaves_site_unchanged_on_failure(
    spark, site
):
    records = stage_with_types(make_input_df(spark, "raw_applications", [record()]))
    export.export_records(
        site,
        records,
        export.Provenance(12, "2024-02-03", datetime(2026, 1, 2, tzinfo=UTC)),
    )
    (metadata,) = read_csv_rows(site, export.METADATA_FILE)
    assert list(metadata.values())[:3] == [
        "2026-01-02 00:00:00.000000Z",
        "12",
        "2024-02-03",
    ]

    files_before = read_site_files(site)
    failing_df = spark.range(3).where(F.assert_true(F.col("id") < 2, "lost").isNull())
    with pytest.raises(Exception, match="lost"):
        site.publish(
            {
                export.COUNCIL_FILE: CsvFile(spark.range(1)),
                export.CATEGORY_FILE: CsvFile(failing_df),
            }
        )
    assert read_site_files(site) == files_before


def test_target_file_is_overwritten_when_plain_rename_fails(spark, tmp_path):
    staging_dir = TemporaryFolder(spark, str(tmp_path), "drafts")
    target = tmp_path / "figures.csv"
    staging_dir.create_text("draft", "new")
    target.write_text("old")
    methods = {
        name: getattr(staging_dir._system, name)
        for name in ("isDirectory", "getUri", "getConf")
    }
    staging_dir._system = SimpleNamespace(rename=lambda *_: False, **methods)
    staging_dir.put_in_place("draft", str(target))
    assert target.read_text() == "new"


def test_each_mart_has_independent_status_filter(spark, site):
    rows = [
        record("a", "Alder"),
        record("b", "Birch"),
        record("c", "Birch"),
        record("d", "Cedar", "Withdrawn"),
    ]
    export.export_records(
        site,
        stage_with_types(make_input_df(spark, "raw_applications", rows)),
        export.Provenance(),
    )
    dashboard = export.Dashboard(
        site, council_status="Determined", category_status="Withdrawn"
    )
    assert [
        row.council_name
        for row in dashboard.detail_table(export.COUNCIL_FILE).collect()
    ] == ["Birch", "Alder"]
    assert [
        row.council_name
        for row in dashboard.detail_table(export.CATEGORY_FILE).collect()
    ] == ["Cedar"]


def test_snapshot_metadata(spark, data_dir):
    metadata = publishing.snapshot_metadata(spark, data_dir)
    assert abs(metadata.first().export_generated_at - datetime.now()) < timedelta(
        minutes=5
    )
    assert_matches_sql(
        metadata.drop("export_generated_at"), publishing.SNAPSHOT_SUMMARY_SQL, data_dir
    )


def test_second_release_overwrites_first(spark, awkward_dir, site, tmp_path):
    report = publishing.republish_dashboard(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        report.drop("export_generated_at"), publishing.RELEASE_FIGURES_SQL, awkward_dir
    )
    export_times = {
        row.release_number: row.export_generated_at.astimezone(UTC)
        for row in report.collect()
    }
    assert export_times == {
        1: datetime(2026, 1, 1, tzinfo=UTC),
        2: datetime(2026, 1, 2, tzinfo=UTC),
    }
    assert (
        read_csv_rows(site, export.METADATA_FILE)[0]["snapshot_record_limit"] == "5000"
        and len(read_site_files(site)) == 3
    )


def test_detail_tables_include_all_rows_without_status_filter(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, raw_applications=[record("a"), record("b", status="Withdrawn")]
    )
    details_df = publishing.dashboard_detail_tables(
        spark, input_dir, status=None
    ).where("mart = 'council'")
    assert sorted(details_df.select("position", "application_status").collect()) == [
        (1, "Determined"),
        (2, "Withdrawn"),
    ]


def test_refresh_recovers_from_failure_and_publishes_only_valid_run(
    spark, warehouse, site, monkeypatch
):
    def run_refresh(runs, pages):
        return refresh.refresh(
            warehouse,
            site,
            make_input_df(spark, "ingest_runs", runs),
            make_input_df(spark, "feed_pages", pages),
        )

    runs, pages = [run(2, 3, updated_from=" 2024-06-01")], [
        page(2, 1, [make_feed_record(council="Good")], TotalPages=1)
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Site, "_write", lambda *_: 1 / 0)
        run_refresh(runs, pages)
    assert read_site_files(site) == {}

    assert run_refresh(runs, pages).run_id == 2
    (metadata,) = read_csv_rows(site, export.METADATA_FILE)
    assert (
        metadata["snapshot_record_limit"],
        metadata["application_last_updated_from"],
    ) == ("300", "2024-06-01")

    runs += [run(1, 1), run(3, 1), run(4, 1), run(5, 2)]
    pages += [
        page(1, 1, [make_feed_record()]),
        page(3, 1, [make_feed_record()] * 2),
        page(4, 1, []),
        page(5, 1, [make_feed_record()]),
    ]
    assert run_refresh(runs, pages).run_id == 2
    assert [
        row["council_name"] for row in read_csv_rows(site, export.COUNCIL_FILE)
    ] == ["Good"]
    assert read_csv_rows(site, export.METADATA_FILE) == [metadata]


def test_cli_end_to_end_from_feed_pages_to_dashboard(
    spark, warehouse, site, tmp_path, capsys
):
    records = [
        make_feed_record("a", "Alder"),
        make_feed_record("b", "Birch"),
        make_feed_record("b", "Birch"),
    ]
    input_dir = write_tables(
        tmp_path / "data",
        ingest_runs=[run(1, 1, sample_size=7)],
        feed_pages=[page(1, 1, records)],
    )
    warehouse_args = ["--warehouse", warehouse.root]
    site_args = ["--site", site.root]

    assert cli.main(["build", *warehouse_args]) == 1
    assert "no table 'raw_applications'" in capsys.readouterr().err
    assert cli.main(["refresh", "--data", input_dir, *warehouse_args, *site_args]) == 1
    assert cli.main(["ingest", "--data", input_dir, *warehouse_args]) == 0
    assert cli.main(["build", *warehouse_args]) == 1
    assert "applications unique (1)" in capsys.readouterr().err

    assert cli.main(["build", "--quarantine", *warehouse_args]) == 0
    assert cli.main(["export", *warehouse_args, *site_args]) == 0
    capsys.readouterr()
    assert cli.main(["dashboard", *site_args]) == 0
    stdout = capsys.readouterr().out
    assert (
        "snapshot_record_limit: 7" in stdout
        and "Alder" in stdout
        and "Birch" not in stdout
    )

    excluded_councils_sql = "SELECT DISTINCT council_name FROM stg_applications ANTI JOIN council_mart USING (council_name)"
    assert cli.main(["sql", excluded_councils_sql, *warehouse_args]) == 0
    assert "Birch" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("pages", "reason"),
    [([], "page missing"), ([page(1, 1, "", 503)], "http_error, HTTP 503")],
)
def test_ingest_command_exits_nonzero_on_failed_run(
    spark, warehouse, tmp_path, capsys, pages, reason
):
    input_dir = write_tables(
        tmp_path / "data", ingest_runs=[run(1, 1)], feed_pages=pages
    )
    assert cli.main(["ingest", "--data", input_dir, "--warehouse", warehouse.root]) == 1
    assert f"failed at page 1 ({reason})" in capsys.readouterr().err


def test_query_command_persists_tables_and_saves_results(
    spark, warehouse, awkward_dir, tmp_path
):
    output_path = str(tmp_path / "saved")
    path_args = [
        "--data",
        awkward_dir,
        "--warehouse",
        warehouse.root,
        "--save",
        output_path,
    ]
    assert cli.main(["query", "mart_council_activity", *path_args]) == 0
    assert (
        spark.read.parquet(output_path).count()
        == warehouse.read(marts.COUNCIL_MART).count()
        > 0
    )


def test_ingest_command_loads_undeclared_fields_with_schema_inference(
    spark, warehouse, tmp_path
):
    pages = [
        page(1, 1, [make_feed_record(Zoning="old")]),
        page(2, 1, [make_feed_record(Zoning="R2")]),
    ]
    input_dir = write_tables(
        tmp_path / "data", ingest_runs=[run(1, 1), run(2, 1)], feed_pages=pages
    )
    assert (
        cli.main(
            [
                "ingest",
                "--infer-schema",
                "--data",
                input_dir,
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert warehouse.read(ingest.INFERRED_RAW_TABLE).select("zoning").collect() == [
        ("R2",)
    ]
