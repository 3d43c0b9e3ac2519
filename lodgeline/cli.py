"""The command line. A command exits with 1 if its run or its data tests fail."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lodgeline.errors import LodgelineError
from lodgeline.operators import dashboard
from lodgeline.operators.runs import MAX_PAGE_COUNT
from lodgeline.plans import build, export, ingest, refresh
from lodgeline.plans.fetch import fetch_runs
from lodgeline.queries.catalog import all_queries
from lodgeline.queries.inputs import read_runs_and_pages
from lodgeline.session import build_session
from lodgeline.sources.feed import HttpFeed
from lodgeline.sources.saved_files import read_saved_responses
from lodgeline.storage.site import Site
from lodgeline.storage.warehouse import Warehouse


def _fetch_runs_and_pages(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    if options.data:
        return read_runs_and_pages(spark, options.data)
    if options.saved_responses:
        return read_saved_responses(
            spark, options.saved_responses, options.page_count or MAX_PAGE_COUNT
        )
    page_count = None if options.whole_feed else options.page_count or 1
    run = ingest.new_run(spark, page_count, options.sample_size, options.updated_from)
    return run, fetch_runs(run, HttpFeed(options.url))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive and validate pages, and replace the raw table after a complete run with records."""
    warehouse = Warehouse(spark, options.warehouse)
    outcomes = ingest.ingest_runs(warehouse, *_fetch_runs_and_pages(spark, options))
    if options.infer_schema:
        ingest.infer_raw_table(warehouse)
    sorted_outcomes = outcomes.orderBy(["started_at", "run_id"], ascending=False)
    sorted_outcomes.drop("page_limit", "page_size", "date_filter").show(truncate=False)
    latest = sorted_outcomes.first()
    if latest and latest.outcome == "failed":
        reason = ingest.failure_reason(
            warehouse.tables(), latest.run_id, latest.failed_page
        )
        raise LodgelineError(
            f"Run {latest.run_id} failed at page {latest.failed_page} ({reason}) and was not loaded."
        )


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build and test the staging models and marts from the raw table."""
    warehouse = Warehouse(spark, options.warehouse)
    job = build.build_from_accepted if options.quarantine else build.build
    report = job(
        warehouse,
        warehouse.read(ingest.RAW_TABLE),
        ingest.get_source_run(warehouse.tables(), ingest.RAW_TABLE),
    )
    for model, check_name, status, n in report.results:
        print(f"{status:8}{model:15}{check_name:30}{'' if n is None else n}")
    report.raise_on_failure()
    print(report.summary)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the marts as CSV files."""
    site = Site(spark, options.site)
    for name, row_count in export.export_built(
        site, Warehouse(spark, options.warehouse).tables()
    ).items():
        print(f"{row_count} rows in {site.path(name)}")


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load, build and export the newest run that passes all tests."""
    warehouse = Warehouse(spark, options.warehouse)
    site = Site(spark, options.site)
    runs, pages = _fetch_runs_and_pages(spark, options)
    if options.url:
        ingest.archive_pages(warehouse, runs, pages)
    run = refresh.refresh(warehouse, site, runs, pages)
    if run is None or (options.url and run.run_id != runs.first().run_id):
        raise LodgelineError(
            "No run was complete, had records and passed the tests; nothing was published."
        )
    print(f"The dashboard shows run {run.run_id}, started at {run.started_at}.")


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the dashboard's charts and detail tables from the published files."""
    view = export.Dashboard(
        Site(spark, options.site), options.council_status, options.category_status
    )
    for name, value in view.summary().asDict().items():
        print(f"{name}: {value}")
    for label in ("application_status", "application_type"):
        dashboard.totals_by(view.mart(export.COUNCIL_FILE), label).show(
            options.rows, truncate=60
        )
    for mart in (export.COUNCIL_FILE, export.CATEGORY_FILE):
        view.ranking(mart).show(dashboard.TOP_BARS, truncate=60)
        view.detail_table(mart).show(options.rows, truncate=40)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over a warehouse's tables and the staging views."""
    tables = Warehouse(spark, options.warehouse).tables()
    tables.create_views()
    if tables.has(ingest.RAW_TABLE):
        build.publish_staging(tables.read(ingest.RAW_TABLE))
    spark.sql(options.statement).show(truncate=60)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    query = all_queries()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result = query(
        spark,
        options.data,
        **({"output_dir": options.warehouse} if accepts_output_dir else {}),
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lodgeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action, *dir_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for dir_option in dir_options:
            subparser.add_argument(f"--{dir_option}", required=True, metavar="FOLDER")
        return subparser

    ingest_cmd = add_command("ingest", _ingest, "warehouse")
    ingest_cmd.add_argument(
        "--infer-schema",
        action="store_true",
        help="also load the raw table with all its fields",
    )
    for load_cmd in (ingest_cmd, add_command("refresh", _refresh, "warehouse", "site")):
        source = load_cmd.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--url", help="fetch a new run from the feed at this address"
        )
        source.add_argument(
            "--data",
            metavar="FOLDER",
            help="take the runs in the ingest_runs and feed_pages tables",
        )
        source.add_argument(
            "--saved-responses",
            metavar="FOLDER",
            help="take responses saved as one file each; --page-count says what the snapshots asked for (default 50)",
        )
        paging = load_cmd.add_mutually_exclusive_group()
        paging.add_argument(
            "--page-count",
            type=int,
            help="pages of 100 records to take, up to 50; 1 takes a sample",
        )
        paging.add_argument("--whole-feed", action="store_true", help="take every page")
        load_cmd.add_argument(
            "--sample-size",
            type=int,
            help="records in a sample, up to 100 (default 50)",
        )
        load_cmd.add_argument(
            "--updated-from",
            metavar="YYYY-MM-DD",
            help="take only records updated since this day",
        )

    build_cmd = add_command("build", _build, "warehouse")
    build_cmd.add_argument(
        "--quarantine",
        action="store_true",
        help="set failing records aside and build from the rest",
    )
    add_command("export", _export, "warehouse", "site")
    dashboard_cmd = add_command("dashboard", _dashboard, "site")
    dashboard_cmd.add_argument(
        "--council-status",
        metavar="STATUS",
        help="rank and list councils for this status only",
    )
    dashboard_cmd.add_argument(
        "--category-status", metavar="STATUS", help="the same for development types"
    )
    dashboard_cmd.add_argument(
        "--rows", type=int, default=50, help="rows to print of each table (default 50)"
    )
    add_command("sql", _sql, "warehouse").add_argument("statement")

    query_cmd = add_command("query", _query, "data")
    query_cmd.formatter_class = argparse.RawDescriptionHelpFormatter
    query_cmd.epilog = "\n".join(
        f"{name}\n    {fn.__doc__.splitlines()[0]}"
        for name, fn in all_queries().items()
    )
    query_cmd.add_argument(
        "name",
        choices=all_queries(),
        metavar="NAME",
        help="one of the queries listed below",
    )
    query_cmd.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="keep the tables that the query publishes here",
    )
    query_cmd.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder and don't show it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.action(SparkSession.getActiveSession() or build_session(), options)
    except LodgelineError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
