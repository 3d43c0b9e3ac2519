"""Archive, validate and parse response pages into the raw table, which is replaced only after a complete run."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lodgeline.functions.variants import json_type_or_integer
from lodgeline.operators.joins import broadcast_if_small, semi_join
from lodgeline.operators.json_fields import profile_fields, infer_majority_schema
from lodgeline.operators.pages import with_archive_labels
from lodgeline.operators.runs import (
    LoadedRun,
    is_loaded,
    collect_latest_runs,
    pages_read_by,
    run_outcomes,
)
from lodgeline.operators.skew import repartition_if_small, repartition_selection
from lodgeline.plans.fetch import fetch_runs
from lodgeline.schemas import INPUT_TABLES
from lodgeline.session import run_concurrently
from lodgeline.sources.envelopes import (
    is_http_success,
    json_records,
    validate_pages,
    lossless_records,
    raw_records,
    record_lines,
)
from lodgeline.sources.feed import PAGE_KEY, HttpFeed
from lodgeline.sources.tables import create_small_dataframe
from lodgeline.storage.scratch import materialize
from lodgeline.storage.warehouse import WarehouseSnapshot, Transaction, Warehouse

PAGE_ARCHIVE = "page_archive"
INGEST_LOG = "ingest_log"
LOADED_RECORDS = "loaded_records"
RAW_TABLE = "raw_applications"
INFERRED_RAW_TABLE = "raw_applications_inferred"


def get_source_run(tables: WarehouseSnapshot, name: str) -> LoadedRun | None:
    """Return the run that a table was last built from, if any."""
    run_metadata = tables.note(f"run:{name}")
    return LoadedRun(**run_metadata) if run_metadata else None


def set_source_run(txn: Transaction, name: str, run: LoadedRun | None) -> None:
    """Record a table's source run in the same commit as the table."""
    txn.set_note(f"run:{name}", run and asdict(run))


def _drop_superseded_failures(archived_pages: DataFrame) -> DataFrame:
    """Drop failed requests for pages that also have a successful response."""
    is_success = F.coalesce(is_http_success(), F.lit(False))
    unresolved_failures = archived_pages.where(~is_success).join(
        archived_pages.where(is_success), PAGE_KEY, "left_anti"
    )
    return archived_pages.where(is_success).unionByName(unresolved_failures)


def archive_pages(warehouse: Warehouse, runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Append the runs' pages to the archive, skipping those already present, and return their archived rows.

    Successful responses are stored verbatim, even if malformed. Failed requests are stored without a body, so
    downstream jobs can use the archive in place of the pages; a later successful response supersedes them.
    Files are sorted by run, so a filter on run ids skips the rest of the archive.
    """
    new_pages = repartition_if_small(pages).withColumn(
        "body", F.when(is_http_success(), F.col("body"))
    )

    def append_pages(txn: Transaction, unarchived_pages: DataFrame) -> DataFrame:
        return txn.append(
            PAGE_ARCHIVE,
            with_archive_labels(unarchived_pages, runs).sortWithinPartitions(*PAGE_KEY),
        )

    with warehouse.update() as txn:
        if not txn.has(PAGE_ARCHIVE):
            return append_pages(txn, new_pages)
        in_run_range = F.col("run_id").between(
            *runs.agg(F.min("run_id"), F.max("run_id")).first()
        )
        existing_pages = semi_join(
            txn.read(PAGE_ARCHIVE).where(in_run_range), runs, ["run_id"]
        )
        archive_status = existing_pages.groupBy(*PAGE_KEY).agg(
            (F.count_if(is_http_success()) > 0).alias("was_answered")
        )
        joined = new_pages.join(
            broadcast_if_small(materialize(archive_status, "archived-pages")),
            PAGE_KEY,
            "left",
        )
        should_archive = F.col("was_answered").isNull() | (
            is_http_success() & ~F.col("was_answered")
        )
        return _drop_superseded_failures(
            existing_pages.unionByName(
                append_pages(txn, joined.where(should_archive).drop("was_answered"))
            )
        )


def load_raw_table(txn: Transaction, run: LoadedRun, pages: DataFrame) -> DataFrame:
    """Return a run's records, overwriting the raw table with them unless it already holds this run or a newer one."""
    records = raw_records(repartition_selection(pages.where(run.read_page()))).drop(
        "fetched_at"
    )
    current_run = get_source_run(txn, RAW_TABLE)
    if current_run == run:
        return txn.read(RAW_TABLE)
    if current_run and current_run > run:
        return materialize(records, "older-run")
    set_source_run(txn, RAW_TABLE, run)
    return txn.replace(RAW_TABLE, records)


def ingest_runs(warehouse: Warehouse, runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Ingest any number of fetched runs at once and return their outcomes.

    Pages are archived before validation. One commit then writes the ingest log, the loaded runs' records as
    JSON Lines and the raw table for the latest loaded run. Failed and empty runs are only logged.
    """
    archive = archive_pages(warehouse, runs, pages)
    with warehouse.update() as txn:
        previous_log = txn.read(INGEST_LOG) if txn.has(INGEST_LOG) else None
        outcomes = txn.replace(INGEST_LOG, run_outcomes(runs, archive))
        loaded_runs = unsaved_runs = outcomes.where(is_loaded())
        if previous_log is not None:
            txn.append(INGEST_LOG, previous_log.join(outcomes, "run_id", "left_anti"))
            unsaved_runs = loaded_runs.join(
                previous_log.where(is_loaded()), "run_id", "left_anti"
            )

        def save_records() -> None:
            txn.append(
                LOADED_RECORDS,
                record_lines(pages_read_by(unsaved_runs, archive)),
                "text",
            )

        def load_latest_run() -> None:
            for run in collect_latest_runs(loaded_runs):
                load_raw_table(txn, run, archive)

        run_concurrently(warehouse.spark, save_records, load_latest_run)
    return outcomes


def failure_reason(tables: WarehouseSnapshot, run_id: int, failed_page: int) -> str:
    """Describe why a run failed, using the archived page's validation result and HTTP status."""
    page = tables.read(PAGE_ARCHIVE).where(
        (F.col("run_id") == run_id) & (F.col("page_number") == failed_page)
    )
    result = (
        validate_pages(_drop_superseded_failures(page))
        .select("verdict", "http_status")
        .first()
    )
    if result is None:
        return "page missing"
    return (
        result.verdict
        if result.http_status is None
        else f"{result.verdict}, HTTP {result.http_status}"
    )


def new_run(
    spark: SparkSession,
    page_count: int | None,
    sample_size: int | None,
    updated_from: str | None,
) -> DataFrame:
    """Create a one-row DataFrame for a run starting now. Its id is in epoch microseconds to avoid collisions."""
    now = datetime.now(timezone.utc)
    run = (
        round(now.timestamp() * 1_000_000),
        now.replace(tzinfo=None),
        page_count,
        sample_size,
        updated_from,
    )
    return create_small_dataframe(spark, [run], INPUT_TABLES["ingest_runs"])


def ingest(
    warehouse: Warehouse,
    feed: HttpFeed,
    page_count: int | None = 1,
    sample_size: int | None = None,
    updated_from: str | None = None,
) -> Row:
    """Fetch and ingest one run, and return its outcome.

    A `page_count` of 1 samples `sample_size` records, a larger value fetches a snapshot of that many 100-record
    pages, and None fetches the full feed. `updated_from` requests only records updated since a `yyyy-MM-dd` date.
    """
    run = new_run(warehouse.spark, page_count, sample_size, updated_from)
    return ingest_runs(warehouse, run, fetch_runs(run, feed)).first()


def load_with_inferred_schema(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Rebuild the inferred-schema table from the records of all valid pages, preserving every field and its nesting.

    The load is lossless: values that the schema can't represent exactly are stored as JSON in the `misfits` column.
    """
    schema = infer_majority_schema(
        profile_fields(json_records(pages), json_type_or_integer)
    )
    return warehouse.replace(INFERRED_RAW_TABLE, lossless_records(pages, schema))


def infer_raw_table(warehouse: Warehouse) -> None:
    """Reload the raw table's source run into the inferred-schema table, keeping all source fields."""
    if run := get_source_run(warehouse.tables(), RAW_TABLE):
        load_with_inferred_schema(
            warehouse, warehouse.read(PAGE_ARCHIVE).where(run.read_page())
        )
