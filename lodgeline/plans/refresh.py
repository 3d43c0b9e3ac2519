"""End-to-end pipeline from response pages to dashboard files. Only runs that pass all data tests are published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.operators.checks import build_unvalidated_models
from lodgeline.operators.runs import LoadedRun, find_latest_loaded_runs
from lodgeline.plans.build import SNAPSHOT_SUMMARY, build_models
from lodgeline.plans.export import METADATA_FILE, export_built
from lodgeline.plans.ingest import load_raw_table, set_source_run, get_source_run
from lodgeline.schemas import RAW_RECORD
from lodgeline.sources.tables import create_small_dataframe
from lodgeline.storage.site import Site
from lodgeline.storage.warehouse import WarehouseSnapshot, Transaction, Warehouse


def published_run(tables: WarehouseSnapshot) -> LoadedRun | None:
    """Return the run that both marts were built from, if any."""
    return get_source_run(tables, SNAPSHOT_SUMMARY)


def published_mart(tables: WarehouseSnapshot, name: str) -> DataFrame:
    """Return a refreshed mart with its source `run_id` as the first column. It is empty until a run is published."""
    run = published_run(tables)
    if run:
        mart = tables.read(name)
    else:
        models = build_unvalidated_models(
            create_small_dataframe(tables.spark, [], RAW_RECORD)
        )
        (mart,) = [model for tests, model in models.items() if tests.model == name]
    return mart.select(F.lit(run and run.run_id).cast("bigint").alias("run_id"), "*")


def refresh_marts(txn: Transaction, runs: DataFrame, pages: DataFrame) -> None:
    """Rebuild the raw table and both marts from the latest run that passes the data tests.

    Runs that failed, are empty, fail a data test or are no newer than the published run are ignored.
    """
    current_run = published_run(txn)
    candidate_runs = runs.where(current_run.precedes_run()) if current_run else runs
    for run, run_pages in find_latest_loaded_runs(
        candidate_runs, pages, tested=True
    ).items():
        build_models(txn, load_raw_table(txn, run, run_pages), run).raise_on_failure()


def refresh(
    warehouse: Warehouse, site: Site, runs: DataFrame, pages: DataFrame
) -> LoadedRun | None:
    """Load, build, test and export the latest valid run, and return the run that the dashboard now shows.

    The warehouse tracks its current run and the run last exported to `site`, so a rerun after an interruption
    executes only the stages that are out of date.
    """
    with warehouse.update() as txn:
        refresh_marts(txn, runs, pages)
    with warehouse.update() as txn:
        run = published_run(txn)
        if run and not (
            run == get_source_run(txn, site.root) and site.has(METADATA_FILE)
        ):
            export_built(site, txn)
            set_source_run(txn, site.root, run)
    return run
