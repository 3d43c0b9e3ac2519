"""Streaming jobs over ingest output: response pages and completed runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.operators.joins import broadcast_if_small, union_all
from lodgeline.operators.staging import stage_applications
from lodgeline.plans.refresh import refresh_marts
from lodgeline.session import run_concurrently
from lodgeline.sources.envelopes import is_valid_page, validate_pages, raw_records
from lodgeline.sources.feed import PAGE_KEY
from lodgeline.storage.warehouse import WarehouseSnapshot, Transaction
from lodgeline.streaming.job import StreamJob

LANDED_RECORDS = "landed_records"
PAGE_STATUSES = "page_verdicts"
QUARANTINED_PAGES = "quarantined_pages"


def land_pages(pages: DataFrame) -> StreamJob:
    """Append records from valid pages as they arrive. Quarantine other pages with their body and validation status."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        def validate_batch() -> None:
            status_df = txn.append(
                PAGE_STATUSES,
                validate_pages(batch_df).select(*PAGE_KEY, "verdict", "record_count"),
            )
            invalid_df = broadcast_if_small(
                status_df.where(~is_valid_page()).drop("record_count")
            )
            txn.append(QUARANTINED_PAGES, batch_df.join(invalid_df, PAGE_KEY))

        run_concurrently(
            txn.spark,
            validate_batch,
            lambda: txn.append(LANDED_RECORDS, raw_records(batch_df)),
        )

    return StreamJob("land_pages", pages, apply_batch)


def summarize_landed_pages(snapshot: WarehouseSnapshot) -> DataFrame:
    """Count `land_pages` output per run: valid and quarantined pages, records and distinct application numbers."""
    grouped = stage_applications(snapshot.read(LANDED_RECORDS), "run_id").groupBy(
        "run_id", "application_number"
    )
    df = union_all(
        [
            snapshot.read(PAGE_STATUSES)
            .where(is_valid_page())
            .select("run_id", F.lit(1).alias("good_pages")),
            snapshot.read(QUARANTINED_PAGES).select(
                "run_id", F.lit(1).alias("quarantined_pages")
            ),
            grouped.count().select(
                "run_id",
                F.col("count").alias("record_count"),
                F.col("application_number")
                .isNotNull()
                .cast("int")
                .alias("distinct_numbers"),
            ),
        ]
    )
    return df.groupBy("run_id").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in df.columns[1:]]
    )


def refresh_on_finished_runs(
    runs_df: DataFrame, read_pages: Callable[[], DataFrame]
) -> StreamJob:
    """Refresh the marts whenever an incoming run is newer than the published one and passes the quality checks.

    `read_pages` is called for every batch so that pages saved since the stream started are included.
    """
    return StreamJob(
        "refresh_marts",
        runs_df,
        lambda txn, batch_df: refresh_marts(txn, batch_df, read_pages()),
    )
