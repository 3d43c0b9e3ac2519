"""Builders for small test input tables. All records, addresses and responses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lodgeline.operators.staging import flatten_records
from lodgeline.schemas import INPUT_TABLES


def make_feed_record(
    number: str | None = "A-1",
    council: str | None = "Alder",
    status: str | None = "Determined",
    kind: str | None = "Development Application",
    cost: float | None = 100.0,
    updated: str | None = "2025-01-01T00:00:00",
    types: Sequence[str | None] | None = ("Dwelling",),
    parcels: Sequence[str | None] | None = (),
    **other_fields,
) -> dict:
    """Build a record with the feed's JSON keys."""
    return {
        "PlanningPortalApplicationNumber": number,
        "Council": {"CouncilName": council},
        "ApplicationStatus": status,
        "ApplicationType": kind,
        "CostOfDevelopment": cost,
        "DateLastUpdated": updated,
        "DevelopmentType": (
            None if types is None else [{"DevelopmentType": label} for label in types]
        ),
        "Location": (
            None
            if parcels is None
            else [{"FullAddress": "1 Example St", "LotPlan": lot} for lot in parcels]
        ),
        **other_fields,
    }


def lowercase_keys(value):
    """Recursively lowercase a feed record's keys to match the table schema."""
    if isinstance(value, dict):
        return {key.lower(): lowercase_keys(child) for key, child in value.items()}
    return (
        [lowercase_keys(element) for element in value]
        if isinstance(value, list)
        else value
    )


def record(*values, **fields) -> dict:
    """Build a `raw_applications` row."""
    return lowercase_keys(make_feed_record(*values, **fields))


def make_delivery(
    delivery_id: int, *values, received: str = "2026-01-02T02:00:00", **fields
) -> dict:
    """Build an `application_updates` row."""
    return {
        "delivery_id": delivery_id,
        "received_at": datetime.fromisoformat(received),
        **record(*values, **fields),
    }


def run(run_id: int, page_count: int | None = 5, **settings) -> dict:
    """Build an `ingest_runs` row. Higher run IDs have later start times."""
    started_at = datetime(2025, 3, 1) + timedelta(hours=run_id)
    return {
        "run_id": run_id,
        "started_at": started_at,
        "page_count": page_count,
        **settings,
    }


def page(
    run_id: int,
    number: int,
    content: list | str | None,
    status: int | None = 200,
    **envelope,
) -> dict:
    """Build a `feed_pages` row. `content` is either a list of records to wrap in an envelope or the raw body."""
    body = (
        json.dumps({**envelope, "Application": content})
        if isinstance(content, list)
        else content
    )
    fetched_at = datetime(2025, 3, 1) + timedelta(hours=run_id, seconds=number)
    return {
        "run_id": run_id,
        "page_number": number,
        "fetched_at": fetched_at,
        "http_status": status,
        "body": body,
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def make_flattened_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a flattened DataFrame from `raw_applications` rows."""
    return flatten_records(make_input_df(spark, "raw_applications", rows))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a folder and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
