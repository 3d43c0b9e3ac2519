"""Queries that merge the daily updates into the snapshot and track changes over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lodgeline.operators import history, marts, merge
from lodgeline.operators.joins import union_all
from lodgeline.operators.staging import HEADLINE_COLUMNS, stage_applications
from lodgeline.plans import updates
from lodgeline.queries import sql_parts as sql
from lodgeline.queries.inputs import read_applications, read_deliveries, read_raw
from lodgeline.sources.tables import read_table
from lodgeline.storage.warehouse import Warehouse

REPORTING_DAYS = (
    date(2026, 1, 1),
    date(2026, 2, 1),
    date(2026, 3, 1),
    date(2026, 4, 1),
)

_VERSION_COLUMNS = (*HEADLINE_COLUMNS, "date_last_updated")
_MERGED = f"{sql.RECORDS}, {sql.DELIVERIES}, merged AS ({sql.merged('deliveries')})"


def upsert_daily_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily updates into a table of full application records, batch by batch."""

    def with_merge_keys(raw: DataFrame) -> DataFrame:
        return stage_applications(raw, *raw.columns).select(
            "application_number", "date_last_updated", *raw.columns
        )

    snapshot = read_raw(spark, data_dir)
    deliveries = read_table(spark, data_dir, "application_updates")
    table = updates.LiveTable("current_applications")
    tables = table.catch_up(
        Warehouse(spark, output_dir),
        with_merge_keys(snapshot),
        with_merge_keys(deliveries),
    )
    current = stage_applications(tables.read(table.name), "delivery_id")
    return current.select(*_VERSION_COLUMNS, "delivery_id")


UPSERT_DAILY_UPDATES_SQL = (
    f"WITH {_MERGED} SELECT {sql.HEADLINE}, date_last_updated, delivery_id FROM merged"
)


def mart_council_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored council mart from each batch of deliveries, without a full rebuild."""
    snapshot = read_applications(spark, data_dir).select(*_VERSION_COLUMNS)
    deliveries = read_deliveries(spark, data_dir).select(
        *_VERSION_COLUMNS, "delivery_id", "received_at"
    )
    table = updates.LiveTable(
        "live_council_mart_applications", [updates.LIVE_COUNCIL_MART]
    )
    return updates.LIVE_COUNCIL_MART.read(
        table.catch_up(Warehouse(spark, output_dir), snapshot, deliveries)
    )


MART_COUNCIL_INCREMENTAL_SQL = f"WITH {_MERGED} {sql.council_mart('merged')}"


def export_review_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the council mart rows that the daily updates would change, for review before publishing."""
    snapshot = read_applications(spark, data_dir).select(*_VERSION_COLUMNS)
    merged = merge.merge_deliveries(snapshot, read_deliveries(spark, data_dir))
    return merge.diff_marts(
        marts.council_activity(snapshot),
        marts.council_activity(merged),
        marts.COUNCIL_KEYS,
    )


EXPORT_REVIEW_DIFF_SQL = f"""
WITH {_MERGED},
sides AS (SELECT *, true AS was FROM records UNION ALL BY NAME SELECT *, false AS was FROM merged),
compared AS (
    SELECT {sql.COUNCIL_KEYS}, count(*) FILTER (was) AS old_count, count(*) FILTER (NOT was) AS new_count,
        sum(development_cost) FILTER (was) AS old_total_cost, sum(development_cost) FILTER (NOT was) AS new_total_cost
    FROM sides GROUP BY {sql.COUNCIL_KEYS}
    HAVING old_count <> new_count
        OR max(date_last_updated) FILTER (was) IS DISTINCT FROM max(date_last_updated) FILTER (NOT was))
SELECT {sql.COUNCIL_KEYS},
    CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed' ELSE 'changed' END AS change,
    old_count, new_count, old_total_cost, new_total_cost
FROM compared
"""


def status_totals_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = REPORTING_DAYS
) -> DataFrame:
    """Compute point-in-time totals per status for each of `days`, applying only updates received before that day."""
    return merge.compute_status_totals_as_of(
        read_applications(spark, data_dir), read_deliveries(spark, data_dir), days
    )


STATUS_TOTALS_AS_OF_SQL = f"WITH {sql.RECORDS}, {sql.DELIVERIES}" + " UNION ALL ".join(
    f"""
SELECT DATE '{day}' AS as_of, application_status, count(*) AS application_count,
    sum(development_cost) AS total_development_cost
FROM ({sql.merged(f"(FROM deliveries WHERE received_at < DATE '{day}')")}) GROUP BY application_status"""
    for day in REPORTING_DAYS
)


def status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each application's SCD Type 2 status history, which overwriting the snapshot would otherwise lose."""
    versions = union_all(
        [read_applications(spark, data_dir), read_deliveries(spark, data_dir)]
    )
    intervals = history.status_intervals(history.status_observations(versions))
    return Warehouse(spark, output_dir).replace(
        "status_history", intervals.drop("previous_status", "previous_from")
    )


STATUS_HISTORY_SQL = f"""
WITH {sql.RECORDS}, {sql.DELIVERIES}
SELECT application_number, (row_number() OVER life)::INT AS version, application_status,
    date_last_updated AS valid_from, lead(date_last_updated) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM ({sql.status_changes("(FROM records UNION ALL BY NAME FROM deliveries)")})
WINDOW life AS (PARTITION BY application_number ORDER BY date_last_updated)
"""


def audit_update_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure update lag and out-of-order arrivals to size the lookback window for incremental extracts."""
    return history.update_lag(read_deliveries(spark, data_dir))


AUDIT_UPDATE_LAG_SQL = f"""
WITH {sql.DISTINCT_DELIVERIES},
lags AS (
    SELECT council_name, received_at::DATE - date_last_updated::DATE AS days,
        EXISTS (FROM deliveries e WHERE e.application_number = d.application_number
            AND e.received_at < d.received_at AND e.date_last_updated > d.date_last_updated) AS overtaken
    FROM deliveries d WHERE date_last_updated IS NOT NULL)
SELECT council_name, count(*) AS delivery_count, count(*) FILTER (days > 1) AS late_count, avg(days) AS mean_lag_days,
    max(days)::INT AS max_lag_days, count(*) FILTER (overtaken) AS out_of_order_count
FROM lags GROUP BY ALL
"""
