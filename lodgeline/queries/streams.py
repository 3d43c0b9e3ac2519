"""Streaming jobs, each processing a full input table in several micro-batches.

When rerun with the same `output_dir`, a job resumes from its checkpoint and ingests the newly added files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodgeline.operators.history import transition_summary
from lodgeline.operators.labels import allowed_values
from lodgeline.operators.marts import CATEGORY_MART
from lodgeline.operators.staging import STAGED_FIELDS
from lodgeline.plans.refresh import published_mart
from lodgeline.plans.updates import LIVE_CATEGORY_MART
from lodgeline.queries import sql_parts as sql
from lodgeline.session import allow_duplicate_json_keys
from lodgeline.sources.tables import read_table
from lodgeline.storage.warehouse import WarehouseSnapshot, Warehouse
from lodgeline.streaming import deliveries, pages
from lodgeline.streaming.inputs import replay_table_as_stream
from lodgeline.streaming.job import StreamJob


def _replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    make_job: Callable[[DataFrame], StreamJob],
    table: str = "application_updates",
    whole_rows: bool = False,
) -> WarehouseSnapshot:
    warehouse = Warehouse(spark, output_dir)
    columns = ["*"] if whole_rows else ["delivery_id", "received_at", *STAGED_FIELDS]
    landing_dir = (
        f"{warehouse.root}/_inboxes/{table}{'' if whole_rows else '_staged_fields'}"
    )
    return make_job(
        replay_table_as_stream(spark, data_dir, table, landing_dir, columns)
    ).catch_up(warehouse)


def stream_page_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest records as their pages arrive, quarantine invalid pages, and return the written counts per run."""
    allow_duplicate_json_keys(spark)
    return pages.summarize_landed_pages(
        _replay(
            spark, data_dir, output_dir, pages.land_pages, "feed_pages", whole_rows=True
        )
    )


STREAM_PAGE_INGEST_SQL = f"""
WITH {sql.PAGES}
SELECT run_id, count(*) FILTER (verdict = 'ok') AS good_pages, count(*) FILTER (verdict <> 'ok') AS quarantined_pages,
    coalesce(sum(record_count), 0)::BIGINT AS record_count,
    (SELECT count(DISTINCT application_number) FROM page_records WHERE run_id = p.run_id) AS distinct_numbers
FROM judged p GROUP BY run_id
"""


def stream_snapshot_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and revalidate the marts as finished runs arrive in any order, and return the final category mart."""
    allow_duplicate_json_keys(spark)

    def make_job(runs: DataFrame) -> StreamJob:
        return pages.refresh_on_finished_runs(
            runs, lambda: read_table(spark, data_dir, "feed_pages")
        )

    return published_mart(
        _replay(spark, data_dir, output_dir, make_job, "ingest_runs", whole_rows=True),
        CATEGORY_MART,
    )


STREAM_SNAPSHOT_REFRESH_SQL = f"""
WITH {sql.PUBLISHED_RECORDS}
SELECT run_id, {sql.CATEGORY_KEYS}, count(*) AS application_count, {sql.COST_MEASURES}
FROM (SELECT *, unnest(development_types) AS development_type FROM published) GROUP BY ALL
"""


def stream_dedup_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate deliveries to one row per application version, regardless of how late duplicates arrive."""
    tables = _replay(
        spark, data_dir, output_dir, deliveries.distinct_versions, whole_rows=True
    )
    return tables.read(deliveries.APPLICATION_VERSIONS).drop("update_day")


STREAM_DEDUP_UPDATES_SQL = f"""
WITH {sql.DELIVERIES}
SELECT DISTINCT application_number, date_last_updated, {sql.COUNCIL_KEYS}, development_cost
FROM deliveries WHERE application_number IS NOT NULL AND date_last_updated IS NOT NULL
"""


def stream_latest_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each application's latest state. Late-arriving older versions never overwrite it."""
    return _replay(spark, data_dir, output_dir, deliveries.latest_state).read(
        deliveries.LATEST_STATE
    )


STREAM_LATEST_STATE_SQL = f"""
WITH {sql.DELIVERIES}
SELECT application_number, delivery_id, {sql.COUNCIL_KEYS}, development_cost, date_last_updated,
    (SELECT min(received_at) FROM deliveries WHERE application_number = n.application_number) AS first_received_at
FROM ({sql.latest_deliveries("deliveries")}) n
"""


def stream_category_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain the category mart of recently updated applications, regrouping each as it changes."""
    return LIVE_CATEGORY_MART.read(
        _replay(spark, data_dir, output_dir, deliveries.live_category_mart)
    )


STREAM_CATEGORY_MART_SQL = f"""
WITH {sql.DELIVERIES}
SELECT {sql.CATEGORY_KEYS}, count(*) AS application_count, {sql.COST_MEASURES}
FROM (SELECT DISTINCT *, unnest(development_types) AS development_type FROM ({sql.latest_deliveries("deliveries")})) GROUP BY ALL
"""


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incoming updates per council and update date, counting those over 72 hours late separately."""
    return _replay(spark, data_dir, output_dir, deliveries.daily_activity).read(
        deliveries.DAILY_ACTIVITY
    )


STREAM_DAILY_ACTIVITY_SQL = f"""
WITH {sql.DISTINCT_DELIVERIES}
SELECT council_name, date_last_updated::DATE AS update_day, count(*) FILTER (NOT late) AS update_count,
    count(*) FILTER (NOT late AND application_status = 'Determined') AS determined_count,
    count(*) FILTER (late) AS late_count
FROM (SELECT *, received_at > date_last_updated + INTERVAL 72 HOUR AS late FROM deliveries)
WHERE date_last_updated IS NOT NULL GROUP BY ALL
"""


def stream_status_transitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize status transitions and the time spent in each status, handling out-of-order deliveries."""
    tables = _replay(spark, data_dir, output_dir, deliveries.status_transitions)
    return transition_summary(tables.read(deliveries.STATUS_INTERVALS))


STREAM_STATUS_TRANSITIONS_SQL = f"""
WITH {sql.DELIVERIES},
moves AS (
    SELECT lag(application_status) OVER life AS from_status, application_status AS to_status,
        date_diff('microsecond', lag(date_last_updated) OVER life, date_last_updated) / 3600e6 AS hours
    FROM ({sql.status_changes("deliveries")})
    WINDOW life AS (PARTITION BY application_number ORDER BY date_last_updated))
SELECT from_status, to_status, count(*) AS transition_count, avg(hours) AS mean_hours
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL
"""


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on incoming deliveries and flag the days on which any check fails."""
    return deliveries.daily_quality_results(
        _replay(
            spark, data_dir, output_dir, deliveries.quality_monitor, whole_rows=True
        )
    )


STREAM_QUALITY_MONITOR_SQL = f"""
WITH {sql.DELIVERIES}
SELECT received_at::DATE AS received_day, count(*) AS row_count, count(DISTINCT delivery_id) AS delivery_count,
    count(DISTINCT delivery_id) FILTER (
        list_count([application_number, {sql.COUNCIL_KEYS}]) < 4 OR date_last_updated IS NULL) AS null_field_count,
    count(DISTINCT delivery_id) FILTER (list_unique(development_types) < len(development_types)) AS bad_category_count,
    count(DISTINCT delivery_id) FILTER (decision_date < lodgement_date) AS negative_timeline_count,
    null_field_count + bad_category_count + negative_timeline_count = 0 AS passed
FROM deliveries GROUP BY 1
"""


def stream_feed_silences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor feed freshness, reporting each gap of over three days in a documented council's deliveries."""
    councils = allowed_values(read_table(spark, data_dir, "allowed_labels"), "council")
    tables = _replay(
        spark,
        data_dir,
        output_dir,
        lambda stream: deliveries.feed_gap_monitor(stream, councils),
    )
    return tables.read(deliveries.FEED_GAPS)


STREAM_FEED_SILENCES_SQL = f"""
WITH {sql.DELIVERIES},
gaps AS (
    SELECT council_name, received_at AS silent_from,
        lead(received_at) OVER (PARTITION BY council_name ORDER BY received_at) AS resumed_at
    FROM deliveries SEMI JOIN allowed_labels ON field_name = 'council' AND label = council_name),
measured AS (
    SELECT *, date_diff('microsecond', silent_from, coalesce(resumed_at, (SELECT max(received_at) FROM deliveries)))
        / 3600e6 AS silent_hours
    FROM gaps)
SELECT * FROM measured WHERE silent_hours > 72
"""
