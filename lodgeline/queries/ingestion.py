"""Queries that ingest feed pages into the raw table and audit the archived pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.operators import json_fields
from lodgeline.operators.joins import join_lookup
from lodgeline.operators.pages import (
    latest_fetched_versions,
    page_completeness,
    diff_runs,
)
from lodgeline.operators.runs import (
    is_sample,
    find_latest_loaded_runs,
    run_settings,
    with_current_run,
)
from lodgeline.operators.staging import (
    HEADLINE_COLUMNS,
    STAGED_FIELDS,
    stage_with_types,
)
from lodgeline.plans import ingest
from lodgeline.plans.fetch import fetch_runs, planned_pages
from lodgeline.queries import sql_parts as sql
from lodgeline.queries.inputs import read_pages, read_runs_and_pages
from lodgeline.session import allow_duplicate_json_keys
from lodgeline.sources.envelopes import json_records, validate_pages, raw_records
from lodgeline.sources.feed import PAGE_KEY, HttpFeed, request_headers
from lodgeline.sources.tables import read_table
from lodgeline.storage.warehouse import Warehouse

# Spark config key for the live feed URL.
FEED_URL_SETTING = "spark.lodgeline.feedUrl"


def _stage_with_position(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Select each record's page key, position and the given staged columns, keeping the update time as a string."""
    staged = stage_with_types(raw_df, *PAGE_KEY, "position", "datelastupdated")
    return staged.withColumn("date_last_updated", F.col("datelastupdated")).select(
        *PAGE_KEY, "position", *columns
    )


def ingest_feed_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest every recorded run and report its outcome and which run the raw table held afterwards."""
    outcomes = ingest.ingest_runs(
        Warehouse(spark, output_dir), *read_runs_and_pages(spark, data_dir)
    )
    return with_current_run(outcomes).select(
        "run_id",
        "outcome",
        "pages_read",
        "record_count",
        "failed_page",
        "current_run_id",
    )


INGEST_FEED_SNAPSHOT_SQL = f"""
WITH {sql.RUNS}
SELECT run_id, outcome, pages_read, record_count, failed_page,
    last_value(CASE WHEN outcome = 'loaded' THEN run_id END IGNORE NULLS)
        OVER (ORDER BY started_at, run_id) AS current_run_id
FROM outcomes
"""


def ingest_sample_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the single-page sample runs and report each run's request parameters and outcome."""
    runs, pages = read_runs_and_pages(spark, data_dir)
    first_pages = pages.where(F.col("page_number") == 1)
    outcomes = ingest.ingest_runs(
        Warehouse(spark, output_dir), runs.where(is_sample()), first_pages
    )
    record_count = F.when(F.col("outcome") != "failed", F.col("record_count"))
    return outcomes.select(
        "run_id",
        "page_size",
        "date_filter",
        "outcome",
        record_count.alias("record_count"),
    )


INGEST_SAMPLE_PAGE_SQL = f"""
WITH {sql.PAGES}
SELECT r.run_id, greatest(1, least(100, coalesce(sample_size, 50))) AS page_size,
    {sql.trim_to_null("updated_from")} AS date_filter,
    CASE WHEN record_count > 0 THEN 'loaded' WHEN record_count = 0 THEN 'empty' ELSE 'failed' END AS outcome,
    record_count
FROM ingest_runs r LEFT JOIN judged p ON p.run_id = r.run_id AND page_number = 1
WHERE page_count <= 1
"""


def ingest_live_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Paginate the feed for every run, archive the responses, and list the requests with their validation results.

    The feed URL comes from the Spark config key `spark.lodgeline.feedUrl`. If it is unset, nothing is sent and
    the planned requests are listed with the verdict 'not_sent'.
    """
    runs = read_table(spark, data_dir, "ingest_runs")
    if url := spark.conf.get(FEED_URL_SETTING, None):
        allow_duplicate_json_keys(spark)
        pages = ingest.archive_pages(
            Warehouse(spark, output_dir), runs, fetch_runs(runs, HttpFeed(url))
        )
        validated_pages = validate_pages(pages)
    else:
        pages = planned_pages(runs)
        null_columns = {
            "http_status": F.lit(None).cast("int"),
            "record_count": F.lit(None).cast("bigint"),
        }
        validated_pages = pages.withColumns(
            {**null_columns, "verdict": F.lit("not_sent")}
        )
    headers = request_headers(
        F.col("page_size"), F.col("page_number"), F.col("date_filter")
    )
    requests = join_lookup(
        validated_pages, run_settings(runs), ["run_id"], counted_on=pages
    )
    filters = headers["filters"].alias("filters")
    return requests.select(
        *PAGE_KEY, "page_size", filters, "http_status", "verdict", "record_count"
    )


def raw_archive_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every successful response verbatim and report each body's label, size and SHA-256 digest."""
    archive = ingest.archive_pages(
        Warehouse(spark, output_dir), *read_runs_and_pages(spark, data_dir)
    )
    return archive.where(F.col("body").isNotNull()).select(
        *PAGE_KEY,
        "archive_label",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )


RAW_ARCHIVE_WRITE_SQL = """
SELECT run_id, page_number,
    CASE WHEN page_count <= 1 THEN printf('da_sample_%s_raw.json', stamp)
        ELSE printf('da_snapshot_%s_page%03d_raw.json', stamp, page_number) END AS archive_label,
    strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM feed_pages JOIN (SELECT *, strftime(started_at, '%Y%m%dT%H%M%SZ') AS stamp FROM ingest_runs) USING (run_id)
WHERE http_status < 400 AND body IS NOT NULL
"""


def raw_snapshot_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw table with the latest complete, non-empty run and read the table back."""
    runs, pages = read_runs_and_pages(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    with warehouse.update() as update:
        for run, run_pages in find_latest_loaded_runs(runs, pages).items():
            ingest.load_raw_table(update, run, run_pages)
    tables = warehouse.tables()
    raw_df = (
        tables.read(ingest.RAW_TABLE)
        if tables.has(ingest.RAW_TABLE)
        else raw_records(pages.where(F.lit(False)))
    )
    return _stage_with_position(raw_df, *HEADLINE_COLUMNS, "date_last_updated")


RAW_SNAPSHOT_REPLACE_SQL = f"""
WITH {sql.RUNS}
SELECT run_id, page_number, position, {sql.HEADLINE}, update_text AS date_last_updated
FROM loaded_records WHERE recency = 1
"""


def envelope_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every response page, returning the rejection reason for invalid pages and the counts for valid ones."""
    validated_pages = validate_pages(read_pages(spark, data_dir))
    return validated_pages.select(
        *PAGE_KEY, "verdict", "record_count", "total_pages", "total_count"
    )


ENVELOPE_VALIDATE_SQL = f"""
WITH {sql.PAGES} SELECT run_id, page_number, verdict, record_count, total_pages, total_count FROM judged
"""


def envelope_unwrap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the records from each valid page's envelope, write them as JSON Lines, and read them back."""
    raw_df = raw_records(read_pages(spark, data_dir), STAGED_FIELDS)
    size_columns = ("number_of_new_dwellings", "number_of_storeys")
    records = _stage_with_position(
        raw_df,
        *HEADLINE_COLUMNS,
        *size_columns,
        "date_last_updated",
        "development_types",
    )
    return Warehouse(spark, output_dir).replace("unwrapped_records", records, "json")


ENVELOPE_UNWRAP_SQL = f"""
WITH {sql.PAGES}
SELECT run_id, page_number, position, {sql.HEADLINE}, number_of_new_dwellings, number_of_storeys,
    update_text AS date_last_updated, development_types
FROM page_records
"""


def load_records_inferred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all records into a table, inferring the nested schema each time so new fields need not be declared."""
    return ingest.load_with_inferred_schema(
        Warehouse(spark, output_dir), read_pages(spark, data_dir)
    )


def feed_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed field paths and JSON types and reconcile them with the data dictionary."""
    field_profile = json_fields.profile_fields(
        json_records(read_pages(spark, data_dir))
    )
    return json_fields.reconcile_fields(
        field_profile, read_table(spark, data_dir, "expected_fields")
    )


FEED_SCHEMA_INFERENCE_SQL = f"""
WITH RECURSIVE {sql.PAGES},
walk AS (
    SELECT '' AS route, record AS node FROM json_records WHERE json_type(record) = 'OBJECT'
    UNION ALL
    SELECT route || CASE WHEN json_type(node) = 'ARRAY' THEN '[]' ELSE '.' || member.key END, member.value
    FROM walk, json_each(node) member WHERE json_type(node) IN ('OBJECT', 'ARRAY')),
seen AS (
    SELECT route[2:] AS field_path, count(*) AS value_count,
        CASE WHEN json_type(node) IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(json_type(node))
            WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE 'number' END AS seen_type
    FROM walk WHERE route <> '' AND json_type(node) <> 'NULL' GROUP BY ALL)
SELECT field_path, coalesce(seen_type, json_type) AS json_type, coalesce(value_count, 0) AS value_count,
    CASE WHEN seen_type IS NULL THEN 'unseen' WHEN e.json_type IS NULL THEN 'undocumented'
        WHEN seen_type = e.json_type THEN 'expected' ELSE 'other_type' END AS verdict
FROM seen FULL JOIN expected_fields e USING (field_path)
"""


def audit_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the records' top-level keys by month to detect added and removed fields."""
    return json_fields.field_drift(json_records(read_pages(spark, data_dir)))


AUDIT_SCHEMA_DRIFT_SQL = f"""
WITH {sql.PAGES},
objects AS (
    SELECT date_trunc('month', fetched_at)::DATE AS month_start, record
    FROM json_records WHERE json_type(record) = 'OBJECT'),
carried AS (
    SELECT month_start, member.key AS field_name, count(*) AS n
    FROM objects, json_each(record) member WHERE member.type <> 'NULL' GROUP BY ALL),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT field_name) FROM carried)) AS field_name
    FROM (SELECT month_start, count(*) AS total FROM objects GROUP BY ALL))
SELECT month_start, field_name, coalesce(n, 0) AS record_count, coalesce(n, 0) / total AS fill_rate,
    CASE WHEN lag(n IS NULL) OVER months AND n IS NOT NULL THEN 'appeared'
        WHEN lag(n IS NOT NULL) OVER months AND n IS NULL THEN 'vanished' END AS drift
FROM grid LEFT JOIN carried USING (month_start, field_name)
WINDOW months AS (PARTITION BY field_name ORDER BY month_start)
"""


def audit_page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run for missing pages, duplicate records, inconsistent totals and records outside its date filter."""
    return page_completeness(*read_runs_and_pages(spark, data_dir))


AUDIT_PAGE_COMPLETENESS_SQL = f"""
WITH {sql.PAGES},
of_pages AS (
    SELECT run_id, count(*) FILTER (verdict = 'ok') AS good_pages, count(*) FILTER (verdict <> 'ok') AS bad_pages,
        greatest(max(page_number), 0) - count(*) FILTER (page_number >= 1) AS missing_pages,
        coalesce(sum(record_count), 0)::BIGINT AS record_count,
        min(total_count) AS min_total_count, max(total_count) AS max_total_count,
        any_value({sql.trim_to_null("updated_from")}) AS date_filter
    FROM ingest_runs LEFT JOIN judged USING (run_id) GROUP BY run_id),
repeats AS (SELECT run_id, application_number FROM page_records GROUP BY ALL HAVING count(application_number) > 1)
SELECT run_id, good_pages, bad_pages, missing_pages, record_count,
    (SELECT count(*) FROM repeats WHERE run_id = r.run_id) AS repeated_numbers, min_total_count, max_total_count,
    (SELECT count(*) FROM page_records
        WHERE run_id = r.run_id AND date_last_updated < {sql.day("date_filter")}) AS before_filter
FROM of_pages r
"""


def backfill_from_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill an applications table with the latest version of each application across all archived pages."""
    latest_versions = latest_fetched_versions(read_pages(spark, data_dir))
    return Warehouse(spark, output_dir).replace(
        "backfilled_applications", latest_versions
    )


BACKFILL_FROM_ARCHIVE_SQL = f"""
WITH {sql.PAGES}
SELECT {sql.HEADLINE}, date_last_updated, count(*) OVER same AS sightings,
    min(fetched_at) OVER same AS first_fetched_at, max(fetched_at) OVER same AS last_fetched_at
FROM page_records WHERE application_number IS NOT NULL
WINDOW same AS (PARTITION BY application_number)
QUALIFY row_number() OVER (
    same ORDER BY date_last_updated DESC NULLS LAST, fetched_at DESC, run_id DESC, page_number DESC, position DESC) = 1
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applications added, removed or changed by the latest overwrite of the raw table."""
    runs, pages = read_runs_and_pages(spark, data_dir)
    return diff_runs(pages, *find_latest_loaded_runs(runs, pages, count=2))


SNAPSHOT_DIFF_SQL = f"""
WITH {sql.RUNS},
standing AS (
    SELECT *, (council_name, application_status, application_type, development_cost, update_text) AS content
    FROM loaded_records
    QUALIFY row_number() OVER (PARTITION BY run_id, application_number ORDER BY page_number DESC, position DESC) = 1)
SELECT application_number,
    CASE WHEN o.run_id IS NULL THEN 'added' WHEN n.run_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.application_status AS old_status, n.application_status AS new_status,
    o.development_cost AS old_cost, n.development_cost AS new_cost
FROM (FROM standing WHERE recency = 2) o FULL JOIN (FROM standing WHERE recency = 1) n USING (application_number)
WHERE application_number IS NOT NULL AND o.content IS DISTINCT FROM n.content
"""
