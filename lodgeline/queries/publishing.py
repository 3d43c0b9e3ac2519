"""Queries for the CSV export and the dashboard's charts and tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.operators import dashboard, marts
from lodgeline.operators.filters import updated_since
from lodgeline.operators.staging import stage_with_types
from lodgeline.plans import export, refresh
from lodgeline.queries import sql_parts as sql
from lodgeline.queries.inputs import read_applications, read_raw, read_runs_and_pages
from lodgeline.sources.tables import create_small_dataframe
from lodgeline.storage.site import Site
from lodgeline.storage.warehouse import Warehouse

# Default provenance: the parameters used to fetch the snapshot. Callers can override it.
SNAPSHOT_PROVENANCE = export.Provenance(record_limit=5000, updated_from="2025-01-01")


def _council_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.council_activity(read_applications(spark, data_dir))


def _category_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.category_activity(stage_with_types(read_raw(spark, data_dir)))


def _export(
    site: Site, data_dir: str, provenance: export.Provenance = SNAPSHOT_PROVENANCE
) -> dict[str, int]:
    return export.export_records(
        site, stage_with_types(read_raw(site.spark, data_dir)), provenance
    )


def export_dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    provenance: export.Provenance = SNAPSHOT_PROVENANCE,
) -> DataFrame:
    """Publish both marts and the snapshot metadata as sorted, aggregate-only CSV, and read the marts back."""
    site = Site(spark, output_dir)
    _export(site, data_dir, provenance)
    return export.read_exported_lines(site)


EXPORT_DASHBOARD_SNAPSHOT_SQL = f"""
WITH {sql.MODELS},
lines AS (
    SELECT 'council_activity' AS file_name, row_number() OVER (ORDER BY {sql.COUNCIL_KEYS}) AS line_number, *
    FROM council_mart
    UNION ALL BY NAME
    SELECT 'category_activity' AS file_name, row_number() OVER (ORDER BY {sql.CATEGORY_KEYS}) AS line_number, *
    FROM category_mart)
SELECT file_name, line_number, nullif(council_name, '') AS council_name,
    nullif(application_status, '') AS application_status, nullif(application_type, '') AS application_type,
    nullif(development_type, '') AS development_type,
    application_count, total_development_cost, average_development_cost, latest_source_updated_at
FROM lines
"""


def agg_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the CSV files and return the row count of each."""
    row_counts = _export(Site(spark, output_dir), data_dir)
    return create_small_dataframe(
        spark, list(row_counts.items()), "file_name string, row_count bigint"
    )


AGG_ROW_COUNTS_SQL = f"""
WITH {sql.MODELS}
SELECT 'council_activity' AS file_name, count(*) AS row_count FROM council_mart
UNION ALL SELECT 'category_activity', count(*) FROM category_mart
UNION ALL SELECT 'snapshot_metadata', 1
"""


def snapshot_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    provenance: export.Provenance = SNAPSHOT_PROVENANCE,
) -> DataFrame:
    """Write the snapshot's timestamp, fetch parameters and coverage to a single-row CSV and read it back."""
    site = Site(spark, output_dir)
    applications = read_applications(spark, data_dir)
    summary = marts.snapshot_summary(
        applications, provenance.record_limit, provenance.updated_from
    )
    site.publish(
        {export.METADATA_FILE: export.metadata_file(summary, provenance.generated_at)}
    )
    return export.read_exported_summary(site)


# All columns of `snapshot_metadata` except the export timestamp.
SNAPSHOT_SUMMARY_SQL = f"""
WITH {sql.RECORDS}
SELECT 5000::BIGINT AS snapshot_record_limit, '2025-01-01' AS application_last_updated_from,
    count(*) AS total_applications, count(DISTINCT council_name) AS distinct_councils,
    min(date_last_updated) AS date_last_updated_min, max(date_last_updated) AS date_last_updated_max
FROM records
"""


def dashboard_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the CSV files, then compute the data for every dashboard chart using only those files."""
    site = Site(spark, output_dir)
    _export(site, data_dir)
    return export.Dashboard(site).all_charts()


DASHBOARD_CHARTS_SQL = f"""
WITH {sql.MODELS},
parts AS (
    SELECT 'status' AS chart, NULL AS status_filter, application_status AS label, application_count FROM council_mart
    UNION ALL SELECT 'type', NULL, application_type, application_count FROM council_mart
    UNION ALL SELECT 'council', NULL, council_name, application_count FROM council_mart
    UNION ALL SELECT 'development_type', NULL, development_type, application_count FROM category_mart
    UNION ALL SELECT 'council', application_status, council_name, application_count
        FROM council_mart WHERE application_status <> ''
    UNION ALL SELECT 'development_type', application_status, development_type, application_count
        FROM category_mart WHERE application_status <> ''),
bars AS (SELECT chart, status_filter, label, sum(application_count) AS n FROM parts WHERE label <> '' GROUP BY ALL)
SELECT chart, status_filter,
    (row_number() OVER (PARTITION BY chart, status_filter ORDER BY n DESC, label))::INT AS position,
    label, n::BIGINT AS application_count
FROM bars QUALIFY chart IN ('status', 'type') OR position <= 20
"""


def dashboard_detail_tables(
    spark: SparkSession, data_dir: str, status: str | None = "Determined"
) -> DataFrame:
    """List the rows of both marts for `status` (all statuses if None), ranked by descending application count."""
    return dashboard.detail_tables(
        _council_mart(spark, data_dir), _category_mart(spark, data_dir), status
    )


DASHBOARD_DETAIL_TABLES_SQL = f"""
WITH {sql.MODELS},
listed AS (
    SELECT 'council' AS mart, application_type AS label, * FROM council_mart
    UNION ALL BY NAME SELECT 'category' AS mart, development_type AS label, * FROM category_mart)
SELECT mart, row_number() OVER (PARTITION BY mart ORDER BY application_count DESC, council_name, label) AS position,
    council_name, label, application_status,
    application_count, total_development_cost, average_development_cost, latest_source_updated_at
FROM listed WHERE application_status = 'Determined'
"""


def _chart_sql(mart: str, label: str, limit_clause: str = "") -> str:
    return f"""
WITH {sql.MODELS}
SELECT {label}, sum(application_count)::BIGINT AS application_count FROM {mart} WHERE {label} <> ''
GROUP BY 1 ORDER BY 2 DESC, 1 {limit_clause}
"""


def agg_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications per status, sorted by descending count."""
    return dashboard.totals_by(_council_mart(spark, data_dir), "application_status")


AGG_STATUS_TOTALS_SQL = _chart_sql("council_mart", "application_status")


def agg_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications per type, sorted by descending count."""
    return dashboard.totals_by(_council_mart(spark, data_dir), "application_type")


AGG_TYPE_TOTALS_SQL = _chart_sql("council_mart", "application_type")


def topk_councils(
    spark: SparkSession, data_dir: str, status: str | None = None
) -> DataFrame:
    """List the top 20 councils by application count, optionally filtered by status."""
    mart = dashboard.filter_by_status(_council_mart(spark, data_dir), status)
    return dashboard.totals_by(mart, "council_name", dashboard.TOP_BARS)


TOPK_COUNCILS_SQL = _chart_sql("council_mart", "council_name", "LIMIT 20")


def topk_categories(
    spark: SparkSession, data_dir: str, status: str | None = None
) -> DataFrame:
    """List the top 20 development types by application count, optionally filtered by status."""
    mart = dashboard.filter_by_status(_category_mart(spark, data_dir), status)
    return dashboard.totals_by(mart, "development_type", dashboard.TOP_BARS)


TOPK_CATEGORIES_SQL = _chart_sql("category_mart", "development_type", "LIMIT 20")


def agg_distinct_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the status filter options for each mart in ascending order."""
    return dashboard.status_choices(
        _council_mart(spark, data_dir), _category_mart(spark, data_dir)
    )


AGG_DISTINCT_STATUSES_SQL = f"""
WITH {sql.MODELS}
SELECT 'council' AS mart, application_status FROM council_mart WHERE application_status <> ''
UNION SELECT 'category', application_status FROM category_mart WHERE application_status <> ''
ORDER BY ALL
"""


# Releases published by `republish_dashboard`. Each contains the records updated since its `updated_from` date, if set.
_RELEASES = (
    export.Provenance(generated_at=datetime(2026, 1, 1, tzinfo=UTC)),
    export.Provenance(
        5000, "2025-01-01", generated_at=datetime(2026, 1, 2, tzinfo=UTC)
    ),
)


def republish_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all records, overwrite them with the recently updated ones, and report dashboard metrics per release.

    The files are written to `<output_dir>/site`, and each release's two detail tables to `<output_dir>/warehouse`.
    """
    warehouse = Warehouse(spark, output_dir and f"{output_dir}/warehouse")
    view = export.Dashboard(
        Site(spark, output_dir and f"{output_dir}/site"),
        "Determined",
        "Under Assessment",
    )
    records = stage_with_types(read_raw(spark, data_dir))
    report_rows = []
    for number, provenance in enumerate(_RELEASES, 1):
        export.export_records(
            view.site, updated_since(records, provenance.updated_from), provenance
        )
        summary = view.summary()
        for mart, name in (
            ("council", export.COUNCIL_FILE),
            ("category", export.CATEGORY_FILE),
        ):
            details = warehouse.replace(
                f"release_{number}_{mart}_details", view.detail_table(name)
            )
            detail_totals = details.agg(
                F.count("*"), F.coalesce(F.sum("application_count"), F.lit(0))
            ).first()
            report_rows.append(
                (
                    number,
                    mart,
                    *summary[:4],
                    view.mart(name).count(),
                    view.status(name),
                    *detail_totals,
                )
            )
    return spark.createDataFrame(
        report_rows,
        "release_number int, mart string, export_generated_at timestamp, snapshot_record_limit bigint, "
        "application_last_updated_from string, total_applications bigint, file_rows bigint, status_filter string, "
        "detail_rows bigint, detail_applications bigint",
    )


def _release_sql(number: int, provenance: str, records: str) -> str:
    mart_specs = {
        "council": (sql.council_mart(records), "Determined"),
        "category": (sql.category_mart(records), "Under Assessment"),
    }
    return " UNION ALL ".join(f"""
SELECT {number} AS release_number, '{mart}' AS mart, {provenance},
    (SELECT count(*) FROM {records}) AS total_applications, count(*) AS file_rows, '{status}' AS status_filter,
    count(*) FILTER (application_status = '{status}') AS detail_rows,
    coalesce(sum(application_count) FILTER (application_status = '{status}'), 0)::BIGINT AS detail_applications
FROM ({mart_sql})""" for mart, (mart_sql, status) in mart_specs.items())


# All columns of `republish_dashboard` except the export timestamp.
RELEASE_FIGURES_SQL = f"""
WITH {sql.RECORDS}, recent AS (FROM records WHERE date_last_updated >= DATE '2025-01-01')
{_release_sql(1, "NULL::BIGINT AS snapshot_record_limit, NULL::VARCHAR AS application_last_updated_from", "records")}
UNION ALL {_release_sql(2, "5000, '2025-01-01'", "recent")}
"""


def refresh_feed_to_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the latest run that passes the data tests, publish its marts as CSV, and return its council mart.

    The tables are written to `<output_dir>/warehouse` and the public files to `<output_dir>/site`.
    """
    warehouse = Warehouse(spark, output_dir and f"{output_dir}/warehouse")
    site = Site(spark, output_dir and f"{output_dir}/site")
    refresh.refresh(warehouse, site, *read_runs_and_pages(spark, data_dir))
    return refresh.published_mart(warehouse.tables(), marts.COUNCIL_MART)


REFRESH_FEED_TO_DASHBOARD_SQL = f"""
WITH {sql.PUBLISHED_RECORDS}
SELECT run_id, {sql.COUNCIL_KEYS}, count(*) AS application_count, {sql.COST_MEASURES} FROM published GROUP BY ALL
"""
