"""Metrics for the time from lodgement to a recorded decision. They are descriptive, not a ranking of councils."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lodgeline.operators import timelines
from lodgeline.plans.timeline_report import publish_report
from lodgeline.queries import sql_parts as sql
from lodgeline.queries.inputs import LAST_DAY, read_deliveries, read_records
from lodgeline.storage.site import Site
from lodgeline.storage.warehouse import Warehouse


def timeline_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's decision timeline in calendar days, or its exclusion reason."""
    date_cols = ("lodgement_date", "decision_date")
    df = timelines.with_timeline(read_records(spark, data_dir))
    return df.select(
        "application_number",
        "council_name",
        *date_cols,
        "decision_timeline_days",
        "exclusion_reason",
    )


TIMELINE_DAYS_SQL = f"""
WITH {sql.TIMELINES}
SELECT application_number, council_name, lodgement_date, decision_date, days AS decision_timeline_days, exclusion_reason
FROM timelines
"""


def timeline_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records excluded from the timeline metric, by status and reason."""
    return timelines.exclusions_by_status(read_records(spark, data_dir))


TIMELINE_EXCLUSIONS_SQL = f"""
WITH {sql.TIMELINES}
SELECT application_status, exclusion_reason, count(*) AS record_count,
    count(*) / sum(count(*)) OVER (PARTITION BY application_status) AS share
FROM timelines GROUP BY application_status, exclusion_reason
"""


def timeline_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the timeline mart by council, category and lodgement quarter, including exclusion counts."""
    mart = timelines.summarize_timelines(
        read_records(spark, data_dir), ["council_name", "development_category"]
    )
    return Warehouse(spark, output_dir).replace("timeline_mart", mart)


TIMELINE_SUMMARY_SQL = f"""
WITH {sql.TIMELINES}
SELECT council_name, development_category, date_trunc('quarter', lodgement_date)::DATE AS period_start,
    count(days) AS valid_count, count(*) FILTER (exclusion_reason = 'missing lodgement date') AS missing_lodgement,
    count(*) FILTER (exclusion_reason = 'missing decision date') AS missing_decision,
    count(*) FILTER (exclusion_reason = 'negative timeline') AS negative_timeline,
    avg(days) AS mean_days, min(days) AS min_days, quantile_cont(days, 0.5) AS median_days,
    quantile_cont(days, 0.9) AS p90_days, max(days) AS max_days, period_start < DATE '2021-07-01' AS before_mandate
FROM timelines GROUP BY 1, 2, 3
"""


def timeline_survival(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_DAY
) -> DataFrame:
    """Estimate the Kaplan-Meier curve of days to decision per application type, right-censoring open applications."""
    return timelines.survival_curve(
        read_records(spark, data_dir), "application_type", cutoff
    )


TIMELINE_SURVIVAL_SQL = f"""
WITH {sql.RECORDS},
spells AS (
    SELECT application_type, coalesce(decision_date <= DATE '2025-12-31', false) AS ended,
        CASE WHEN ended THEN decision_date ELSE DATE '2025-12-31' END - lodgement_date AS days
    FROM records WHERE lodgement_date <= DATE '2025-12-31' AND coalesce(decision_date >= lodgement_date, true)),
steps AS (
    SELECT application_type, days,
        (sum(count(*)) OVER (PARTITION BY application_type ORDER BY days DESC))::BIGINT AS at_risk,
        count(*) FILTER (ended) AS decided
    FROM spells GROUP BY application_type, days)
SELECT *, product(1 - decided / at_risk) OVER (PARTITION BY application_type ORDER BY days) AS undecided_share
FROM steps WHERE decided > 0
"""


def approx_timeline_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute timeline percentiles by development type and lodgement year from a bounded-size histogram of days."""
    return timelines.timeline_percentiles(read_records(spark, data_dir))


APPROX_TIMELINE_PERCENTILES_SQL = f"""
WITH {sql.TIMELINES},
listed AS (SELECT unnest(list_distinct(development_types)) AS development_type, * FROM timelines WHERE days >= 0),
sorted AS (
    SELECT development_type, year(lodgement_date)::INT AS lodgement_year, count(*) AS n, list(days ORDER BY days) AS d
    FROM listed GROUP BY ALL)
SELECT development_type, lodgement_year, n AS valid_count,
    d[(n * 50 + 99) // 100] AS p50_days, d[(n * 90 + 99) // 100] AS p90_days, d[(n * 95 + 99) // 100] AS p95_days
FROM sorted
"""


def timeline_mix_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the yearly change in mean timeline into mix and within-group effects by council, category and type."""
    dimensions = {
        "council": "council_name",
        "category": "development_category",
        "type": "application_type",
    }
    return timelines.mix_effects(read_records(spark, data_dir), dimensions)


TIMELINE_MIX_EFFECTS_SQL = f"""
WITH {sql.TIMELINES},
listed AS (
    SELECT unnest(['council', 'category', 'type']) AS dimension, year(lodgement_date)::INT AS y, days,
        unnest([council_name, development_category, application_type]) AS label
    FROM timelines WHERE days IS NOT NULL),
cells AS (
    SELECT dimension, y, label, count(*) AS n, avg(days) AS mean,
        count(*) / sum(count(*)) OVER (PARTITION BY dimension, y) AS share
    FROM listed GROUP BY dimension, y, label)
SELECT coalesce(a.dimension, b.dimension) AS dimension, coalesce(a.y, b.y + 1) AS lodgement_year,
    coalesce(a.label, b.label) AS label, coalesce(a.n, 0) AS valid_count, coalesce(b.n, 0) AS previous_count,
    (coalesce(a.share, 0) - coalesce(b.share, 0)) * coalesce((a.mean + b.mean) / 2, a.mean, b.mean) AS mix_days,
    coalesce((a.mean - b.mean) * (a.share + b.share) / 2, 0) AS within_days,
    make_date(lodgement_year - 1, 1, 1) < DATE '2021-07-01' AS needs_caveat
FROM cells a FULL JOIN cells b ON a.dimension = b.dimension AND a.y = b.y + 1 AND a.label IS NOT DISTINCT FROM b.label
WHERE lodgement_year IN (SELECT y FROM cells INTERSECT SELECT y + 1 FROM cells)
"""


def publish_timeline_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish yearly volumes and timelines by council and category, counting only each application's latest version.

    Tables are written to `<output_dir>/warehouse` and the public file to `<output_dir>/site`.
    """
    warehouse = Warehouse(spark, output_dir and f"{output_dir}/warehouse")
    site = Site(spark, output_dir and f"{output_dir}/site")
    return publish_report(
        warehouse, site, read_records(spark, data_dir), read_deliveries(spark, data_dir)
    )


PUBLISH_TIMELINE_REPORT_SQL = f"""
WITH {sql.RECORDS}, {sql.DELIVERIES},
kept AS (
    SELECT * FROM (FROM records UNION ALL BY NAME FROM deliveries) WHERE application_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY application_number ORDER BY date_last_updated DESC, delivery_id DESC,
        lodgement_date DESC, decision_date DESC, council_name DESC, development_category DESC) = 1),
listed AS (
    SELECT unnest(['council', 'category']) AS dimension, lodgement_date, decision_date - lodgement_date AS days,
        unnest([{sql.key("council_name")}, {sql.key("development_category")}]) AS label
    FROM kept)
SELECT dimension, label, year(lodgement_date)::INT AS lodgement_year, count(*) AS application_count,
    count(*) - count(lodgement_date) AS missing_lodgement, count(lodgement_date) - count(days) AS missing_decision,
    count(*) FILTER (days < 0) AS negative_timeline, count(*) FILTER (days >= 0) AS valid_count,
    avg(days) FILTER (days >= 0) AS mean_days, median(days) FILTER (days >= 0) AS median_days,
    count(*) FILTER (lodgement_date < DATE '2021-07-01') > 0 AS needs_caveat
FROM listed GROUP BY 1, 2, 3
"""
