"""Application volume queries and feed coverage audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lodgeline.operators import coverage, volumes
from lodgeline.operators.coverage import FIRST_MONTH, MANDATE_DAY
from lodgeline.operators.labels import filter_allowed_labels
from lodgeline.operators.marts import COUNCIL_KEYS
from lodgeline.queries import sql_parts as sql
from lodgeline.queries.inputs import LAST_DAY, read_records
from lodgeline.sources.tables import read_table
from lodgeline.storage.warehouse import Warehouse

_COUNCILS = "councils AS (SELECT DISTINCT label AS council_name FROM allowed_labels WHERE field_name = 'council')"


def _months_since(first: str) -> str:
    return f"unnest(generate_series(DATE '{first}', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE"


def volume_by_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the volume mart: counts per lodgement month, quarter and year by council, category, type and status."""
    return Warehouse(spark, output_dir).replace(
        "volume_mart", volumes.period_volumes(read_records(spark, data_dir))
    )


VOLUME_BY_PERIOD_SQL = f"""
WITH {sql.RECORDS},
labelled AS (
    SELECT lodgement_date, unnest(['council', 'category', 'type', 'status']) AS dimension,
        unnest([council_name, development_category, application_type, application_status]) AS label
    FROM records)
SELECT grain, date_trunc(grain, lodgement_date)::DATE AS period_start, dimension, label, count(*) AS application_count
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM labelled) GROUP BY ALL
"""


def volume_trend(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Count monthly lodgements per council, with a rolling 12-month total and a post-mandate year-on-year ratio."""
    return volumes.monthly_trend(read_records(spark, data_dir), FIRST_MONTH, last_day)


VOLUME_TREND_SQL = f"""
WITH {sql.RECORDS},
lodged AS (FROM records WHERE lodgement_date BETWEEN DATE '2018-12-01' AND DATE '2025-12-31'),
grid AS (SELECT *, {_months_since("2018-12-01")} AS month_start FROM (SELECT DISTINCT council_name FROM lodged)),
counts AS (
    SELECT g.council_name, month_start, count(lodgement_date) AS application_count
    FROM grid g LEFT JOIN lodged l
    ON l.council_name IS NOT DISTINCT FROM g.council_name AND date_trunc('month', lodgement_date) = month_start
    GROUP BY ALL)
SELECT *, (sum(application_count) OVER (months ROWS 11 PRECEDING))::BIGINT AS trailing_year_count,
    CASE WHEN month_start >= DATE '2022-07-01'
        THEN application_count / nullif(lag(application_count, 12) OVER months, 0) END AS year_on_year
FROM counts WINDOW months AS (PARTITION BY council_name ORDER BY month_start)
"""


def undecided_backlog_by_month(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Compute the count and mean age of applications awaiting a recorded decision, per council and month end."""
    return volumes.monthly_backlog(read_records(spark, data_dir), FIRST_MONTH, last_day)


UNDECIDED_BACKLOG_BY_MONTH_SQL = f"""
WITH {sql.RECORDS},
monthly AS (
    SELECT council_name, lodgement_date, decision_date, last_day({_months_since("2018-12-01")}) AS month_end
    FROM records WHERE coalesce(application_status, '') NOT IN ('Withdrawn', 'Cancelled'))
SELECT council_name, month_end, count(*) AS open_count, avg(month_end - lodgement_date) AS mean_age_days
FROM monthly WHERE lodgement_date <= month_end AND coalesce(decision_date > month_end, true) GROUP BY ALL
"""


def flag_coverage_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag council mart groups that need the coverage caveat because they precede or span the mandate date."""
    return coverage.with_coverage_caveat(read_records(spark, data_dir), *COUNCIL_KEYS)


FLAG_COVERAGE_BOUNDARY_SQL = f"""
WITH {sql.RECORDS}
SELECT {sql.COUNCIL_KEYS}, count(*) AS application_count,
    min(lodgement_date) AS first_lodged, max(lodgement_date) AS last_lodged,
    CASE WHEN last_lodged < DATE '2021-07-01' THEN 'before' WHEN first_lodged >= DATE '2021-07-01' THEN 'since'
        WHEN first_lodged IS NULL THEN 'unknown' ELSE 'spans' END AS coverage,
    coalesce(first_lodged < DATE '2021-07-01', false) AS needs_caveat
FROM records GROUP BY {sql.COUNCIL_KEYS}
"""


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which councils and lodgement dates the extract covers, before and since the mandate date."""
    return coverage.council_coverage(
        read_records(spark, data_dir), read_table(spark, data_dir, "allowed_labels")
    )


AUDIT_COVERAGE_SQL = f"""
WITH {sql.RECORDS}, {_COUNCILS}
SELECT council_name, count(c.council_name) > 0 AS documented,
    min(lodgement_date) AS first_lodged, max(lodgement_date) AS last_lodged,
    count(*) FILTER (lodgement_date < DATE '2021-07-01') AS before_mandate,
    count(*) FILTER (lodgement_date >= DATE '2021-07-01') AS since_mandate,
    count(present) - count(lodgement_date) AS undated
FROM (SELECT *, true AS present FROM records) FULL JOIN councils c USING (council_name) GROUP BY ALL
"""


def audit_coverage_gaps(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Find post-mandate month ranges in which a council has no lodgements, which may indicate missing data."""
    allowed_labels = read_table(spark, data_dir, "allowed_labels")
    return coverage.find_coverage_gaps(
        read_records(spark, data_dir), allowed_labels, MANDATE_DAY, last_day
    )


AUDIT_COVERAGE_GAPS_SQL = f"""
WITH {sql.RECORDS}, {_COUNCILS},
empty AS (
    SELECT council_name, {_months_since("2021-07-01")} AS month_start FROM councils
    EXCEPT SELECT council_name, date_trunc('month', lodgement_date)::DATE FROM records),
islands AS (
    SELECT *, year(month_start) * 12 + month(month_start)
        - row_number() OVER (PARTITION BY council_name ORDER BY month_start) AS island
    FROM empty)
SELECT council_name, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INT AS month_count
FROM islands GROUP BY council_name, island
"""


def volume_coverage_adjusted(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Estimate monthly volume as if all councils had reported, to quantify the effect of incomplete coverage."""
    monthly_df = coverage.monthly_lodgements(
        read_records(spark, data_dir), FIRST_MONTH, last_day
    )
    documented_df = filter_allowed_labels(
        monthly_df, read_table(spark, data_dir, "allowed_labels"), "council"
    )
    return coverage.coverage_adjusted_volume(documented_df)
