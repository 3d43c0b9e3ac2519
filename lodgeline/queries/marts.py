"""Queries that build and test the activity marts, plus related aggregations of the same measures."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.operators import checks, labels, marts, sketches
from lodgeline.operators.joins import union_all
from lodgeline.operators.staging import stage_applications, stage_with_types
from lodgeline.plans import build
from lodgeline.queries import sql_parts as sql
from lodgeline.queries.inputs import read_applications, read_raw, read_records
from lodgeline.sources.tables import read_table
from lodgeline.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def mart_council_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of application counts and costs by council, status and type."""
    mart = marts.council_activity(read_applications(spark, data_dir))
    return Warehouse(spark, output_dir).replace(marts.COUNCIL_MART, mart)


MART_COUNCIL_ACTIVITY_SQL = f"WITH {sql.MODELS} SELECT * FROM council_mart"


def mart_category_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of distinct applications and their costs by council, development type and status."""
    mart = marts.category_activity(stage_with_types(read_raw(spark, data_dir)))
    return Warehouse(spark, output_dir).replace(marts.CATEGORY_MART, mart)


MART_CATEGORY_ACTIVITY_SQL = f"WITH {sql.MODELS} SELECT * FROM category_mart"


def join_categories_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each application's contribution to each category mart row, to trace aggregates to their source records."""
    return marts.category_pairs(stage_with_types(read_raw(spark, data_dir)))


JOIN_CATEGORIES_APPLICATIONS_SQL = f"""
WITH {sql.MODELS}
SELECT application_number, {sql.CATEGORY_KEYS}, count(*) AS pair_count, count(development_cost) AS costed_count,
    sum(development_cost) AS total_development_cost, max(date_last_updated) AS latest_source_updated_at
FROM categories JOIN records USING (application_number) GROUP BY ALL
"""


def build_models_and_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the staging views and marts and report on all 18 data tests, skipping marts with upstream failures."""
    warehouse = Warehouse(spark, output_dir)
    report = build.build(warehouse, read_raw(spark, data_dir))
    log.log(logging.INFO if report.passed else logging.WARNING, report.summary)
    return warehouse.read(build.BUILD_REPORT)


_CHECK_COUNTS = f"""{sql.MODELS},
tallies AS (
    SELECT 'applications' AS model, count(*) AS build,
        count(*) - count(COLUMNS(
            ['application_number', 'council_name', 'application_status', 'application_type', 'date_last_updated']
        )) AS "not_null:\\0",
        (SELECT count(*) FROM (
            SELECT 1 FROM records GROUP BY application_number HAVING count(application_number) > 1)) AS "unique"
    FROM records
    UNION ALL BY NAME
    SELECT 'categories' AS model, count(*) AS build, count(*) - count(COLUMNS(*)) AS "not_null:\\0",
        (SELECT count(*) FROM (
            SELECT 1 FROM categories GROUP BY application_number, development_type HAVING count(*) > 1)) AS "unique"
    FROM categories
    UNION ALL BY NAME
    SELECT 'council_mart' AS model, count(*) AS build, count(*) - count(COLUMNS(*)) AS "not_null:\\0"
    FROM (SELECT {sql.COUNCIL_KEYS}, application_count FROM council_mart)
    UNION ALL BY NAME
    SELECT 'category_mart' AS model, count(*) AS build, count(*) - count(COLUMNS(*)) AS "not_null:\\0",
        count(*) FILTER (application_count <= 0) AS positive_count
    FROM (SELECT {sql.CATEGORY_KEYS}, application_count FROM category_mart)),
counts AS (FROM tallies UNPIVOT (n FOR check_name IN (COLUMNS(* EXCLUDE (model)))))"""

BUILD_MODELS_AND_TESTS_SQL = f"""
WITH {_CHECK_COUNTS},
failed AS (SELECT model FROM counts WHERE check_name <> 'build' AND n > 0),
gated AS (
    SELECT *, model LIKE '%mart' AND 'applications' IN (FROM failed)
        OR model = 'category_mart' AND 'categories' IN (FROM failed) AS skipped
    FROM counts)
SELECT model, check_name,
    CASE WHEN skipped THEN 'skipped' WHEN check_name <> 'build' AND n > 0 THEN 'fail' ELSE 'pass' END AS status,
    CASE WHEN NOT skipped THEN n END AS n
FROM gated
"""


def dq_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 18 data tests without gating or publishing, to show how staging errors propagate to the marts."""
    return checks.suite_report(read_raw(spark, data_dir))


DQ_SUITE_REPORT_SQL = f"""
WITH {_CHECK_COUNTS} SELECT model, check_name, n AS failures, n = 0 AS passed FROM counts WHERE check_name <> 'build'
"""


def build_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both marts from the records that pass the tests and report the quarantined count per group."""
    warehouse = Warehouse(spark, output_dir)
    build.build_from_accepted(warehouse, read_raw(spark, data_dir))
    tables = warehouse.tables()
    quarantined = stage_applications(tables.read(build.QUARANTINED_RECORDS)).select(
        *marts.COUNCIL_KEYS
    )
    quarantined_count = F.count_if(F.col("application_count").isNull()).alias(
        "quarantined_count"
    )
    return (
        union_all([tables.read(marts.COUNCIL_MART), quarantined])
        .groupBy(*marts.COUNCIL_KEYS)
        .agg(
            quarantined_count,
            *[F.max(measure).alias(measure) for measure in marts.MEASURES],
        )
        .fillna(0, ["application_count"])
    )


BUILD_WITH_QUARANTINE_SQL = f"""
WITH {sql.RECORDS},
judged AS (
    SELECT *, count(application_number) OVER (PARTITION BY application_number) = 1
        AND list_count([{sql.COUNCIL_KEYS}]) = 3 AND date_last_updated IS NOT NULL
        AND coalesce(list_unique(development_types) = len(development_types), true) AS accepted
    FROM records)
SELECT {sql.COUNCIL_KEYS}, count(*) FILTER (NOT accepted) AS quarantined_count,
    count(*) FILTER (accepted) AS application_count, sum(development_cost) FILTER (accepted) AS total_development_cost,
    avg(development_cost) FILTER (accepted) AS average_development_cost,
    max(date_last_updated) FILTER (accepted) AS latest_source_updated_at
FROM judged GROUP BY ALL
"""


def mart_canonical_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the council mart with canonical labels so that spelling variants and synonyms are grouped together."""
    lookups = (
        read_table(spark, data_dir, name)
        for name in ("allowed_labels", "label_synonyms")
    )
    mart = labels.canonical_council_activity(
        read_applications(spark, data_dir), labels.label_dictionary(*lookups)
    )
    return Warehouse(spark, output_dir).replace("canonical_council_mart", mart)


def _canonical(field: str, column: str) -> str:
    where_prefix = f"WHERE field_name = '{field}' AND {sql.key(column)} ="
    return f"""coalesce(
        (SELECT min(label) FROM allowed_labels {where_prefix} {sql.key("label")}),
        (SELECT min(label) FROM label_synonyms {where_prefix} {sql.key("variant_text")}), {sql.key(column)})"""


MART_CANONICAL_LABELS_SQL = f"""
WITH {sql.RECORDS},
relabelled AS (
    SELECT {_canonical("council", "r.council_name")} AS council_name,
        {_canonical("status", "r.application_status")} AS application_status,
        {_canonical("application_type", "r.application_type")} AS application_type, development_cost, date_last_updated
    FROM records r)
{sql.council_mart("relabelled")}
"""


def activity_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube the council mart's measures over its three dimensions, with correctly weighted averages at each level."""
    return marts.subtotals(read_applications(spark, data_dir))


ACTIVITY_SUBTOTALS_SQL = f"""
WITH {sql.RECORDS}
SELECT ['council,status,type', 'council,status', 'council,type', 'council', 'status,type', 'status', 'type', 'all']
        [grouping({sql.COUNCIL_KEYS}) + 1] AS level,
    {sql.COUNCIL_KEYS}, count(development_cost) AS costed_count, count(*) AS application_count, {sql.COST_MEASURES}
FROM records GROUP BY CUBE ({sql.COUNCIL_KEYS}) HAVING count(*) > 0
"""


def category_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each record evenly across its development types so that counts and costs sum to the overall totals."""
    return marts.allocate_to_categories(read_records(spark, data_dir))


CATEGORY_COST_ALLOCATION_SQL = f"""
WITH {sql.RECORDS},
listed AS (
    SELECT *, CASE WHEN list_count(development_types) > 0 THEN list_distinct(development_types) ELSE [NULL] END AS kinds
    FROM records),
shares AS (SELECT council_name, development_cost, unnest(kinds) AS development_type, len(kinds) AS k FROM listed)
SELECT council_name, development_type, count(*) AS record_count, sum(1 / k) AS allocated_count,
    sum(development_cost / k) AS allocated_cost
FROM shares GROUP BY ALL
"""


def top_categories_per_council(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each council's top development types, with the ratio of their council share to their overall share."""
    return marts.top_categories(read_records(spark, data_dir), count)


TOP_CATEGORIES_PER_COUNCIL_SQL = f"""
WITH {sql.RECORDS},
triples AS (
    SELECT DISTINCT application_number, council_name, unnest(development_types) AS development_type FROM records),
counts AS (SELECT council_name, development_type, count(*) AS n FROM triples WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
SELECT council_name, (row_number() OVER (there ORDER BY n DESC, development_type))::INT AS position, development_type,
    n AS application_count, n / sum(n) OVER there AS share,
    share / (sum(n) OVER (PARTITION BY development_type) / sum(n) OVER ()) AS concentration
FROM counts WINDOW there AS (PARTITION BY council_name) QUALIFY position <= 5
"""


def dwelling_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate proposed new dwellings, mean storeys and cost per dwelling by council, status and lodgement year."""
    return marts.dwellings_proposed(read_records(spark, data_dir))


DWELLING_SUPPLY_SQL = f"""
WITH {sql.RECORDS},
proposals AS (
    SELECT *, development_cost > 0 AND NOT isnan(development_cost) AS costed
    FROM records WHERE number_of_new_dwellings > 0 AND isfinite(number_of_new_dwellings))
SELECT council_name, application_status, year(lodgement_date)::INT AS lodgement_year, count(*) AS application_count,
    sum(number_of_new_dwellings) AS new_dwellings,
    avg(number_of_storeys) FILTER (number_of_storeys > 0 AND NOT isnan(number_of_storeys)) AS mean_storeys,
    sum(development_cost) FILTER (costed) / sum(number_of_new_dwellings) FILTER (costed) AS cost_per_dwelling
FROM proposals GROUP BY ALL
"""


def approx_distinct_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch per council and development type, and estimate distinct applications at every grouping level."""
    sketch_df = sketches.application_sketches(read_records(spark, data_dir))
    return sketches.estimate_distinct_counts(
        Warehouse(spark, output_dir).replace("application_sketches", sketch_df)
    )
