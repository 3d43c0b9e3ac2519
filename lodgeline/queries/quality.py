"""Individual data quality checks, each returning the rows or keys that violate it."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.operators import checks, marts, merge
from lodgeline.operators.joins import union_all
from lodgeline.operators.labels import allowed_values
from lodgeline.operators.staging import (
    STAGED_FIELDS,
    stage_applications,
    stage_categories,
    stage_with_types,
)
from lodgeline.queries import sql_parts as sql
from lodgeline.queries.inputs import (
    SNAPSHOT_DAY,
    read_applications,
    read_deliveries,
    read_pages,
    read_raw,
    read_records,
)
from lodgeline.sources.envelopes import raw_records
from lodgeline.sources.tables import read_table
from lodgeline.storage.scratch import materialize


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the four models that fail a not-null check, once per null column."""
    violations = checks.all_null_violations(read_raw(spark, data_dir))
    return violations.select(
        "model",
        "column_name",
        "application_number",
        *marts.COUNCIL_KEYS,
        "development_type",
    )


def _nulls_sql(
    model: str, relation: str, select_list: str, *extra_required_columns: str
) -> str:
    return " UNION ALL BY NAME ".join(
        f"SELECT '{model}' AS model, '{column}' AS column_name, {select_list} FROM {relation} WHERE {column} IS NULL"
        for column in (*select_list.split(", "), *extra_required_columns)
    )


DQ_NOT_NULL_SQL = f"""
WITH {sql.MODELS}
{_nulls_sql("applications", "records", "application_number, " + sql.COUNCIL_KEYS, "date_last_updated")}
UNION ALL BY NAME {_nulls_sql("categories", "categories", "application_number, development_type")}
UNION ALL BY NAME {_nulls_sql("council_mart", "council_mart", sql.COUNCIL_KEYS, "application_count")}
UNION ALL BY NAME {_nulls_sql("category_mart", "category_mart", sql.CATEGORY_KEYS, "application_count")}
"""


def dq_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in the two staging models."""
    raw = read_raw(spark, data_dir)
    duplicates = [
        checks.find_duplicate_keys(stage_applications(raw), checks.APPLICATION_TESTS),
        checks.find_duplicate_keys(stage_categories(raw), checks.CATEGORY_TESTS),
    ]
    return union_all(duplicates).select(
        "model", "application_number", "development_type", "duplicate_count"
    )


DQ_UNIQUE_KEY_SQL = f"""
WITH {sql.MODELS}
SELECT 'categories' AS model, application_number, development_type, count(*) AS duplicate_count
FROM categories GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'applications', application_number, NULL, count(*)
FROM records GROUP BY application_number HAVING count(application_number) > 1
"""


def dq_positive_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category mart rows whose count drops to zero after the daily updates. These must not be published."""
    snapshot = stage_with_types(read_raw(spark, data_dir))
    return checks.non_positive_counts(
        merge.recount_categories(snapshot, read_deliveries(spark, data_dir))
    )


DQ_POSITIVE_COUNT_SQL = f"""
WITH {sql.MODELS}, {sql.DELIVERIES}, merged AS ({sql.merged("deliveries")})
SELECT {sql.CATEGORY_KEYS}, application_count AS previous_count, 0::BIGINT AS application_count
FROM category_mart o ANTI JOIN ({sql.category_mart("merged")}) n
ON [o.council_name, o.development_type, o.application_status]
    IS NOT DISTINCT FROM [n.council_name, n.development_type, n.application_status]
"""


def dq_suite_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging checks on each archived run to track quality over time and report which marts it can feed."""
    raw = raw_records(read_pages(spark, data_dir), STAGED_FIELDS).select(
        "run_id", *STAGED_FIELDS
    )
    return checks.staging_results(materialize(raw, "parsed-records"), "run_id")


DQ_SUITE_BY_RUN_SQL = f"""
WITH {sql.PAGES},
pairs AS (SELECT run_id, application_number, unnest(development_types) AS label FROM page_records),
numbers_twice AS (
    SELECT run_id, application_number FROM page_records GROUP BY ALL HAVING count(application_number) > 1),
pairs_twice AS (SELECT * FROM pairs GROUP BY ALL HAVING count(*) > 1),
counts AS (
    SELECT run_id, count(*) AS record_count,
        sum(5 - list_count([application_number, {sql.COUNCIL_KEYS}, date_last_updated::VARCHAR]))::BIGINT
            AS null_fields,
        (SELECT count(*) FROM numbers_twice WHERE run_id = r.run_id) AS repeated_numbers,
        (SELECT 2 * count(*) - count(application_number) - count(label) FROM pairs WHERE run_id = r.run_id)
            AS null_pair_fields,
        (SELECT count(*) FROM pairs_twice WHERE run_id = r.run_id) AS repeated_pairs
    FROM page_records r GROUP BY run_id)
SELECT *, null_fields + repeated_numbers = 0 AS council_mart_ok,
    null_fields + repeated_numbers + null_pair_fields + repeated_pairs = 0 AS category_mart_ok
FROM counts
"""


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity for updates, councils and development types, returning the orphan keys."""
    records = read_records(spark, data_dir)
    allowed_labels = read_table(spark, data_dir, "allowed_labels")
    join_key = "application_number"
    relations = {
        "update_to_application": (
            read_deliveries(spark, data_dir).select(join_key),
            records.select(join_key),
        ),
        "application_to_council": (
            records.select("council_name"),
            allowed_values(allowed_labels, "council"),
        ),
        "category_to_type": (
            records.select(F.explode("development_types")),
            allowed_values(allowed_labels, "development_type"),
        ),
    }
    return union_all(
        checks.find_orphan_keys(child_keys, parent_keys).select(
            F.lit(name).alias("relation"), "*"
        )
        for name, (child_keys, parent_keys) in relations.items()
    )


DQ_RELATIONSHIPS_SQL = f"""
WITH {sql.MODELS},
children AS (
    SELECT 'update_to_application' AS relation, planningportalapplicationnumber AS child_key FROM application_updates
    UNION ALL SELECT 'application_to_council', council_name FROM records
    UNION ALL SELECT 'category_to_type', development_type FROM categories),
parents AS (
    SELECT 'update_to_application' AS relation, application_number AS child_key FROM records
    UNION SELECT 'application_to_council', label FROM allowed_labels WHERE field_name = 'council'
    UNION SELECT 'category_to_type', label FROM allowed_labels WHERE field_name = 'development_type')
SELECT relation, child_key, count(*) AS child_rows
FROM children ANTI JOIN parents USING (relation, child_key) WHERE child_key IS NOT NULL GROUP BY ALL
"""


def dq_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime.combine(SNAPSHOT_DAY, time()),
    warn_hours: float = 24,
    error_hours: float = 168,
) -> DataFrame:
    """Check the age of the latest update, overall and per council."""
    return checks.freshness(
        read_applications(spark, data_dir), as_of, warn_hours, error_hours
    )


DQ_FRESHNESS_SQL = f"""
WITH {sql.RECORDS},
latest AS (
    SELECT 'council' AS scope, council_name, max(date_last_updated) AS latest_update FROM records GROUP BY ALL
    UNION ALL SELECT 'all', NULL, max(date_last_updated) FROM records)
SELECT *, date_diff('microsecond', latest_update, TIMESTAMP '2026-01-01') / 3600e6 AS age_hours,
    CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 168 THEN 'warn' ELSE 'error' END AS verdict
FROM latest
"""


def dq_grain_preserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each council's row count from raw through staging to both marts."""
    return checks.reconcile_layers(read_raw(spark, data_dir))


DQ_GRAIN_PRESERVED_SQL = f"""
WITH {sql.MODELS}
SELECT council_name, count(*) AS raw_rows, count(*) AS staged_rows, count(*) AS council_mart_count,
    true AS grain_preserved,
    (SELECT coalesce(sum(application_count), 0)::BIGINT FROM category_mart
        WHERE council_name IS NOT DISTINCT FROM r.council_name) AS category_mart_count,
    count(*) - count(listed) AS unpaired_rows
FROM records r
LEFT JOIN (SELECT DISTINCT application_number, true AS listed FROM categories) USING (application_number)
GROUP BY council_name
"""
