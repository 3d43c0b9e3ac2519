"""Staging models and extracts of staged records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeline.operators import staging
from lodgeline.operators.filters import apply_saved_filters, updated_since
from lodgeline.operators.merge import latest_versions
from lodgeline.operators.profiles import stratified_sample
from lodgeline.plans.build import publish_view
from lodgeline.queries import sql_parts as sql
from lodgeline.queries.inputs import read_applications, read_raw, read_records
from lodgeline.sources.tables import read_table


def stg_applications(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish the flattened applications view. If `strict`, an unparseable update timestamp fails the job."""
    return publish_view(
        staging.stage_applications(read_raw(spark, data_dir), strict=strict),
        staging.APPLICATIONS_VIEW,
    )


STG_APPLICATIONS_SQL = f"""
WITH {sql.RECORDS}
SELECT {sql.HEADLINE}, number_of_new_dwellings, number_of_storeys, date_last_updated FROM records
"""


def stg_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bridge view between applications and their development types."""
    return publish_view(
        staging.stage_categories(read_raw(spark, data_dir)), staging.CATEGORIES_VIEW
    )


STG_CATEGORIES_SQL = f"WITH {sql.MODELS} SELECT * FROM categories"


def stg_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast dates, amounts and flags to their target types, and count the failed casts per record."""
    return staging.type_fields(read_raw(spark, data_dir))


STG_TYPED_FIELDS_SQL = f"""
WITH {sql.RECORDS},
typed AS (
    SELECT application_number, submission_date, lodgement_date, decision_date,
        try_cast(costofdevelopment::VARCHAR AS DECIMAL(18, 2)) AS development_cost,
        CASE WHEN numberofnewdwellings = floor(numberofnewdwellings)
            THEN try_cast(numberofnewdwellings AS BIGINT) END AS number_of_new_dwellings,
        CASE WHEN numberofstoreys = floor(numberofstoreys)
            THEN try_cast(numberofstoreys AS BIGINT) END AS number_of_storeys,
        CASE {sql.key("subdivisionflag")} WHEN 'y' THEN true WHEN 'n' THEN false END AS subdivision_flag,
        CASE {sql.key("variationflag")} WHEN 'y' THEN true WHEN 'n' THEN false END AS variation_flag,
        list_count([submissiondate, lodgementdate, determinationdate, subdivisionflag, variationflag])
            + list_count([costofdevelopment, numberofnewdwellings, numberofstoreys]) AS given
    FROM records)
SELECT * EXCLUDE (given),
    (given - list_count([submission_date, lodgement_date, decision_date]) - list_count([development_cost])
        - list_count([number_of_new_dwellings, number_of_storeys])
        - list_count([subdivision_flag, variation_flag]))::INT AS bad_values
FROM typed
"""


def stg_normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a case- and whitespace-normalized key for each label, preserving the original labels and the grain."""
    return staging.with_label_keys(read_records(spark, data_dir))


STG_NORMALIZE_LABELS_SQL = f"""
WITH {sql.RECORDS}
SELECT application_number, {sql.COUNCIL_KEYS}, development_category,
    {sql.key("council_name")} AS council_key, {sql.key("application_status")} AS status_key,
    {sql.key("application_type")} AS type_key, {sql.key("development_category")} AS category_key
FROM records
"""


def src_updated_since(
    spark: SparkSession, data_dir: str, day: str | None = "2025-01-01"
) -> DataFrame:
    """Extract the records last updated on or after `day`, or all records if `day` is blank."""
    return updated_since(read_applications(spark, data_dir), day).select(
        *staging.HEADLINE_COLUMNS, "date_last_updated"
    )


SRC_UPDATED_SINCE_SQL = f"""
WITH {sql.RECORDS} SELECT {sql.HEADLINE}, date_last_updated FROM records WHERE date_last_updated >= DATE '2025-01-01'
"""


def filter_source_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all saved filters at once, returning one row per filter and matching record."""
    matches = apply_saved_filters(
        read_records(spark, data_dir), read_table(spark, data_dir, "saved_filters")
    )
    return matches.select("filter_id", *staging.HEADLINE_COLUMNS)


FILTER_SOURCE_FIELDS_SQL = f"""
WITH {sql.RECORDS}
SELECT filter_id, {sql.HEADLINE}
FROM records JOIN saved_filters
ON (coalesce(len(councils), 0) = 0 OR list_contains(councils, council_name))
    AND (coalesce(len(application_types), 0) = 0 OR list_contains(application_types, application_type))
    AND (coalesce(len(categories), 0) = 0 OR list_contains(categories, development_category))
    AND (coalesce(len(statuses), 0) = 0 OR list_contains(statuses, application_status))
    AND (coalesce(len(application_numbers), 0) = 0 OR list_contains(application_numbers, application_number))
    AND (cost_from IS NULL OR development_cost >= cost_from) AND (cost_to IS NULL OR development_cost <= cost_to)
    AND (submitted_from IS NULL OR submission_date >= submitted_from)
    AND (submitted_to IS NULL OR submission_date <= submitted_to)
    AND (lodged_from IS NULL OR lodgement_date >= lodged_from) AND (lodged_to IS NULL OR lodgement_date <= lodged_to)
    AND (decided_from IS NULL OR decision_date >= decided_from) AND (decided_to IS NULL OR decision_date <= decided_to)
    AND (updated_from IS NULL OR date_last_updated::DATE >= updated_from)
    AND (updated_to IS NULL OR date_last_updated::DATE <= updated_to)
"""


def latest_application_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by application number, keeping the latest record for each."""
    return latest_versions(read_applications(spark, data_dir))


LATEST_APPLICATION_VERSIONS_SQL = f"""
WITH {sql.RECORDS}
SELECT {sql.HEADLINE}, date_last_updated, count(*) OVER same AS record_count
FROM records WHERE application_number IS NOT NULL
WINDOW same AS (PARTITION BY application_number)
QUALIFY row_number() OVER (same ORDER BY date_last_updated DESC NULLS LAST, council_name DESC NULLS LAST,
    application_status DESC NULLS LAST, application_type DESC NULLS LAST, development_cost DESC NULLS LAST) = 1
"""


def sample_by_council(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Draw a deterministic, weighted stratified sample that covers every council, unlike the feed's first page."""
    return stratified_sample(read_applications(spark, data_dir), "council_name", size)


SAMPLE_BY_COUNCIL_SQL = f"""
WITH {sql.RECORDS}
SELECT council_name, application_number, count(*) OVER same / least(count(*) OVER same, 50) AS weight
FROM (SELECT DISTINCT council_name, application_number FROM records WHERE application_number IS NOT NULL)
WINDOW same AS (PARTITION BY council_name)
QUALIFY row_number() OVER (same ORDER BY sha256(application_number)) <= 50
"""
