"""Data profiling and data quality audits for a new extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.operators import audits, labels, profiles
from lodgeline.queries import sql_parts as sql
from lodgeline.queries.inputs import read_raw, read_records
from lodgeline.sources.tables import read_table
from lodgeline.storage.warehouse import Warehouse


def _read_lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "allowed_labels"), read_table(
        spark, data_dir, "label_synonyms"
    )


def first_extract_checklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the validation checklist on the extract and save its twelve summary counts as a table."""
    report = audits.extract_checklist(
        read_raw(spark, data_dir), read_table(spark, data_dir, "allowed_labels")
    )
    return Warehouse(spark, output_dir).replace("extract_checklist", report)


def _unknown_sql(column: str, field: str) -> str:
    return f"count({column}) FILTER ({column} NOT IN (SELECT label FROM allowed_labels WHERE field_name = '{field}'))"


FIRST_EXTRACT_CHECKLIST_SQL = f"""
WITH {sql.RECORDS},
counts AS (
    SELECT count(*) AS records,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_applications)) AS repeated_rows,
        (SELECT count(*) FROM (SELECT 1 FROM records GROUP BY application_number HAVING count(application_number) > 1))
            AS repeated_numbers,
        count(DISTINCT council_name) AS councils,
        count(*) FILTER (list_count(list_transform(
            [lodgementdate, determinationdate, application_status, council_name, development_category],
            lambda field: {sql.trim_to_null("field")})) < 5) AS incomplete,
        count(*) FILTER (lodgement_date IS NULL AND {sql.trim_to_null("lodgementdate")} IS NOT NULL
            OR decision_date IS NULL AND {sql.trim_to_null("determinationdate")} IS NOT NULL) AS unreadable_dates,
        count(*) FILTER (decision_date < lodgement_date) AS negative_timelines,
        count(*) FILTER (list_count([lodgement_date, decision_date]) = 1) AS one_date_only,
        {_unknown_sql("development_category", "category")} AS unknown_categories,
        {_unknown_sql("application_type", "application_type")} AS unknown_types,
        {_unknown_sql("application_status", "status")} AS unknown_statuses,
        count(*) FILTER (lodgement_date < DATE '2021-07-01') AS before_mandate
    FROM records)
SELECT metric, n FROM counts UNPIVOT (n FOR metric IN (COLUMNS(*)))
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the raw table's actual schema and flag those listed in the data dictionary."""
    raw = read_table(spark, data_dir, "raw_applications", declared=False)
    return profiles.column_profile(raw, read_table(spark, data_dir, "expected_fields"))


def _profile_sql(column: str, data_type: str) -> str:
    value_counts_sql = f"SELECT {column} AS v, count(*) AS n FROM raw_applications WHERE v IS NOT NULL GROUP BY v"
    stats_by_type = {
        "string": f"coalesce((SELECT list(v ORDER BY n DESC, v)[:5] FROM ({value_counts_sql})), []), NULL, NULL",
        "double": f"NULL, min({column}) FILTER (isfinite({column})), max({column}) FILTER (isfinite({column}))",
    }
    return f"""
    SELECT '{column}', '{data_type}', count(*) - count({column}), count(DISTINCT {column}), {stats_by_type[data_type]}
    FROM raw_applications"""


_NUMERIC_FIELDS = ("costofdevelopment", "numberofnewdwellings", "numberofstoreys")
_TEXT_FIELDS = (
    "planningportalapplicationnumber",
    "council.councilname",
    "applicationstatus",
    "applicationtype",
    "developmentcategory",
    "subdivisionflag",
    "variationflag",
    *audits.DATE_FIELDS,
)

PROFILE_COLUMNS_SQL = f"""
WITH profile(column_name, data_type, null_count, distinct_count, common_values, min_value, max_value) AS (
    {" UNION ALL ".join(_profile_sql(column, "string") for column in _TEXT_FIELDS)}
    UNION ALL {" UNION ALL ".join(_profile_sql(column, "double") for column in _NUMERIC_FIELDS)})
SELECT *, column_name IN (SELECT lower(field_path) FROM expected_fields) AS documented FROM profile
"""


def profile_category_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the number of development types per record."""
    return profiles.category_fanout(read_records(spark, data_dir))


PROFILE_CATEGORY_FANOUT_SQL = """
SELECT type_count, count(*) AS application_count, count(*) / sum(count(*)) OVER () AS share,
    type_count * count(*) AS category_rows
FROM (SELECT coalesce(len(developmenttype), 0)::INT AS type_count FROM raw_applications) GROUP BY type_count
"""


def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the grain per council: count exact duplicates and, separately, repeated or conflicting application numbers."""
    return audits.duplicates_by_council(read_raw(spark, data_dir))


AUDIT_DUPLICATES_SQL = f"""
WITH {sql.RECORDS},
numbers AS (SELECT application_number, count(*) AS copies, count(DISTINCT r) AS variants FROM records r GROUP BY ALL)
SELECT council_name, count(*) AS record_count, count(*) - count(DISTINCT r) AS duplicate_rows,
    count(*) - count(application_number) AS null_numbers,
    count(DISTINCT application_number) FILTER (copies > 1) AS repeated_numbers,
    count(DISTINCT application_number) FILTER (variants > 1) AS conflicting_numbers
FROM records r LEFT JOIN numbers USING (application_number) GROUP BY council_name
"""


def audit_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure null and blank values in each field required for volume and timeline metrics."""
    return audits.null_rates(read_raw(spark, data_dir))


AUDIT_NULL_RATES_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS field_name, count(*) AS record_count, count(*) - count({column}) AS null_count,
    count({column}) - count({sql.trim_to_null(column)}) AS blank_count,
    (null_count + blank_count) / nullif(record_count, 0) AS missing_rate
FROM raw_applications""" for name, column in audits.ESSENTIAL_FIELDS.items())


def audit_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mixed formats and unparseable values in the four date fields."""
    return audits.date_formats(read_raw(spark, data_dir))


AUDIT_DATE_FORMATS_SQL = f"""
WITH texts AS (
    FROM (SELECT submissiondate, lodgementdate, determinationdate, datelastupdated FROM raw_applications)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
readings AS (
    SELECT *, CASE WHEN v LIKE '__/__/____' THEN v[7:] || '-' || v[4:5] || '-' || v[:2] END AS reordered,
        CASE WHEN len(v) = 8 THEN v[:4] || '-' || v[5:6] || '-' || v[7:] END AS separated,
        {sql.day("v")} AS iso_date, ({sql.time("v")})::DATE AS iso_timestamp,
        {sql.day("reordered")} AS day_first, {sql.day("separated")} AS compact,
        coalesce(iso_date, iso_timestamp, day_first, compact) AS named_day
    FROM texts)
SELECT column_name,
    CASE WHEN v IS NULL THEN 'null' WHEN {sql.trim_to_null("v")} IS NULL THEN 'blank'
        WHEN iso_date IS NOT NULL THEN 'iso_date' WHEN iso_timestamp IS NOT NULL THEN 'iso_timestamp'
        WHEN day_first IS NOT NULL THEN 'day_first' WHEN compact IS NOT NULL THEN 'compact'
        ELSE 'unparseable' END AS date_format,
    count(*) AS value_count, min(named_day) AS earliest, max(named_day) AS latest
FROM readings GROUP BY ALL
"""


def audit_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per council, the records whose lodgement and decision dates are out of order or missing."""
    return audits.date_order_counts(read_records(spark, data_dir), "council_name")


AUDIT_DATE_ORDER_SQL = f"""
WITH {sql.RECORDS}
SELECT council_name, count(*) FILTER (decision_date >= lodgement_date) AS in_order,
    count(*) FILTER (decision_date < lodgement_date) AS decision_before_lodgement,
    count(decision_date) FILTER (lodgement_date IS NULL) AS decision_without_lodgement,
    count(lodgement_date) FILTER (decision_date IS NULL) AS lodgement_without_decision,
    count(*) FILTER (coalesce(lodgement_date, decision_date) IS NULL) AS neither_date
FROM records GROUP BY ALL
"""


def audit_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all category and type values, mapping spelling variants and synonyms to canonical labels."""
    counts = labels.label_counts(
        read_records(spark, data_dir),
        ["category", "application_type", "development_type"],
    )
    return labels.classify_labels(
        counts, labels.label_dictionary(*_read_lookups(spark, data_dir))
    )


_JUDGED_LABELS = f"""{sql.MODELS},
used AS (
    SELECT 'category' AS field_name, development_category AS raw_value FROM records
    UNION ALL SELECT 'application_type', application_type FROM records
    UNION ALL SELECT 'status', application_status FROM records
    UNION ALL SELECT 'development_type', development_type FROM categories),
matches AS (
    SELECT *, (SELECT min(label) FROM allowed_labels WHERE field_name = u.field_name AND label = raw_value) AS same,
        (SELECT min(label) FROM allowed_labels WHERE field_name = u.field_name AND {sql.key("label")} = k) AS alike,
        (SELECT min(label) FROM label_synonyms WHERE field_name = u.field_name AND {sql.key("variant_text")} = k)
            AS meant
    FROM (SELECT *, {sql.key("raw_value")} AS k, count(*) AS value_count FROM used GROUP BY ALL) u),
judged AS (
    SELECT field_name, raw_value, value_count,
        CASE WHEN k IS NULL THEN 'missing' WHEN same IS NOT NULL THEN 'exact' WHEN alike IS NOT NULL THEN 'variant'
            WHEN meant IS NOT NULL THEN 'synonym' ELSE 'unknown' END AS verdict,
        CASE WHEN k IS NOT NULL THEN coalesce(same, alike, meant) END AS canonical_label
    FROM matches)"""

AUDIT_CATEGORY_LABELS_SQL = (
    f"WITH {_JUDGED_LABELS} SELECT * FROM judged WHERE field_name <> 'status'"
)


def audit_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate statuses against the allowed labels, reporting both unexpected values and unused labels."""
    classified = labels.validate_enum_labels(
        read_records(spark, data_dir), *_read_lookups(spark, data_dir), "status"
    )
    status = F.col("raw_value").alias("application_status")
    count = F.col("value_count").alias("record_count")
    return classified.select(status, count, "verdict", "canonical_label")


AUDIT_STATUS_LABELS_SQL = f"""
WITH {_JUDGED_LABELS}
SELECT raw_value AS application_status, value_count AS record_count, verdict, canonical_label
FROM judged WHERE field_name = 'status'
UNION ALL
SELECT label, 0, 'unseen', label FROM allowed_labels ANTI JOIN records ON label = application_status
WHERE field_name = 'status'
"""


def audit_label_suggestions(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest allowed label for each unrecognised value, as candidates for the synonym list."""
    counts = labels.label_counts(
        read_records(spark, data_dir), list(labels.LABEL_COLUMNS)
    )
    return labels.suggest_labels(
        counts, labels.label_dictionary(*_read_lookups(spark, data_dir)), max_edits
    )
