"""Project-level queries: resubmissions, modifications, site clusters and co-occurring development types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeline.operators import sites
from lodgeline.operators.bundles import frequent_itemsets
from lodgeline.operators.staging import stage_categories
from lodgeline.queries import sql_parts as sql
from lodgeline.queries.inputs import read_raw, read_records


def probable_resubmissions(
    spark: SparkSession, data_dir: str, within_days: int = 90
) -> DataFrame:
    """Find likely resubmissions of a recent proposal under a new application number, which inflate the counts."""
    return sites.resubmissions(read_records(spark, data_dir), within_days)


PROBABLE_RESUBMISSIONS_SQL = f"""
WITH {sql.RECORDS},
submissions AS (
    SELECT council_name, application_type, development_cost, parcels[1] AS parcel, application_number,
        min(submission_date) AS submitted
    FROM records GROUP BY ALL)
SELECT application_number, lag(application_number) OVER proposal AS previous_number, council_name, development_cost,
    (submitted - lag(submitted) OVER proposal)::INT AS days_apart
FROM submissions
WHERE COLUMNS(*) IS NOT NULL AND {sql.trim_to_null("parcel")} IS NOT NULL
    AND development_cost > 0 AND NOT isnan(development_cost)
WINDOW proposal AS (
    PARTITION BY council_name, application_type, development_cost, parcel ORDER BY submitted, application_number)
QUALIFY days_apart <= 90
"""


def modification_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each modification to the latest earlier development application on the same land."""
    return sites.link_modifications(read_records(spark, data_dir))


MODIFICATION_LINKS_SQL = f"""
WITH {sql.RECORDS},
holdings AS (
    SELECT application_number, application_type, lodgement_date, unnest(list_append(parcels, NULL)) AS parcel
    FROM records WHERE application_number IS NOT NULL AND lodgement_date IS NOT NULL)
SELECT m.application_number, m.lodgement_date, o.application_number AS original_number,
    (m.lodgement_date - o.lodgement_date)::INT AS days_after
FROM (FROM holdings WHERE application_type = 'Modification Application') m
LEFT JOIN (FROM holdings WHERE application_type = 'Development Application' AND {sql.trim_to_null("parcel")} IS NOT NULL) o
ON o.parcel = m.parcel AND o.lodgement_date < m.lodgement_date AND o.application_number <> m.application_number
QUALIFY row_number() OVER (
    PARTITION BY m.application_number, m.lodgement_date
    ORDER BY o.lodgement_date DESC NULLS LAST, o.application_number) = 1
"""


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster applications into sites by finding connected components over shared parcels."""
    return sites.cluster_sites(read_records(spark, data_dir))


def frequent_type_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of development types, with a minimum support of 0.1% of applications."""
    return frequent_itemsets(stage_categories(read_raw(spark, data_dir)))
