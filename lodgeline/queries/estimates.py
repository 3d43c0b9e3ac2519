"""Statistical models over the snapshot. Predictive models train on earlier years and hold out the final year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lodgeline.estimators import anomalies, forecast, missing_values, peers
from lodgeline.operators.coverage import MANDATE_DAY, monthly_lodgements
from lodgeline.operators.labels import filter_allowed_labels
from lodgeline.operators.staging import main_development_type
from lodgeline.queries.inputs import LAST_YEAR_START, read_records
from lodgeline.sources.tables import read_table


def estimate_missing_cost(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_YEAR_START
) -> DataFrame:
    """Estimate cost from the development's type and size, to gauge how much null costs understate the totals."""
    predictions = missing_values.estimate_costs(read_records(spark, data_dir), cutoff)
    return predictions.select(
        "application_number", "development_cost", "estimated_cost"
    )


def estimate_missing_category(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_YEAR_START
) -> DataFrame:
    """Predict the development category from a record's other fields, to impute missing or unknown values."""
    allowed_labels = read_table(spark, data_dir, "allowed_labels")
    predictions = missing_values.predict_categories(
        read_records(spark, data_dir), allowed_labels, cutoff
    )
    return predictions.select(
        "application_number", "development_category", "predicted_category", "confidence"
    )


def estimate_decision_days(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_YEAR_START
) -> DataFrame:
    """Estimate the typical days to decision for recently lodged applications from similar earlier ones."""
    predictions = missing_values.estimate_timelines(
        read_records(spark, data_dir), cutoff
    )
    return predictions.select(
        "application_number",
        "lodgement_date",
        "decision_timeline_days",
        "estimated_days",
    )


def forecast_monthly_volume(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR_START.year
) -> DataFrame:
    """Forecast each council's monthly lodgements for a year from post-mandate history, alongside the actuals."""
    monthly_counts = monthly_lodgements(
        read_records(spark, data_dir), MANDATE_DAY, date(year, 12, 31)
    )
    known_council_counts = filter_allowed_labels(
        monthly_counts, read_table(spark, data_dir, "allowed_labels"), "council"
    )
    return forecast.forecast_year(known_council_counts, MANDATE_DAY, year)


def council_mix_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster councils by their mix of development types, so that metrics can be compared within peer groups."""
    category_shares = peers.council_category_shares(
        read_records(spark, data_dir), read_table(spark, data_dir, "allowed_labels")
    )
    return peers.cluster_councils(category_shares, clusters)


def score_unusual_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's anomaly score across cost, size, types and dates, and report its most anomalous feature."""
    return anomalies.score_records(read_records(spark, data_dir)).select(
        "application_number",
        "council_name",
        main_development_type().alias("development_type"),
        "development_cost",
        "anomaly_score",
        "oddest_aspect",
    )
