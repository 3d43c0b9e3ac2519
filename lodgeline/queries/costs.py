"""Robust cost statistics, since a few very large or mistyped amounts skew the marts' means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeline.operators import costs
from lodgeline.queries import sql_parts as sql
from lodgeline.queries.inputs import read_applications, read_records


def audit_cost_outliers(
    spark: SparkSession, data_dir: str, factor: float = 50
) -> DataFrame:
    """List the records whose cost is an outlier relative to the median for their main development type."""
    outliers = costs.cost_outliers(
        costs.priced_by_main_type(read_records(spark, data_dir)),
        "development_type",
        factor,
    )
    return outliers.select(
        "application_number",
        "council_name",
        "development_type",
        "development_cost",
        "median_cost",
        "direction",
    )


AUDIT_COST_OUTLIERS_SQL = f"""
WITH {sql.RECORDS}
SELECT application_number, council_name, development_types[1] AS development_type, development_cost,
    median(development_cost) OVER (PARTITION BY development_types[1]) AS median_cost,
    CASE WHEN development_cost > 50 * median_cost THEN 'high' WHEN development_cost * 50 < median_cost THEN 'low' END
        AS direction
FROM records WHERE development_cost > 0 AND isfinite(development_cost) QUALIFY direction IS NOT NULL
"""


def cost_clipped_means(
    spark: SparkSession, data_dir: str, deviations: float = 3
) -> DataFrame:
    """Compute the mean cost per main development type after removing outliers by iterative sigma clipping."""
    return costs.sigma_clipped_means(
        costs.priced_by_main_type(read_records(spark, data_dir)),
        "development_type",
        deviations,
    )


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 95th percentile of cost per council and application type."""
    return costs.cost_percentiles(
        read_applications(spark, data_dir), ["council_name", "application_type"]
    )
