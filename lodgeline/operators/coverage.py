"""Feed coverage by council and month. Council participation was voluntary before the mandate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.functions.dates import month_start
from lodgeline.operators.joins import union_all
from lodgeline.operators.labels import allowed_values, filter_allowed_labels

# The month of the feed's first records, and the date the portal became mandatory for all councils.
FIRST_MONTH = date(2018, 12, 1)
MANDATE_DAY = date(2021, 7, 1)


def council_coverage(records: DataFrame, allowed_labels: DataFrame) -> DataFrame:
    """Return the lodgement date range and pre- and post-mandate counts for each observed or documented council."""
    lodgement_date = F.col("lodgement_date")
    observed = records.select(
        "council_name", lodgement_date, F.lit(False).alias("listing")
    )
    documented = allowed_values(allowed_labels, "council").withColumn(
        "listing", F.lit(True)
    )
    return (
        union_all([observed, documented])
        .groupBy("council_name")
        .agg(
            F.bool_or("listing").alias("documented"),
            F.min(lodgement_date).alias("first_lodged"),
            F.max(lodgement_date).alias("last_lodged"),
            F.count_if(lodgement_date < MANDATE_DAY).alias("before_mandate"),
            F.count_if(lodgement_date >= MANDATE_DAY).alias("since_mandate"),
            F.count_if(lodgement_date.isNull() & ~F.col("listing")).alias("undated"),
        )
    )


def with_coverage_caveat(records: DataFrame, *dimensions: str) -> DataFrame:
    """Classify each group's lodgement dates relative to the mandate: 'before', 'since', 'spans' or 'unknown'."""
    first_lodged = F.col("first_lodged")
    last_lodged = F.col("last_lodged")
    coverage = (
        F.when(first_lodged.isNull(), "unknown")
        .when(last_lodged < MANDATE_DAY, "before")
        .when(first_lodged >= MANDATE_DAY, "since")
        .otherwise("spans")
    )
    return (
        records.groupBy(*dimensions)
        .agg(
            F.count("*").alias("application_count"),
            F.min("lodgement_date").alias("first_lodged"),
            F.max("lodgement_date").alias("last_lodged"),
        )
        .withColumn("coverage", coverage)
        .withColumn("needs_caveat", F.col("coverage").isin("before", "spans"))
    )


def monthly_lodgements(
    records: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count applications per council and `month_start` in the date range, omitting months with no lodgements."""
    lodgement_date = F.col("lodgement_date")
    # Counting conditionally and dropping the empty groups parses each date once; a filter would parse it again.
    counts = records.groupBy(
        "council_name", month_start(lodgement_date).alias("month_start")
    ).agg(
        F.count_if(lodgement_date.between(start_date, end_date)).alias(
            "application_count"
        )
    )
    return counts.where(F.col("application_count") > 0)


def find_coverage_gaps(
    records: DataFrame, allowed_labels: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find runs of consecutive months with no lodgements for each documented council."""
    active_months = filter_allowed_labels(
        monthly_lodgements(records, start_date, end_date), allowed_labels, "council"
    )
    # Add a sentinel month on each side of the range so that leading and trailing gaps are detected too.
    sentinels = F.array(
        F.add_months(month_start(F.lit(start_date)), -1),
        F.add_months(month_start(F.lit(end_date)), 1),
    )
    sentinel_rows = allowed_values(allowed_labels, "council").withColumn(
        "month_start", F.explode(sentinels)
    )
    next_active_month = F.lead("month_start").over(
        Window.partitionBy("council_name").orderBy("month_start")
    )
    return (
        union_all([active_months, sentinel_rows])
        .select(
            "council_name",
            F.add_months("month_start", 1).alias("first_month"),
            F.add_months(next_active_month, -1).alias("last_month"),
            (F.months_between(next_active_month, "month_start") - 1)
            .cast("int")
            .alias("month_count"),
        )
        .where(F.col("month_count") > 0)
    )


def coverage_adjusted_volume(
    monthly_counts: DataFrame, iterations: int = 20
) -> DataFrame:
    """Estimate monthly volume as if every council had always reported, from the output of `monthly_lodgements`.

    Each count is modelled as a council level times a month factor, and a council is assumed to report from its
    first month onward. Levels and factors are fitted alternately. Councils that joined in the same month can be
    pooled, so the fit runs on one array with an element per month, regardless of the number of records or councils.
    """
    count = F.col("application_count")
    council_totals = monthly_counts.groupBy("council_name").agg(
        F.min("month_start").alias("month_start"), F.sum(count).alias("joiner_records")
    )
    monthly_totals = (
        union_all([monthly_counts, council_totals])
        .groupBy("month_start")
        .agg(
            F.sum(count).alias("observed"),
            F.count("joiner_records").alias("joiners"),
            F.coalesce(F.sum("joiner_records"), F.lit(0)).alias("joiner_records"),
        )
    )
    series = monthly_totals.agg(
        F.sort_array(F.collect_list(F.struct(*monthly_totals.columns))).alias("months")
    )

    def sum_slice(values, start=1, length=F.size("months")):
        return F.aggregate(
            F.slice(values, start, length), F.lit(0.0), lambda acc, value: acc + value
        )

    def update_fit(fit, step):
        levels = F.transform(
            "months",
            lambda month, i: month["joiner_records"] / sum_slice(fit["factors"], i + 1),
        )
        factors = F.transform(
            "months",
            lambda month, i: month["observed"] / sum_slice(fit["levels"], 1, i + 1),
        )
        return F.when(step == "levels", fit.withField("levels", levels)).otherwise(
            fit.withField("factors", factors)
        )

    ones = F.array_repeat(F.lit(1.0), F.size("months"))
    initial_fit = F.struct(ones.alias("levels"), ones.alias("factors"))
    fitted = series.withColumn(
        "fit",
        F.aggregate(F.lit(["levels", "factors"] * iterations), initial_fit, update_fit),
    )
    month_index = F.col("at")
    return fitted.select("*", F.posexplode("months").alias("at", "month")).select(
        "month.month_start",
        F.col("month.observed").alias("observed_count"),
        sum_slice(F.col("months.joiners"), 1, month_index + 1)
        .cast("bigint")
        .alias("covering_councils"),
        (F.get("fit.factors", month_index) * sum_slice(F.col("fit.levels"))).alias(
            "adjusted_count"
        ),
    )
