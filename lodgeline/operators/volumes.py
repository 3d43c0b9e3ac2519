"""Application volumes over time. Records are pre-aggregated by month before any window function is applied."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.functions.dates import month_start, month_starts
from lodgeline.functions.rows import stack_columns
from lodgeline.operators.coverage import MANDATE_DAY, monthly_lodgements

GRAINS = ("month", "quarter", "year")
DIMENSIONS = {
    "council": "council_name",
    "category": "development_category",
    "type": "application_type",
    "status": "application_status",
}

# Applications with these statuses closed without a decision, so they are excluded from the backlog.
ABANDONED_STATUSES = ("Withdrawn", "Cancelled")


def period_volumes(records: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Count records by lodgement period and label for each grain and dimension. Undated records get a null period."""
    labels = stack_columns(
        {name: F.col(column) for name, column in DIMENSIONS.items()},
        "dimension",
        "label",
    )
    periods = stack_columns(
        {grain: F.trunc("month_start", grain) for grain in grains},
        "grain",
        "period_start",
    )
    return (
        records.withColumn("month_start", month_start(F.col("lodgement_date")))
        .select("month_start", labels)
        .groupBy("month_start", "dimension", "label")
        .count()
        .select(periods, "dimension", "label", "count")
        .groupBy("grain", "period_start", "dimension", "label")
        .agg(F.sum("count").alias("application_count"))
    )


def fill_missing_months(
    monthly_counts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per council and month in the date range, filling missing counts with 0."""
    count_columns = [
        column
        for column in monthly_counts.columns
        if column not in ("council_name", "month_start")
    ]
    counts_by_month = F.map_from_entries(
        F.collect_list(F.struct("month_start", F.struct(*count_columns)))
    )
    counts = F.try_element_at("by_month", "month_start")
    return (
        monthly_counts.groupBy("council_name")
        .agg(counts_by_month.alias("by_month"))
        .withColumn("month_start", F.explode(month_starts(start_date, end_date)))
        .select(
            "council_name",
            "month_start",
            *[F.coalesce(counts[name], F.lit(0)).alias(name) for name in count_columns],
        )
    )


def monthly_trend(records: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute monthly lodgements, the trailing 12-month total and the year-over-year ratio per council.

    The ratio is null when the comparison month predates the mandate.
    """
    count = F.col("application_count")
    window = Window.partitionBy("council_name").orderBy("month_start")
    is_comparable = F.add_months("month_start", -12) >= MANDATE_DAY
    return fill_missing_months(
        monthly_lodgements(records, start_date, end_date), start_date, end_date
    ).withColumns(
        {
            "trailing_year_count": F.sum(count).over(window.rowsBetween(-11, 0)),
            "year_on_year": F.when(
                is_comparable, F.try_divide(count, F.lag(count, 12).over(window))
            ),
        }
    )


def monthly_backlog(records: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute the count and mean age of applications awaiting a decision at each month end, per council.

    Each record emits a +1 event when lodged and a -1 event when decided, and a running sum gives the
    backlog. This avoids exploding a record into one row for every month it is open.
    """
    lodgement_date = F.col("lodgement_date")
    decision_date = F.col("decision_date")
    is_abandoned = F.coalesce(
        F.col("application_status").isin(*ABANDONED_STATUSES), F.lit(False)
    )
    dates_valid = F.coalesce(decision_date, lodgement_date) >= lodgement_date
    events = records.where(~is_abandoned).select(
        "council_name",
        F.unix_date(lodgement_date).alias("lodged_day"),
        F.stack(
            F.lit(2),
            F.lit(1),
            F.when(dates_valid, lodgement_date),
            F.lit(-1),
            F.when(dates_valid, decision_date),
        ).alias("change", "day"),
    )
    monthly_deltas = (
        events.where(F.col("day") <= F.last_day(F.lit(end_date)))
        .groupBy(
            "council_name",
            month_start(F.greatest("day", F.lit(start_date))).alias("month_start"),
        )
        .agg(
            F.sum("change").alias("opened"),
            F.sum(F.col("change") * F.col("lodged_day")).alias("lodged_days"),
        )
    )
    cumulative_window = Window.partitionBy("council_name").orderBy("month_start")
    open_count = F.col("open_count")
    total_age = F.unix_date("month_end") * open_count - F.col("lodged_days")
    return (
        fill_missing_months(monthly_deltas, start_date, end_date)
        .select(
            "council_name",
            F.last_day("month_start").alias("month_end"),
            F.sum("opened").over(cumulative_window).alias("open_count"),
            F.sum("lodged_days").over(cumulative_window).alias("lodged_days"),
        )
        .where(open_count > 0)
        .select(
            "council_name",
            "month_end",
            open_count,
            (total_age / open_count).alias("mean_age_days"),
        )
    )
