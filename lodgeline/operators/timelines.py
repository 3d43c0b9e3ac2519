"""Decision timelines: the calendar days from recorded lodgement to recorded decision.

Timelines are whole days, so records are pre-aggregated into counts per duration. Percentiles and survival curves
are computed from these histograms, whose size per group is bounded by the date range rather than the record count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.functions.rows import stack_columns
from lodgeline.operators.coverage import MANDATE_DAY
from lodgeline.operators.staging import distinct_development_types

MISSING_LODGEMENT = "missing lodgement date"
MISSING_DECISION = "missing decision date"
NEGATIVE_TIMELINE = "negative timeline"

_EXCLUSION_REASON_BY_COUNT_COLUMN = {
    "valid_count": None,
    "missing_lodgement": MISSING_LODGEMENT,
    "missing_decision": MISSING_DECISION,
    "negative_timeline": NEGATIVE_TIMELINE,
}


def with_timeline(records: DataFrame) -> DataFrame:
    """Add `decision_timeline_days` and, for invalid rows, the first matching `exclusion_reason`. Zero days is valid."""
    days = F.datediff("decision_date", "lodgement_date").cast("bigint")
    reason = (
        F.when(F.col("lodgement_date").isNull(), MISSING_LODGEMENT)
        .when(F.col("decision_date").isNull(), MISSING_DECISION)
        .when(days < 0, NEGATIVE_TIMELINE)
    )
    return records.withColumns(
        {"decision_timeline_days": F.when(days >= 0, days), "exclusion_reason": reason}
    )


def exclusions_by_status(records: DataFrame) -> DataFrame:
    """Count records by status and exclusion reason (null if included), with their share of the status total."""
    counts = (
        with_timeline(records)
        .groupBy("application_status", "exclusion_reason")
        .agg(F.count("*").alias("record_count"))
    )
    status_total = F.sum("record_count").over(Window.partitionBy("application_status"))
    return counts.withColumn("share", F.col("record_count") / status_total)


def _statistics(timelines: DataFrame, keys: Sequence[str]) -> DataFrame:
    days = F.col("decision_timeline_days")
    reason = F.col("exclusion_reason")
    weight = F.col("count")
    totals = {
        name: F.sum(F.when(reason.eqNullSafe(label), weight).otherwise(0))
        for name, label in _EXCLUSION_REASON_BY_COUNT_COLUMN.items()
    }
    percentiles = F.percentile(days, [0.5, 0.9], weight)
    return (
        timelines.groupBy(*keys, reason, days)
        .agg(F.count("*").alias("count"), F.min("lodgement_date").alias("first_lodged"))
        .groupBy(*keys)
        .agg(
            *[total.alias(name) for name, total in totals.items()],
            F.try_divide(F.sum(days * weight), totals["valid_count"]).alias(
                "mean_days"
            ),
            F.min(days).alias("min_days"),
            percentiles[0].alias("median_days"),
            percentiles[1].alias("p90_days"),
            F.max(days).alias("max_days"),
            F.min("first_lodged").alias("first_lodged"),
        )
    )


def summarize_timelines(
    records: DataFrame, dimensions: Sequence[str], grain: str = "quarter"
) -> DataFrame:
    """Compute exact timeline statistics and exclusion counts by `dimensions` and lodgement period."""
    timelines = with_timeline(records).withColumn(
        "period_start", F.trunc("lodgement_date", grain)
    )
    summary = _statistics(timelines, [*dimensions, "period_start"]).drop("first_lodged")
    return summary.withColumn("before_mandate", F.col("period_start") < MANDATE_DAY)


def _with_dimension_labels(
    records: DataFrame, dimensions: Mapping[str, str]
) -> DataFrame:
    labels = stack_columns(
        {name: F.col(column) for name, column in dimensions.items()},
        "dimension",
        "label",
    )
    return with_timeline(records).select(
        "*", labels, F.year("lodgement_date").alias("lodgement_year")
    )


def yearly_report(records: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Report volumes, exclusions and timelines by dimension label and lodgement year, with a coverage caveat flag."""
    keys = ["dimension", "label", "lodgement_year"]
    valid_count_column, *exclusion_columns = _EXCLUSION_REASON_BY_COUNT_COLUMN
    return _statistics(_with_dimension_labels(records, dimensions), keys).select(
        *keys,
        sum(map(F.col, _EXCLUSION_REASON_BY_COUNT_COLUMN)).alias("application_count"),
        *exclusion_columns,
        valid_count_column,
        "mean_days",
        "median_days",
        F.coalesce(F.col("first_lodged") < MANDATE_DAY, F.lit(False)).alias(
            "needs_caveat"
        ),
    )


def mix_effects(records: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Compute the Kitagawa decomposition of the year-over-year change in mean timeline, per dimension label.

    `mix_days` is due to the change in a label's share and `within_days` to the change in its mean. They sum to the
    total change across a dimension's labels. A label missing from one year uses its mean from the other year.
    """
    year = F.col("lodgement_year")
    days = F.col("decision_timeline_days")
    keys = ["dimension", "lodgement_year"]
    label_stats = (
        _with_dimension_labels(records, dimensions)
        .where(days.isNotNull())
        .groupBy(*keys, "label")
    )
    label_stats = label_stats.agg(
        F.count("*").alias("count"), F.avg(days).alias("mean")
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy(*keys))
    # Emit each row twice: for its own year, and as the prior-year baseline for the next year.
    expanded = label_stats.select(
        *keys, "label", F.struct("count", "mean", share.alias("share")).alias("cell")
    )
    expanded = expanded.withColumn("ahead", F.explode(F.lit([0, 1]))).withColumn(
        "lodgement_year", year + F.col("ahead")
    )
    current_stats, prior_stats = (
        F.max(F.when(F.col("ahead") == offset, F.col("cell"))) for offset in (0, 1)
    )
    paired = expanded.groupBy(*keys, "label").agg(
        current_stats.alias("now"), prior_stats.alias("was")
    )

    current_share, prior_share = (
        F.coalesce(f"{period}.share", F.lit(0.0)) for period in ("now", "was")
    )
    current_mean = F.coalesce("now.mean", "was.mean")
    prior_mean = F.coalesce("was.mean", "now.mean")
    has_both_years = (
        F.least(
            *[
                F.count(period).over(Window.partitionBy(*keys))
                for period in ("now", "was")
            ]
        )
        > 0
    )
    return (
        paired.withColumn("both_years", has_both_years)
        .where("both_years")
        .select(
            *keys,
            "label",
            F.coalesce("now.count", F.lit(0)).alias("valid_count"),
            F.coalesce("was.count", F.lit(0)).alias("previous_count"),
            ((current_share - prior_share) * (current_mean + prior_mean) / 2).alias(
                "mix_days"
            ),
            ((current_mean - prior_mean) * (current_share + prior_share) / 2).alias(
                "within_days"
            ),
            (year - 1 <= MANDATE_DAY.year).alias("needs_caveat"),
        )
    )


def timeline_percentiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 95)
) -> DataFrame:
    """Compute nearest-rank percentiles of valid timelines per development type and lodgement year.

    A histogram of durations in days is smaller than a quantile sketch and gives exact results.
    """
    keys = ["development_type", "lodgement_year"]
    days = F.col("decision_timeline_days")
    exploded = with_timeline(records).select(
        F.explode(distinct_development_types()).alias("development_type"),
        F.year("lodgement_date").alias("lodgement_year"),
        days,
    )
    window = Window.partitionBy(*keys)
    ranked = (
        exploded.where(days.isNotNull())
        .groupBy(*keys, days)
        .count()
        .withColumns(
            {
                "rank": F.sum("count").over(window.orderBy(days)),
                "size": F.sum("count").over(window),
            }
        )
    )
    candidates = {
        percent: F.when(F.col("rank") * 100 >= F.col("size") * percent, days)
        for percent in percentiles
    }
    return ranked.groupBy(*keys).agg(
        F.sum("count").alias("valid_count"),
        *[
            F.min(candidate).alias(f"p{percent}_days")
            for percent, candidate in candidates.items()
        ],
    )


def survival_curve(records: DataFrame, dimension: str, cutoff: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of applications still undecided, by days since lodgement.

    Applications with no decision by `cutoff` are right-censored at that date rather than excluded.
    """
    lodgement_date = F.col("lodgement_date")
    decision_date = F.col("decision_date")
    cutoff_date = F.lit(cutoff)
    # Negative for records lodged after the cutoff or decided before lodgement; null without a lodgement date.
    days = (
        F.datediff(F.least(decision_date, cutoff_date), lodgement_date)
        .cast("bigint")
        .alias("days")
    )
    event_counts = (
        records.groupBy(dimension, days)
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(decision_date <= cutoff_date).alias("decided"),
        )
        .where(F.col("days") >= 0)
    )
    window = Window.partitionBy(dimension)
    survival_probability = F.product(1 - F.col("decided") / F.col("at_risk")).over(
        window.orderBy("days")
    )
    return (
        event_counts.withColumn(
            "at_risk", F.sum("leaving").over(window.orderBy(F.desc("days")))
        )
        .where(F.col("decided") > 0)
        .select(
            dimension,
            "days",
            "at_risk",
            "decided",
            survival_probability.alias("undecided_share"),
        )
    )
