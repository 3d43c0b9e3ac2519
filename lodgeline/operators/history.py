"""Application history built from late-arriving and out-of-order observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.functions.dates import hours_between
from lodgeline.operators.joins import broadcast_if_small
from lodgeline.operators.ordered import (
    lead,
    max_before,
    build_ordered_groups,
    previous,
    sum_before,
)


def status_observations(applications: DataFrame) -> DataFrame:
    """Select application number, update time, status and delivery id, dropping rows with a null in the first three."""
    required_cols = ["application_number", "date_last_updated", "application_status"]
    return applications.select(*required_cols, "delivery_id").dropna(
        subset=required_cols
    )


def _deduplicate_observations(observations: DataFrame) -> DataFrame:
    latest_status = F.max(F.struct("delivery_id", "application_status"))[
        "application_status"
    ]
    return observations.groupBy("application_number", "date_last_updated").agg(
        latest_status.alias("application_status")
    )


def status_intervals(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per application and run of the same status, by update time.

    Ties on update time are broken by the highest delivery id, then the greatest status.
    `previous_status` and `previous_from` describe the preceding interval.
    """
    updated_at = F.col("date_last_updated")
    status = F.col("application_status")
    previous_status = F.col("before.application_status")
    intervals = (
        build_ordered_groups(
            observations,
            ["application_number"],
            [updated_at],
            _deduplicate_observations,
        )
        .scan(before=previous(F.struct(updated_at, status)))
        .where(~previous_status.eqNullSafe(status))
        .scan(
            earlier=sum_before(F.lit(1)),
            valid_to=lead(updated_at),
            previous_from=previous(updated_at),
        )
        .rows()
    )
    return intervals.select(
        "application_number",
        (F.col("earlier") + 1).cast("int").alias("version"),
        status,
        updated_at.alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        previous_status.alias("previous_status"),
        "previous_from",
    )


def transition_summary(intervals: DataFrame) -> DataFrame:
    """Count each status transition and compute the mean hours spent in the previous status."""
    return (
        intervals.where(F.col("previous_status").isNotNull())
        .groupBy(
            F.col("previous_status").alias("from_status"),
            F.col("application_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            F.avg(hours_between(F.col("previous_from"), F.col("valid_from"))).alias(
                "mean_hours"
            ),
        )
    )


def update_lag(deliveries: DataFrame) -> DataFrame:
    """Compute the update-to-delivery lag in days and the number of out-of-order deliveries per council."""
    updated_at = F.col("date_last_updated")
    # For deliveries received at the same time, sort the older version first so that neither counts as out of order.
    arrival_order = ["received_at", "date_last_updated", "delivery_id"]
    timestamped = deliveries.select(
        "application_number", "council_name", *arrival_order
    ).where(updated_at.isNotNull())
    arrivals = build_ordered_groups(
        timestamped, ["application_number"], arrival_order, DataFrame.distinct
    )

    lag_days = F.datediff(F.col("received_at").cast("date"), updated_at.cast("date"))
    is_out_of_order = F.col("application_number").isNotNull() & (
        F.col("newest_so_far") > updated_at
    )
    return (
        arrivals.scan(newest_so_far=max_before(updated_at))
        .rows()
        .groupBy("council_name")
        .agg(
            F.count("*").alias("delivery_count"),
            F.count_if(lag_days > 1).alias("late_count"),
            F.avg(lag_days).alias("mean_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
            F.count_if(is_out_of_order).alias("out_of_order_count"),
        )
    )


def delivery_spans(
    deliveries: DataFrame, existing_spans: DataFrame | None = None
) -> DataFrame:
    """Return the first and last arrival time per council and day, merged with `existing_spans` if given."""
    received_at = F.col("received_at")
    spans = deliveries.select(
        "council_name",
        received_at.cast("date").alias("received_day"),
        received_at.alias("first_at"),
        received_at.alias("last_at"),
    )
    if existing_spans is not None:
        spans = spans.unionByName(existing_spans)
    return spans.groupBy("council_name", "received_day").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def find_delivery_gaps(
    spans: DataFrame, watched_councils: DataFrame, threshold_hours: float
) -> DataFrame:
    """Find long delivery gaps for the watched councils. Open gaps are measured to the latest arrival of any council.

    A gap of 24 hours or more always crosses a day boundary, so daily spans are enough to detect it.
    """
    if threshold_hours < 24:
        raise ValueError("Daily spans can't show silences of less than 24 hours.")
    latest_arrival = spans.agg(F.max("last_at")).scalar()
    resumed_at = F.lead("first_at").over(
        Window.partitionBy("council_name").orderBy("received_day")
    )
    return (
        spans.join(broadcast_if_small(watched_councils), "council_name", "left_semi")
        .select(
            "council_name",
            F.col("last_at").alias("silent_from"),
            resumed_at.alias("resumed_at"),
        )
        .withColumn(
            "silent_hours",
            hours_between(
                F.col("silent_from"), F.coalesce("resumed_at", latest_arrival)
            ),
        )
        .where(F.col("silent_hours") > threshold_hours)
    )
