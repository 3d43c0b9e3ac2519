"""Streaming jobs over deliveries of new and changed applications. Results don't depend on order or batching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.dates import calendar_day, hours_between
from lodgeline.functions.rows import true_condition_names
from lodgeline.operators import history
from lodgeline.operators.checks import (
    has_any_violation,
    category_violation_conditions,
    field_violation_conditions,
)
from lodgeline.operators.joins import join_null_safe, union_all
from lodgeline.operators.merge import DELIVERY_RANK, NUMBER, latest_per_application
from lodgeline.operators.staging import (
    HEADLINE_COLUMNS,
    flatten_records,
    stage_applications,
    stage_with_types,
)
from lodgeline.plans.updates import LIVE_CATEGORY_MART, LiveTable
from lodgeline.session import run_concurrently
from lodgeline.storage.scratch import materialize
from lodgeline.storage.warehouse import WarehouseSnapshot, Transaction
from lodgeline.streaming.job import StreamJob

APPLICATION_VERSIONS = "application_versions"
UNUSABLE_DELIVERIES = "unusable_deliveries"
LATEST_STATE = "latest_state"
COUNTED_DELIVERIES = "counted_deliveries"
DAILY_ACTIVITY = "daily_activity"
TESTED_DELIVERIES = "tested_deliveries"
DAILY_QUALITY = "daily_quality"
FAILING_DELIVERIES = "failing_deliveries"
STATUS_OBSERVATIONS = "status_observations"
STATUS_INTERVALS = "status_stretches"
DELIVERY_SPANS = "delivery_spans"
FEED_GAPS = "feed_silences"

# Maps each failure reason to its count column.
_FAILURES = {
    "null_field": "null_field_count",
    "bad_category": "bad_category_count",
    "negative_timeline": "negative_timeline_count",
}


def _received_day() -> Column:
    return F.col("received_at").cast("date").alias("received_day")


def _append_new_rows(
    txn: Transaction,
    table: str,
    df: DataFrame,
    keys: Sequence[str] = ("delivery_id",),
    day_col: str = "received_day",
) -> DataFrame:
    """Append and return the distinct rows whose `keys` are not yet in the table.

    Duplicates share the same `day_col` value, so row groups outside the batch's date range are skipped. This keeps
    deduplication exact however late a duplicate arrives, without unbounded state. The filter uses a date because
    Spark doesn't push TIMESTAMP_NTZ predicates down to Parquet.
    """
    new_df = df.distinct()
    if txn.has(table):
        min_day, max_day = map(
            calendar_day, df.agg(F.min(day_col), F.max(day_col)).first()
        )
        stored_df = txn.read(table).where(F.col(day_col).between(min_day, max_day))
        new_df = join_null_safe(new_df, stored_df.select(*keys), keys, "left_anti")
    return txn.append(table, new_df.sortWithinPartitions(day_col))


def _add_counts(
    txn: Transaction, table: str, counts_df: DataFrame, keys: list[str]
) -> None:
    """Add a batch's counts to a small table of running totals per key."""
    combined_df = (
        counts_df.unionByName(txn.read(table)) if txn.has(table) else counts_df
    )
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in counts_df.columns
        if name not in keys
    ]
    txn.replace(table, combined_df.groupBy(*keys).agg(*sums))


def distinct_versions(deliveries: DataFrame) -> StreamJob:
    """Append each application version once. Quarantine deliveries without an application number or update time."""
    version_cols = [NUMBER, "date_last_updated", *HEADLINE_COLUMNS[1:]]
    is_valid = F.col(NUMBER).isNotNull() & F.col("date_last_updated").isNotNull()

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        df = stage_applications(materialize(batch_df, "deliveries"), *batch_df.columns)
        valid_df = df.where(is_valid).select(
            *version_cols, F.col("date_last_updated").cast("date").alias("update_day")
        )
        invalid_df = df.where(~is_valid).select(*batch_df.columns, _received_day())
        run_concurrently(
            txn.spark,
            lambda: _append_new_rows(
                txn, APPLICATION_VERSIONS, valid_df, version_cols, "update_day"
            ),
            lambda: _append_new_rows(txn, UNUSABLE_DELIVERIES, invalid_df),
        )

    return StreamJob("distinct_versions", deliveries, apply_batch)


def _union_with_stored(txn: Transaction, table: str, batch_df: DataFrame) -> DataFrame:
    """Union a batch with the matching rows of a table bucketed by application number."""
    return (
        batch_df.unionByName(txn.look_up(table, batch_df, batch_df.columns))
        if txn.has(table)
        else batch_df
    )


def latest_state(deliveries: DataFrame) -> StreamJob:
    """Upsert each application's latest delivery, along with the time its first delivery was received."""
    columns = [NUMBER, "delivery_id", *HEADLINE_COLUMNS[1:], "date_last_updated"]
    staged_df = stage_applications(deliveries, "delivery_id", "received_at")

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        union_df = _union_with_stored(txn, LATEST_STATE, batch_df).withColumnRenamed(
            "first_received_at", "received_at"
        )
        latest_df = latest_per_application(
            union_df, DELIVERY_RANK, F.min("received_at").alias("first_received_at")
        )
        txn.upsert(LATEST_STATE, latest_df.drop("received_at"), NUMBER, unique=True)

    stream_df = staged_df.select(
        *columns, F.col("received_at").alias("first_received_at")
    )
    return StreamJob("latest_state", stream_df, apply_batch)


def live_category_mart(deliveries: DataFrame) -> StreamJob:
    """Maintain the category mart from each application's latest delivery, retracting its previous contribution."""
    staged_df = stage_with_types(deliveries, "delivery_id", "received_at")
    table = LiveTable("live_category_mart_applications", [LIVE_CATEGORY_MART])
    return StreamJob("live_category_mart", staged_df, table.merge_batch)


def daily_activity(deliveries: DataFrame, late_after_hours: float = 72) -> StreamJob:
    """Count distinct deliveries per council and update day. Late arrivals are counted separately, not dropped."""
    updated_at = F.col("date_last_updated")
    is_late = hours_between(updated_at, F.col("received_at")) > late_after_hours
    count_conditions = {
        "update_count": ~is_late,
        "determined_count": ~is_late
        & F.col("application_status").eqNullSafe("Determined"),
        "late_count": is_late,
    }
    stream_df = (
        stage_applications(deliveries, "delivery_id", "received_at")
        .where(updated_at.isNotNull())
        .select(
            "delivery_id",
            _received_day(),
            "council_name",
            updated_at.cast("date").alias("update_day"),
            *[
                condition.cast("bigint").alias(name)
                for name, condition in count_conditions.items()
            ],
        )
    )

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_df = _append_new_rows(txn, COUNTED_DELIVERIES, batch_df).drop(
            "delivery_id", "received_day"
        )
        _add_counts(txn, DAILY_ACTIVITY, new_df, ["council_name", "update_day"])

    return StreamJob("daily_activity", stream_df, apply_batch)


def quality_monitor(deliveries: DataFrame) -> StreamJob:
    """Validate each delivery once, count failures per received day, and store failed deliveries with `reasons`."""
    failure_conditions = {
        "null_field": has_any_violation(field_violation_conditions()),
        "bad_category": has_any_violation(category_violation_conditions()),
        "negative_timeline": F.col("decision_date") < F.col("lodgement_date"),
    }
    validated_df = (
        flatten_records(deliveries, *deliveries.columns)
        .withColumn("reasons", true_condition_names(failure_conditions))
        .withColumn(
            "failing", F.when(F.size("reasons") > 0, F.struct(*deliveries.columns))
        )
        .select("delivery_id", _received_day(), "reasons", "failing")
    )

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df, "judged-deliveries")
        new_df = _append_new_rows(txn, TESTED_DELIVERIES, batch_df)
        flag_cols = [
            F.array_contains("reasons", reason).cast("int").alias(name)
            for reason, name in _FAILURES.items()
        ]
        counts_df = union_all(
            [
                batch_df.select("received_day", F.lit(1).alias("row_count")),
                new_df.select(
                    "received_day", F.lit(1).alias("delivery_count"), *flag_cols
                ),
            ]
        )
        failed_df = new_df.where(F.col("failing").isNotNull()).select(
            "failing.*", "reasons"
        )
        run_concurrently(
            txn.spark,
            lambda: _add_counts(txn, DAILY_QUALITY, counts_df, ["received_day"]),
            lambda: txn.append(FAILING_DELIVERIES, failed_df),
        )

    return StreamJob("quality_monitor", validated_df, apply_batch)


def daily_quality_results(snapshot: WarehouseSnapshot) -> DataFrame:
    """Return the daily counts from `quality_monitor`, with `passed` true for days with no failed deliveries."""
    return snapshot.read(DAILY_QUALITY).withColumn(
        "passed", F.greatest(*_FAILURES.values()) == 0
    )


def status_transitions(deliveries: DataFrame) -> StreamJob:
    """Maintain each application's status intervals. Every interval after the first marks a transition.

    A late delivery can split or merge earlier intervals, so the intervals of each application in a batch are
    recomputed from all its observations. Both tables are bucketed by application number.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        history_df = materialize(
            _union_with_stored(txn, STATUS_OBSERVATIONS, batch_df).distinct(),
            "touched-histories",
        )
        run_concurrently(
            txn.spark,
            lambda: txn.upsert(STATUS_OBSERVATIONS, history_df, NUMBER),
            lambda: txn.upsert(
                STATUS_INTERVALS, history.status_intervals(history_df), NUMBER
            ),
        )

    observations_df = history.status_observations(
        stage_applications(deliveries, "delivery_id")
    )
    return StreamJob("status_transitions", observations_df, apply_batch)


def feed_gap_monitor(
    deliveries: DataFrame, councils_df: DataFrame, threshold_hours: float = 72
) -> StreamJob:
    """Track open and closed delivery gaps for each monitored council. A late arrival can close or split a gap."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        stored_df = txn.read(DELIVERY_SPANS) if txn.has(DELIVERY_SPANS) else None
        spans_df = txn.replace(
            DELIVERY_SPANS, history.delivery_spans(batch_df, stored_df)
        )
        txn.replace(
            FEED_GAPS,
            history.find_delivery_gaps(spans_df, councils_df, threshold_hours),
        )

    arrivals_df = stage_applications(deliveries, "received_at").select(
        "council_name", "received_at"
    )
    return StreamJob("feed_silences", arrivals_df, apply_batch)
