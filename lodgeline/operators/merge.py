"""Deduplicate application versions and upsert deliveries into a snapshot.

Versions are ordered by update time, then delivery ID, with nulls lowest. Snapshot records have no delivery ID,
so a delivery replaces all of an application's snapshot records unless one of them is strictly newer. This is
a total ordering, so the merge is idempotent and independent of delivery order and batching.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.operators import marts
from lodgeline.operators.joins import join_lookup, prefilter, union_all, semi_join
from lodgeline.operators.staging import HEADLINE_COLUMNS
from lodgeline.storage.scratch import materialize

NUMBER = "application_number"
DELIVERY_RANK = ("date_last_updated", "delivery_id")


def latest_per_application(
    df: DataFrame, order_by: Sequence[str], *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row by `order_by` per non-null application number, plus `aggregates` over all its rows.

    Uses an aggregation instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    keys = [NUMBER, *by]
    value_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    latest = (
        df.where(F.col(NUMBER).isNotNull())
        .groupBy(*keys)
        .agg(F.max(F.struct(*order_by, *value_columns)).alias("newest"), *aggregates)
    )
    return latest.select("*", "newest.*").select(
        *df.columns, *latest.columns[len(keys) + 1 :]
    )


def latest_versions(applications: DataFrame) -> DataFrame:
    """Return each application's latest record and record count, breaking ties by the greatest column values."""
    return latest_per_application(
        applications.select(*HEADLINE_COLUMNS, "date_last_updated"),
        ["date_last_updated", *HEADLINE_COLUMNS[1:]],
        F.count("*").alias("record_count"),
    )


def with_null_delivery_id(applications: DataFrame) -> DataFrame:
    """Add a null `delivery_id` to align snapshot records with the delivery schema."""
    return applications.withColumn("delivery_id", F.lit(None).cast("bigint"))


def _filter_superseding(candidates: DataFrame, current: DataFrame) -> DataFrame:
    # An application's current rows are either snapshot records or one delivery, so both maxima come from one version.
    current_rank = F.struct(*[F.max(column).alias(column) for column in DELIVERY_RANK])
    current_versions = current.groupBy(NUMBER).agg(current_rank.alias("held"))
    should_upsert = F.col("held").isNull() | (F.struct(*DELIVERY_RANK) > F.col("held"))
    return (
        candidates.join(current_versions, NUMBER, "left")
        .where(should_upsert)
        .select(*candidates.columns)
    )


def select_upserts(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Select at most one delivery to upsert per application. `current` only needs rows for the delivered keys."""
    return _filter_superseding(
        latest_per_application(deliveries, DELIVERY_RANK), current
    )


def _materialize_upserts(snapshot: DataFrame, deliveries: DataFrame) -> DataFrame:
    current = prefilter(with_null_delivery_id(snapshot), deliveries, NUMBER)
    return materialize(
        select_upserts(current, deliveries.select(*current.columns)),
        "winning-deliveries",
    )


def merge_deliveries(snapshot: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries into the snapshot, adding `delivery_id`. Unaffected records are kept, including duplicates."""
    upserts = _materialize_upserts(snapshot, deliveries)
    return join_lookup(
        with_null_delivery_id(snapshot), upserts.select(NUMBER), [NUMBER], "left_anti"
    ).unionByName(upserts)


def compute_status_totals_as_of(
    snapshot: DataFrame, deliveries: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute count and cost per status as of the start of each date, using the deliveries received by then.

    A superseded snapshot record never becomes current again. The snapshot is therefore joined only once, to
    each application's first replacement date, regardless of how many dates are requested.
    """
    as_of_date = F.explode(F.lit(sorted(set(as_of_dates))))
    value_columns = ("application_status", "development_cost")
    received = deliveries.withColumn("as_of", as_of_date).where(
        F.col("received_at").cast("date") < F.col("as_of")
    )
    latest = latest_per_application(
        received.select(NUMBER, "as_of", *DELIVERY_RANK, *value_columns),
        DELIVERY_RANK,
        by=["as_of"],
    )
    upserts = _filter_superseding(
        latest, prefilter(with_null_delivery_id(snapshot), deliveries, NUMBER)
    )
    upserts = materialize(upserts, "winning-deliveries")

    replacement_dates = upserts.groupBy(NUMBER).agg(F.min("as_of").alias("replaced_on"))
    unchanged_totals = (
        join_lookup(snapshot, replacement_dates, [NUMBER], "left")
        .groupBy("application_status", "replaced_on")
        .agg(
            F.count("*").alias("records"),
            F.sum("development_cost").alias("development_cost"),
        )
        .withColumn("as_of", as_of_date)
        .where(F.col("replaced_on").isNull() | (F.col("as_of") < F.col("replaced_on")))
    )
    return (
        union_all([unchanged_totals, upserts.withColumn("records", F.lit(1))])
        .groupBy("as_of", "application_status")
        .agg(
            F.sum("records").alias("application_count"),
            F.sum("development_cost").alias("total_development_cost"),
        )
    )


def diff_marts(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return groups that were added, removed, or changed in count or latest update, with old and new measures."""
    measures = {
        "count": "application_count",
        "total_cost": "total_development_cost",
        "time": "latest_source_updated_at",
    }
    combined = union_all(
        mart.select(
            *keys,
            *[
                F.col(column).alias(f"{prefix}_{name}")
                for name, column in measures.items()
            ],
        )
        for prefix, mart in (("old", old), ("new", new))
    )
    comparison = combined.groupBy(*keys).agg(
        *[F.max(column).alias(column) for column in combined.columns[len(keys) :]]
    )
    has_changed = (F.col("old_count") != F.col("new_count")) | ~F.col(
        "old_time"
    ).eqNullSafe(F.col("new_time"))
    change_type = (
        F.when(F.col("old_count").isNull(), "added")
        .when(F.col("new_count").isNull(), "removed")
        .when(has_changed, "changed")
    )
    return (
        comparison.select(
            *keys,
            change_type.alias("change"),
            "old_count",
            "new_count",
            "old_total_cost",
            "new_total_cost",
        )
        .where(F.col("change").isNotNull())
        .fillna(0, ["old_count", "new_count"])
    )


def recount_categories(snapshot: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return `previous_count` and the post-merge `application_count` for the snapshot's category mart groups.

    Counts are additive across applications, so they are updated incrementally instead of rebuilding the mart:
    replaced applications are subtracted and upserted deliveries are added.
    """
    upserts = _materialize_upserts(snapshot, deliveries)
    replaced = semi_join(snapshot, upserts, [NUMBER])
    count = F.col("application_count")
    partial_counts = [
        marts.category_activity(snapshot).select(
            *marts.CATEGORY_KEYS, count.alias("previous_count"), count
        ),
        marts.category_pairs(replaced).select(
            *marts.CATEGORY_KEYS, F.lit(-1).alias("application_count")
        ),
        marts.per_development_type(upserts).select(
            *marts.CATEGORY_KEYS, F.lit(1).alias("application_count")
        ),
    ]
    return (
        union_all(partial_counts)
        .groupBy(*marts.CATEGORY_KEYS)
        .agg(
            F.sum("previous_count").alias("previous_count"),
            F.sum(count).alias("application_count"),
        )
        .where(F.col("previous_count").isNotNull())
    )
