"""Build the council and category activity marts and related aggregations.

An application is counted once for each of its development types, so the category mart's measures are not
additive across development types. Use the council mart or `allocate_to_categories` for overall totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.functions.numbers import is_positive, is_positive_finite
from lodgeline.functions.rows import grouping_level_name
from lodgeline.operators.joins import is_broadcastable, union_all
from lodgeline.operators.ordered import top_n_per_group
from lodgeline.operators.repeats import with_duplicate_flag
from lodgeline.operators.staging import distinct_development_types
from lodgeline.storage.scratch import materialize

COUNCIL_MART = "council_mart"
CATEGORY_MART = "category_mart"

COUNCIL_KEYS = ("council_name", "application_status", "application_type")
CATEGORY_KEYS = ("council_name", "development_type", "application_status")
MEASURES = (
    "application_count",
    "total_development_cost",
    "average_development_cost",
    "latest_source_updated_at",
)


def with_partial_aggregates(applications: DataFrame) -> DataFrame:
    """Add mergeable partial aggregates to each record, tracking a count of non-null costs instead of a mean."""
    cost = F.col("development_cost")
    return applications.withColumns(
        {
            "application_count": F.lit(1),
            "costed_count": cost.isNotNull().cast("int"),
            "total_development_cost": cost,
            "latest_source_updated_at": F.col("date_last_updated"),
        }
    )


def merge_aggregate_exprs() -> list[Column]:
    """Return expressions that roll up record-level or group-level partial aggregates to a coarser grain."""
    additive_columns = ("application_count", "costed_count", "total_development_cost")
    latest_update = F.max("latest_source_updated_at").alias("latest_source_updated_at")
    return [*[F.sum(name).alias(name) for name in additive_columns], latest_update]


def aggregate_totals(applications: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate records into mergeable totals grouped by `keys`."""
    return (
        with_partial_aggregates(applications)
        .groupBy(*keys)
        .agg(*merge_aggregate_exprs())
    )


def finalize_mart(totals: DataFrame, leading_columns: Sequence[str]) -> DataFrame:
    """Select `leading_columns` and the four mart measures. Null costs are excluded from the average."""
    average_cost = F.try_divide("total_development_cost", "costed_count")
    return totals.withColumn("average_development_cost", average_cost).select(
        *leading_columns, *MEASURES
    )


def council_activity(applications: DataFrame) -> DataFrame:
    """Aggregate record count, cost and latest update time by council, status and application type."""
    return finalize_mart(aggregate_totals(applications, COUNCIL_KEYS), COUNCIL_KEYS)


def per_development_type(records: DataFrame) -> DataFrame:
    """Explode each record into one row per distinct development type, including null array elements."""
    return records.withColumn(
        "development_type", F.explode(F.array_distinct("development_types"))
    )


def _scale_costs(totals: DataFrame, multiplier: Column) -> DataFrame:
    return totals.withColumns(
        {
            name: F.col(name) * multiplier
            for name in ("costed_count", "total_development_cost")
        }
    )


def _join_category_totals(totals: DataFrame) -> DataFrame:
    keyed_totals = totals.where(F.col("application_number").isNotNull())
    applications = keyed_totals.groupBy(
        "application_number", "council_name", "application_status"
    ).agg(*merge_aggregate_exprs())
    categories = (
        keyed_totals.withColumn("development_type", F.explode("development_types"))
        .groupBy("application_number", "development_type")
        .agg(F.sum("application_count").alias("times_listed"))
    )
    occurrences = F.col("times_listed")
    return _scale_costs(
        applications.join(categories, "application_number"), occurrences
    ).select(
        "application_number",
        *CATEGORY_KEYS,
        (F.col("application_count") * occurrences).alias("pair_count"),
        "costed_count",
        "total_development_cost",
        "latest_source_updated_at",
    )


def category_pairs(records: DataFrame) -> DataFrame:
    """Join exploded development types to records on application number, aggregated per application and mart group.

    An application with n records would fan out to n squared rows per development type. To avoid this, both
    sides are pre-aggregated and the totals are multiplied by the development type's occurrence count.
    `pair_count` is the number of joined rows that each output row represents.
    """
    return _join_category_totals(with_partial_aggregates(records))


def category_activity(records: DataFrame) -> DataFrame:
    """Count distinct applications by council, development type and status, with costs from `category_pairs`.

    Records are not deduplicated: one that appears twice is counted once but contributes its cost four times.
    The uniqueness tests catch this. A record with a unique application number joins only to itself, so for
    large tables those records are pre-aggregated without the number and only duplicate candidates are joined.
    """
    application_number = F.col("application_number")
    development_types = F.col("development_types")
    totals = with_partial_aggregates(records.where(application_number.isNotNull()))
    partial_totals = []
    if not is_broadcastable(records):
        grouped = with_duplicate_flag(totals).withColumn(
            "application_number", F.when(F.col("maybe_repeated"), application_number)
        )
        grouped = grouped.groupBy(
            application_number, "council_name", "application_status", development_types
        ).agg(*merge_aggregate_exprs())
        totals = materialize(grouped, "pooled-records")
        occurrences = F.size(
            F.filter(
                development_types,
                lambda label: label.eqNullSafe(F.col("development_type")),
            )
        )
        partial_totals.append(
            _scale_costs(
                per_development_type(totals.where(application_number.isNull())),
                occurrences,
            )
        )
    partial_totals.append(
        _join_category_totals(totals).withColumn("application_count", F.lit(1))
    )
    return finalize_mart(
        union_all(partial_totals).groupBy(*CATEGORY_KEYS).agg(*merge_aggregate_exprs()),
        CATEGORY_KEYS,
    )


def category_activity_from_unique(records: DataFrame) -> DataFrame:
    """Build the category mart without a join or distinct count. Records must have passed the uniqueness tests."""
    return finalize_mart(
        aggregate_totals(per_development_type(records), CATEGORY_KEYS), CATEGORY_KEYS
    )


def council_totals(applications: DataFrame) -> DataFrame:
    """Compute the council mart totals plus each group's `earliest` update time for the snapshot summary."""
    grouped = with_partial_aggregates(applications).groupBy(*COUNCIL_KEYS)
    return grouped.agg(
        *merge_aggregate_exprs(), F.min("date_last_updated").alias("earliest")
    )


def snapshot_summary(
    applications: DataFrame, record_limit: int | None, updated_from: str | None
) -> DataFrame:
    """Summarize a snapshot in one row. `record_limit` and `updated_from` are provenance only, not filters."""
    return summarize_totals(council_totals(applications), record_limit, updated_from)


def summarize_totals(
    totals: DataFrame, record_limit: int | None, updated_from: str | None
) -> DataFrame:
    """Build the `snapshot_summary` row from the output of `council_totals`."""
    per_council = totals.groupBy("council_name").agg(
        F.sum("application_count").alias("records"),
        F.min("earliest").alias("earliest"),
        F.max("latest_source_updated_at").alias("latest"),
    )
    return per_council.agg(
        F.lit(record_limit).cast("bigint").alias("snapshot_record_limit"),
        F.lit(updated_from).cast("string").alias("application_last_updated_from"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("total_applications"),
        F.count("council_name").alias("distinct_councils"),
        F.min("earliest").alias("date_last_updated_min"),
        F.max("latest").alias("date_last_updated_max"),
    )


def subtotals(applications: DataFrame) -> DataFrame:
    """Compute council mart measures for all eight grouping sets by cubing the totals rather than the records."""
    level = grouping_level_name(dict(zip(("council", "status", "type"), COUNCIL_KEYS)))
    cube = (
        aggregate_totals(applications, COUNCIL_KEYS)
        .cube(*COUNCIL_KEYS)
        .agg(level.alias("level"), *merge_aggregate_exprs())
    )
    return finalize_mart(cube, ["level", *COUNCIL_KEYS, "costed_count"])


def allocate_to_categories(records: DataFrame) -> DataFrame:
    """Aggregate count and cost by council and development type, allocating each record evenly across its types."""
    allocations = records.withColumn("types", distinct_development_types()).select(
        "council_name",
        "development_cost",
        F.greatest(F.size("types"), F.lit(1)).alias("ways"),
        F.explode_outer("types").alias("development_type"),
    )
    return allocations.groupBy("council_name", "development_type").agg(
        F.count("*").alias("record_count"),
        F.sum(1 / F.col("ways")).alias("allocated_count"),
        F.sum(F.col("development_cost") / F.col("ways")).alias("allocated_cost"),
    )


def top_categories(records: DataFrame, n: int = 5) -> DataFrame:
    """Return each council's top `n` development types, with the ratio of their council share to their overall share."""
    exploded_types = records.select(
        "application_number",
        "council_name",
        F.explode("development_types").alias("development_type"),
    )
    counts = (
        exploded_types.dropna()
        .distinct()
        .groupBy("council_name", "development_type")
        .count()
    )
    application_count = F.col("count")
    council_share = application_count / F.sum(application_count).over(
        Window.partitionBy("council_name")
    )
    type_total = F.sum(application_count).over(Window.partitionBy("development_type"))
    shares = counts.withColumn("everywhere", type_total).withColumn(
        "share", council_share
    )
    overall_share = F.col("everywhere") / counts.agg(F.sum(application_count)).scalar()
    return top_n_per_group(
        shares, ["council_name"], [application_count.desc(), "development_type"], n
    ).select(
        "council_name",
        "position",
        "development_type",
        application_count.alias("application_count"),
        "share",
        (F.col("share") / overall_share).alias("concentration"),
    )


def dwellings_proposed(records: DataFrame) -> DataFrame:
    """Sum new dwellings by council, status and lodgement year, with mean storeys and cost per dwelling."""
    dwellings = F.col("number_of_new_dwellings")
    storeys = F.col("number_of_storeys")
    cost = F.col("development_cost")
    has_positive_cost = is_positive(cost)
    return (
        records.where(is_positive_finite(dwellings))
        .groupBy(
            "council_name",
            "application_status",
            F.year("lodgement_date").alias("lodgement_year"),
        )
        .agg(
            F.count("*").alias("application_count"),
            F.sum(dwellings).alias("new_dwellings"),
            F.avg(F.when(is_positive(storeys), storeys)).alias("mean_storeys"),
            (
                F.sum(F.when(has_positive_cost, cost))
                / F.sum(F.when(has_positive_cost, dwellings))
            ).alias("cost_per_dwelling"),
        )
    )
