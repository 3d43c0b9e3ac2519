"""Dashboard metrics, computed only from the marts. They measure volume, not performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.operators.joins import union_all
from lodgeline.operators.marts import MEASURES
from lodgeline.operators.ordered import top_n_per_group, build_ordered_groups
from lodgeline.storage.scratch import materialize

TOP_BARS = 20


def _is_non_empty(column: str) -> Column:
    return F.col(column) != ""


def _order_by_count_desc(label_col: str) -> list[Column]:
    return [F.desc("application_count"), F.asc(label_col)]


def filter_by_status(mart: DataFrame, status: str | None) -> DataFrame:
    """Return the mart rows that match `status` exactly, or all rows if it is None."""
    return mart if status is None else mart.where(F.col("application_status") == status)


def status_choices(council_mart: DataFrame, category_mart: DataFrame) -> DataFrame:
    """Return the status filter options for each mart in ascending order."""
    statuses = union_all(
        mart.select(F.lit(name).alias("mart"), "application_status")
        for name, mart in (("council", council_mart), ("category", category_mart))
    )
    return (
        statuses.where(_is_non_empty("application_status"))
        .distinct()
        .orderBy("mart", "application_status")
    )


def totals_by(mart: DataFrame, label_col: str, top_n: int | None = None) -> DataFrame:
    """Sum application counts per label for one chart, largest first, optionally limited to `top_n` rows."""
    totals = (
        mart.where(_is_non_empty(label_col))
        .groupBy(label_col)
        .agg(F.sum("application_count").alias("application_count"))
    )
    ranked = totals.orderBy(*_order_by_count_desc(label_col))
    return ranked if top_n is None else ranked.limit(top_n)


def _chart_rows(
    chart: str, mart: DataFrame, label_col: str, status_filter: Column
) -> DataFrame:
    return mart.where(_is_non_empty(label_col)).select(
        F.lit(chart).alias("chart"),
        status_filter.alias("status_filter"),
        F.col(label_col).alias("label"),
        "application_count",
    )


def _sum_counts(chart_dfs: list[DataFrame]) -> DataFrame:
    grouped = union_all(chart_dfs).groupBy("chart", "status_filter", "label")
    return grouped.agg(F.sum("application_count").alias("application_count"))


def all_charts(council_mart: DataFrame, category_mart: DataFrame) -> DataFrame:
    """Compute all chart bars, unfiltered (null) and for each of the `status_choices`, without a job per status."""
    unfiltered = F.lit(None).cast("string")
    totals = [
        _chart_rows("status", council_mart, "application_status", unfiltered),
        _chart_rows("type", council_mart, "application_type", unfiltered),
    ]
    rankings = []
    for mart, chart, label_col in (
        (council_mart, "council", "council_name"),
        (category_mart, "development_type", "development_type"),
    ):
        with_status = mart.where(_is_non_empty("application_status"))
        rankings += [
            _chart_rows(chart, mart, label_col, unfiltered),
            _chart_rows(chart, with_status, label_col, F.col("application_status")),
        ]

    sort_order = _order_by_count_desc("label")
    full_charts = build_ordered_groups(
        _sum_counts(totals), ["chart"], sort_order
    ).numbered("position")
    bars = full_charts.unionByName(
        top_n_per_group(
            _sum_counts(rankings), ["chart", "status_filter"], sort_order, TOP_BARS
        )
    )
    return bars.select(
        "chart",
        "status_filter",
        F.col("position").cast("int"),
        "label",
        "application_count",
    )


def detail_tables(
    council_mart: DataFrame, category_mart: DataFrame, status: str | None
) -> DataFrame:
    """Return the rows of both marts, optionally filtered by status, with a `position` by descending count."""
    marts = {
        "council": (council_mart, "application_type"),
        "category": (category_mart, "development_type"),
    }
    detail_rows = union_all(
        filter_by_status(mart, status)
        .withColumn("mart", F.lit(name))
        .withColumnRenamed(label_col, "label")
        for name, (mart, label_col) in marts.items()
    )
    label_cols = ("council_name", "label", "application_status")
    sort_order = [
        F.desc("application_count"),
        *[F.asc_nulls_last(label_col) for label_col in label_cols],
    ]
    ranked = build_ordered_groups(
        materialize(detail_rows, "detail-rows"), ["mart"], sort_order
    ).numbered("position")
    return ranked.select("mart", "position", *label_cols, *MEASURES)
