"""Development cost statistics that are robust to a few nominal or mistyped amounts."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.functions.numbers import is_finite, is_positive_finite
from lodgeline.operators.joins import join_lookup, union_all
from lodgeline.operators.ordered import build_ordered_groups, sum_before
from lodgeline.operators.staging import main_development_type
from lodgeline.storage.scratch import materialize

# Cost histogram bands per natural-log unit. Each band is less than 1% wide.
_BANDS_PER_LOG_UNIT = 128

# Tolerance added to the clipping bounds so that floating-point error can't drop one of several equal costs.
_CLIPPING_SLACK = 0.000001


def priced_by_main_type(records: DataFrame) -> DataFrame:
    """Return records with a positive, finite cost, adding their first development type as `development_type`."""
    priced_records = records.where(is_positive_finite(F.col("development_cost")))
    return priced_records.withColumn("development_type", main_development_type())


def median_costs(priced_records: DataFrame, key: str) -> DataFrame:
    """Compute the exact `median_cost` per group without sorting or collecting the group. Costs must be positive.

    A histogram locates the narrow band that contains the middle ranks, and only costs in that band are ranked.
    """
    cost = F.col("development_cost")
    count = F.col("count")
    count_below = F.col("below")
    banded = priced_records.select(
        key, cost, F.floor(F.log(cost) * _BANDS_PER_LOG_UNIT).alias("band")
    )
    lower_rank = F.floor((F.col("size") - 1) / 2)
    upper_rank = F.floor(F.col("size") / 2)
    contains_median = (count_below <= upper_rank) & (count_below + count > lower_rank)

    window = Window.partitionBy(key)
    median_bands = (
        banded.groupBy(key, "band")
        .count()
        .withColumns(
            {
                "size": F.sum(count).over(window),
                "below": F.sum(count).over(window.orderBy("band")) - count,
            }
        )
        .where(contains_median)
        .select(
            key, "band", "size", F.min(count_below).over(window).alias("below_bands")
        )
    )
    median_bands = materialize(median_bands, "middle-bands")
    candidates = (
        join_lookup(banded, median_bands, [key, "band"])
        .groupBy(key, cost, "size", "below_bands")
        .count()
    )
    ranked = (
        build_ordered_groups(materialize(candidates, "middle-costs"), [key], [cost])
        .scan(below=sum_before(count))
        .rows()
    )
    return (
        ranked.withColumn("below", count_below + F.col("below_bands"))
        .where(contains_median)
        .groupBy(key)
        .agg((F.min(cost) / 2 + F.max(cost) / 2).alias("median_cost"))
    )


def cost_outliers(priced_records: DataFrame, key: str, factor: float = 50) -> DataFrame:
    """Return records whose cost is more than `factor` times above ('high') or below ('low') the group median."""
    cost = F.col("development_cost")
    median = F.col("median_cost")
    direction = F.when(cost > median * factor, "high").when(
        cost * factor < median, "low"
    )
    medians = materialize(median_costs(priced_records, key), "median-costs")
    flagged = join_lookup(priced_records, medians, [key]).withColumn(
        "direction", direction
    )
    return flagged.where(F.col("direction").isNotNull())


def _sigma_clip_pass(remaining: DataFrame, key: str, num_stddevs: float) -> DataFrame:
    """Run one sigma-clipping pass, returning each group's statistics, new bounds and whether they drop any cost."""
    cost = F.col("development_cost")
    count = F.col("count")
    log_cost = F.col("log_cost")
    # Compute moments about the previous mean to keep the variance numerically stable.
    offset = log_cost - F.col("centre")
    moments = remaining.groupBy(key, "centre", "lowest", "highest", "size").agg(
        F.sum(count).alias("kept_count"),
        (F.sum(cost * count) / F.sum(count)).alias("clipped_mean_cost"),
        (F.sum(offset * count) / F.sum(count)).alias("shift"),
        (F.sum(offset * offset * count) / F.sum(count)).alias("mean_square"),
        F.min(log_cost).alias("least"),
        F.max(log_cost).alias("greatest"),
    )
    mean = F.col("centre") + F.col("shift")
    variance = F.greatest(F.col("mean_square") - F.col("shift") ** 2, F.lit(0.0))
    threshold = num_stddevs * F.sqrt(variance) + _CLIPPING_SLACK
    return moments.select(
        key,
        "kept_count",
        "clipped_mean_cost",
        F.greatest("size", "kept_count").alias("size"),
        mean.alias("centre"),
        F.greatest("lowest", mean - threshold).alias("lowest"),
        F.least("highest", mean + threshold).alias("highest"),
        (
            (F.col("least") < mean - threshold) | (F.col("greatest") > mean + threshold)
        ).alias("cuts"),
    )


def sigma_clipped_means(
    priced_records: DataFrame, key: str, num_stddevs: float = 3
) -> DataFrame:
    """Compute the mean cost per group after iteratively removing outliers by sigma clipping on log cost.

    A group's remaining costs always form one interval, so only two bounds per group are carried between
    iterations. Each iteration scans the distinct costs and skips groups that have converged.
    """
    costs = (
        priced_records.groupBy(key, "development_cost")
        .count()
        .withColumn("log_cost", F.log("development_cost"))
    )
    costs = materialize(costs, "distinct-costs")
    initial_state = {"centre": 0.0, "lowest": -math.inf, "highest": math.inf, "size": 0}
    remaining = costs.withColumns(
        {name: F.lit(value) for name, value in initial_state.items()}
    )
    converged = []
    for iteration in itertools.count():
        group_stats = materialize(
            _sigma_clip_pass(remaining, key, num_stddevs), "clipping-limits"
        )
        converged.append(
            group_stats.where(~F.col("cuts")).withColumn("rounds", F.lit(iteration))
        )
        bounds = group_stats.where("cuts").select(key, *initial_state)
        if bounds.isEmpty():
            break
        within_bounds = F.col("log_cost").between(F.col("lowest"), F.col("highest"))
        remaining = join_lookup(costs, bounds, [key]).where(within_bounds)
    dropped_count = (F.col("size") - F.col("kept_count")).alias("dropped_count")
    return union_all(converged).select(
        key, "kept_count", dropped_count, "rounds", "clipped_mean_cost"
    )


def cost_percentiles(
    applications: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int] = (25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of finite costs per group, using mergeable sketches with rank error `1 / accuracy`."""
    cost = F.col("development_cost")
    estimates = F.percentile_approx(
        cost, [percent / 100 for percent in percents], accuracy
    )
    return (
        applications.where(is_finite(cost))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("costed_count"),
            *[
                estimates[index].alias(f"p{percent}_cost")
                for index, percent in enumerate(percents)
            ],
        )
    )
