"""Incrementally maintain a mart's totals from the rows that a batch adds and retracts.

Counts can always be decremented. A maximum update time can't, and a floating-point sum loses precision
when a much larger amount is subtracted from it. The few groups affected by either are flagged as stale and
recomputed from their source rows, so a retracted record has no residual effect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.numbers import is_finite
from lodgeline.operators.joins import join_null_safe, union_all
from lodgeline.operators.marts import merge_aggregate_exprs
from lodgeline.storage.scratch import materialize_observing

# Recompute a sum once its turnover (total absolute amount added and retracted) reaches this multiple of its value.
_MAX_TURNOVER_RATIO = 1000


def _contributions(df: DataFrame, keys: Sequence[str], sign: int) -> DataFrame:
    cost = F.col("development_cost")
    return df.select(
        *keys,
        F.lit(sign).alias("application_count"),
        (cost.isNotNull().cast("int") * sign).alias("costed_count"),
        (cost * sign).alias("total_development_cost"),
        F.abs(cost).alias("cost_turnover"),
        F.col("date_last_updated").alias(
            "latest_source_updated_at" if sign > 0 else "latest_withdrawn"
        ),
    )


def running_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a mart's totals from scratch, with the `cost_turnover` that bounds each sum's floating-point error."""
    grouped = _contributions(df, keys, 1).groupBy(*keys)
    return grouped.agg(
        *merge_aggregate_exprs(), F.sum("cost_turnover").alias("cost_turnover")
    )


def update_running_totals(
    totals: DataFrame, added: DataFrame, retracted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a batch to the running totals, dropping empty groups and flagging unreliable ones as `stale`."""
    combined = union_all(
        [totals, _contributions(added, keys, 1), _contributions(retracted, keys, -1)]
    )
    updated_totals = combined.groupBy(*keys).agg(
        *merge_aggregate_exprs(),
        F.sum("cost_turnover").alias("cost_turnover"),
        F.max("latest_withdrawn").alias("latest_withdrawn"),
        (F.min("costed_count") < 0).alias("cost_withdrawn"),
    )
    turnover = F.col("cost_turnover")
    sum_is_accurate = is_finite(turnover) & (
        turnover < F.abs("total_development_cost") * _MAX_TURNOVER_RATIO
    )
    latest_is_retracted = F.col("latest_withdrawn") >= F.col("latest_source_updated_at")
    is_stale = F.coalesce(
        latest_is_retracted | (F.col("cost_withdrawn") & ~sum_is_accurate), F.lit(False)
    )
    return updated_totals.where(F.col("application_count") > 0).select(
        *totals.columns, is_stale.alias("stale")
    )


def with_stale_recounted(
    totals: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    read_partitions: Callable[[list[int]], DataFrame],
) -> DataFrame:
    """Recompute the stale groups in the output of `update_running_totals`.

    `partition_col` is the key that identifies the source table partition holding a group's rows. `read_partitions`
    is called only for partitions that contain a stale group.
    """
    is_stale = F.col("stale")
    totals, stale_partitions = materialize_observing(
        totals, "adjusted-totals", F.collect_set(F.when(is_stale, F.col(partition_col)))
    )
    valid_totals = totals.where(~is_stale).drop("stale")
    stale_groups = totals.where(is_stale).select(*keys)
    if not stale_partitions:
        return valid_totals
    return valid_totals.unionByName(
        join_null_safe(
            running_totals(read_partitions(stale_partitions), keys), stale_groups, keys
        )
    )
