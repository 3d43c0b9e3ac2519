"""Skew-tolerant window functions.

A window processes each group in a single task, which fails when one application, parcel or proposal has a
large share of the rows. Here, non-skewed groups still use a standard window. Skewed groups are range-partitioned
by sort order into slices. Each slice is windowed independently, and state is carried between slices using
one summary row per slice. The result is identical to that of a standard window.

    build_ordered_groups(events, ["number"], ["time"]).scan(previous_max=max_before(F.col("cost"))).rows()
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lodgeline.operators.joins import broadcast_if_small, join_null_safe
from lodgeline.operators.skew import shuffle_parallelism, hot_key_task_count
from lodgeline.storage.scratch import materialize

_SLICE = "order_slice"
_SLICES_PER_TASK = 2


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed slice by slice.

    `over` applies the function to both rows and slice summaries. `summarize` aggregates a slice to a single
    value. `combine` merges a row's within-slice result with the cross-slice result.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def max_before(value: Column) -> Scan:
    """Return a scan for the maximum over the group's preceding rows, or null if there are none."""
    return Scan(
        value,
        lambda column, window: F.max(column).over(_preceding_frame(window)),
        F.max,
        F.greatest,
    )


def min_before(value: Column) -> Scan:
    """Return a scan for the minimum over the group's preceding rows, or null if there are none."""
    return Scan(
        value,
        lambda column, window: F.min(column).over(_preceding_frame(window)),
        F.min,
        F.least,
    )


def sum_before(value: Column) -> Scan:
    """Return a scan for the sum over the group's preceding rows, or 0 if there are none."""
    return Scan(
        value,
        lambda column, window: F.coalesce(
            F.sum(column).over(_preceding_frame(window)), F.lit(0)
        ),
        F.sum,
        lambda slice_sum, offset: slice_sum + F.coalesce(offset, F.lit(0)),
    )


def previous(value: Column) -> Scan:
    """Return a lag scan. `value` must be non-null and increase in sort order, e.g. a struct with the sort key first."""
    return Scan(
        value, lambda column, window: F.lag(column).over(window), F.max, F.coalesce
    )


def lead(value: Column) -> Scan:
    """Return a lead scan. `value` must be non-null and increase in sort order, e.g. a struct with the sort key first."""
    return Scan(
        value, lambda column, window: F.lead(column).over(window), F.min, F.coalesce
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, split into non-skewed (`ordinary`) and skewed (`sliced`) groups."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    ordinary: DataFrame
    sliced: DataFrame | None

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        non_skewed = self.ordinary.withColumns(
            {name: scan.over(scan.value, window) for name, scan in scans.items()}
        )
        return replace(
            self,
            ordinary=non_skewed,
            sliced=None if self.sliced is None else self._scan_slices(scans),
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by `condition`. Subsequent scans see only the matching rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added by scans."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop(_SLICE))
        )

    def numbered(self, name: str) -> DataFrame:
        """Return all rows with a 1-based `bigint` row number within each group."""
        return (
            self.scan(**{name: sum_before(F.lit(1))})
            .rows()
            .withColumn(name, F.col(name) + 1)
        )

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        group_window = Window.partitionBy(*self.keys)
        # Only groups that span multiple slices are kept, so there are at most two rows per slice.
        slice_summaries = (
            self.sliced.groupBy(*slice_keys)
            .agg(
                *[
                    scan.summarize(scan.value).alias(name)
                    for name, scan in scans.items()
                ]
            )
            .withColumn("slice_count", F.count("*").over(group_window))
            .where(F.col("slice_count") > 1)
            .withColumns(
                {
                    name: scan.over(F.col(name), group_window.orderBy(_SLICE))
                    for name, scan in scans.items()
                }
            )
            .select(*slice_keys, F.struct(*scans).alias("carried"))
        )
        slice_summaries = broadcast_if_small(
            materialize(slice_summaries, "slice-summaries")
        )

        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        scanned = self.sliced.withColumns(
            {name: scan.over(scan.value, slice_window) for name, scan in scans.items()}
        )
        combined_columns = {
            name: scan.combine(F.col(name), F.col("carried")[name])
            for name, scan in scans.items()
        }
        return (
            join_null_safe(scanned, slice_summaries, slice_keys, "left")
            .withColumns(combined_columns)
            .drop("carried")
        )


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> OrderedGroups:
    """Partition rows for scans. `df` is read more than once, so it should be a table or cheap to recompute.

    Rows with equal group and sort keys can't be split across slices, so `deduplicate` must aggregate them to one
    row. For non-skewed groups it reuses the window's shuffle; for skewed groups it runs before repartitioning.
    """
    # Spark normalizes floating-point window keys, so it wouldn't reuse an existing partitioning on them.
    dtypes = dict(df.dtypes)
    shuffle_keys = [key for key in keys if dtypes[key] not in ("float", "double")]
    hot_key_tasks = hot_key_task_count(df, shuffle_keys)
    non_skewed = df if hot_key_tasks is None else df.where(hot_key_tasks.isNull())
    non_skewed = deduplicate(
        non_skewed.repartition(*shuffle_keys) if shuffle_keys else non_skewed
    )
    if hot_key_tasks is None:
        return OrderedGroups(keys, order_by, non_skewed, None)

    num_slices = shuffle_parallelism(df.sparkSession) * _SLICES_PER_TASK
    range_partitioned = deduplicate(
        df.where(hot_key_tasks.isNotNull())
    ).repartitionByRange(num_slices, *keys, *order_by)
    # Range boundaries are sampled. Materialize the rows to keep them stable across later reads and retries.
    sliced = materialize(
        range_partitioned.withColumn(_SLICE, F.spark_partition_id()), "slices"
    )
    return OrderedGroups(keys, order_by, non_skewed, sliced)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group with their 1-based `position`.

    Spark applies the group limit within each task before the shuffle, so skewed groups need no slicing.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)
