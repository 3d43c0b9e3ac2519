"""Expressions that expand one row into several, so that a single scan can feed multiple aggregations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack_columns(
    values: Mapping[str, Column], name_column: str, value_column: str
) -> Column:
    """Return a generator expression that unpivots `values` into one (name, value) row per entry."""
    stack_args = [arg for name, value in values.items() for arg in (F.lit(name), value)]
    return F.stack(F.lit(len(values)), *stack_args).alias(name_column, value_column)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def grouping_level_name(dimensions: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the dimensions a cube row is grouped by, or 'all' for the grand total.

    `dimensions` maps each name to its grouping column.
    """
    grouped_names = [
        F.when(F.grouping(column) == 0, name) for name, column in dimensions.items()
    ]
    is_grand_total = F.grouping_id() == 2 ** len(dimensions) - 1
    return F.when(is_grand_total, "all").otherwise(F.concat_ws(",", *grouped_names))


def position_in_partition() -> Column:
    """Return the zero-based row index within a partition, from the low 33 bits of `monotonically_increasing_id`."""
    return F.monotonically_increasing_id() % (1 << 33)
