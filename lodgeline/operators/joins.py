"""Join helpers that broadcast a side when it is small enough and salt hot keys otherwise."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.rows import position_in_partition
from lodgeline.operators.skew import (
    estimated_bytes,
    multiplies_rows,
    hot_key_task_count,
)

# Session config for the maximum stored size, in bytes, of data that is broadcast to executors.
MAX_BROADCAST_BYTES_SETTING = "spark.lodgeline.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 8 << 20

_SALT = "join_salt"


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a stored table, or a selection from one, is small enough to broadcast.

    The size of a DataFrame that generates rows, e.g. with `explode`, is unknown until it is materialized.
    """
    max_bytes = df.sparkSession.conf.get(
        MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
    )
    return estimated_bytes(df) <= int(max_bytes) and not multiplies_rows(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough; otherwise leave it to be shuffled."""
    return F.broadcast(df) if is_broadcastable(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe key equality, so nulls match as in `groupBy`. Supports inner and all left join types."""
    right_keys = {key: f"right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def with_salt(df: DataFrame, salt_col: str, task_count: Column | None) -> DataFrame:
    """Add a salt column that spreads each hot key's rows over `hot_key_task_count` values and is 0 for other rows.

    Salts are assigned round-robin. Rows are sorted first so that the assignment is deterministic on task retry.
    """
    if task_count is None:
        return df.withColumn(salt_col, F.lit(0))
    # Spark can't hash maps or variants, so cast rows that contain them to strings.
    hash_input = (
        F.struct("*").cast("string")
        if re.search("map<|variant", df.schema.simpleString())
        else F.struct("*")
    )
    sorted_df = df.withColumn(
        salt_col, F.when(task_count.isNotNull(), F.xxhash64(hash_input))
    ).sortWithinPartitions(salt_col)
    round_robin_index = position_in_partition() + F.spark_partition_id()
    return sorted_df.withColumn(
        salt_col,
        F.pmod(round_robin_index, F.coalesce(task_count, F.lit(1))).cast("int"),
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Run `join_null_safe` between a possibly skewed DataFrame and a lookup with few rows per key.

    A small lookup is broadcast. Otherwise hot keys are salted across as many tasks as they need, and only
    their lookup rows are replicated. Spark's built-in skew handling uses compressed size, so it misses
    keys whose rows are duplicates. Detecting hot keys takes an extra scan of `df`, or of `counted_on`
    if that is given as a cheaper superset.
    """
    task_count = (
        None
        if is_broadcastable(lookup)
        else hot_key_task_count(df if counted_on is None else counted_on, keys)
    )
    if task_count is None:
        return join_null_safe(df, broadcast_if_small(lookup), keys, how)
    salted_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.coalesce(task_count, F.lit(1)) - 1))
    )
    return join_null_safe(
        with_salt(df, _SALT, task_count), salted_lookup, [*keys, _SALT], how
    ).drop(_SALT)


def semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys occur in `lookup`. Either side may have hot keys."""
    return join_lookup(df, lookup.select(*keys).distinct(), keys, "left_semi")


def prefilter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key isn't in `lookup`, if that can be done without shuffling `df`.

    This is only an optimization ahead of a join on the key; if `lookup` is too large, all rows are returned.
    """
    return semi_join(df, lookup, [key]) if is_broadcastable(lookup.select(key)) else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
