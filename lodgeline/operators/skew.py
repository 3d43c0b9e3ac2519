"""Data skew utilities: estimate input sizes, repartition small inputs and detect hot keys."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config: groups at or below this row count are too small to be worth splitting.
MIN_HOT_ROWS_SETTING = "spark.lodgeline.minHotRows"
DEFAULT_MIN_HOT_ROWS = 10_000

# Spark's default lower and upper bounds on the split size of a file scan.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20

_BUCKETS_PER_TASK = 16

_ROW_GENERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Generate|MapInArrow|MapInPandas|FlatMap\w+) ", re.MULTILINE
)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, but a large overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def multiplies_rows(df: DataFrame) -> bool:
    """Return whether the plan has a row-generating operator, whose fan-out the size estimate ignores."""
    return bool(
        _ROW_GENERATOR_PATTERN.search(
            df._jdf.queryExecution().optimizedPlan().toString()
        )
    )


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of post-shuffle tasks."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimated_bytes(df) >= num_cores / 2 * _MIN_SPLIT_BYTES
        or len(df.inputFiles()) >= num_cores / 2
    ):
        return df
    return df.repartition(num_cores)


def repartition_selection(df: DataFrame) -> DataFrame:
    """Repartition rows that are co-located in storage, such as one run's pages, before expensive per-row work.

    Unless the table has several splits per core, these rows would otherwise be processed by only a few cores.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < num_cores * _MAX_SPLIT_BYTES
        else df
    )


def hot_key_task_count(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a column with the task count each hot key needs (null for other keys), or None if no key is hot.

    Rows are counted per hash bucket of the key, which scans only the key columns and needs a minimal shuffle.
    A bucket is hot if it exceeds both the configured minimum and half the average rows per task. All keys in
    a hot bucket are treated as hot. The bucket count scales with cluster size, not data volume.
    """
    spark = df.sparkSession
    num_tasks = shuffle_parallelism(spark)
    bucket = (
        F.pmod(F.xxhash64(*keys), F.lit(num_tasks * _BUCKETS_PER_TASK)).cast("int")
        if keys
        else F.lit(0)
    )
    bucket_sizes = dict(df.groupBy(bucket.alias("bucket")).count().collect())
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    target_rows = sum(bucket_sizes.values()) / (2 * num_tasks)
    task_counts = {
        bucket_id: math.ceil(size / target_rows)
        for bucket_id, size in bucket_sizes.items()
        if size > max(min_hot_rows, target_rows)
    }
    return (
        F.try_element_at(
            F.map_from_arrays(
                F.lit(list(task_counts)), F.lit(list(task_counts.values()))
            ),
            bucket,
        )
        if task_counts
        else None
    )
