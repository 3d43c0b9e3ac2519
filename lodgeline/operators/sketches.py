"""Mergeable HyperLogLog sketches of distinct applications, for rollups where category counts are non-additive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.rows import grouping_level_name

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error under one percent.
SKETCH_PRECISION = 14

_DIMENSIONS = {"council": "council_name", "development_type": "development_type"}


def application_sketches(records: DataFrame) -> DataFrame:
    """Build one `sketch` of application numbers per council and development type."""
    # Hash first because sketches ignore empty strings, which must still count as application numbers.
    exploded = records.where(F.col("application_number").isNotNull()).select(
        "council_name",
        F.xxhash64("application_number").alias("number_hash"),
        F.explode("development_types").alias("development_type"),
    )
    return exploded.groupBy(*_DIMENSIONS.values()).agg(
        F.hll_sketch_agg("number_hash", SKETCH_PRECISION).alias("sketch")
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct applications by council, by development type, by both and overall."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "application_estimate"
    )
    cube = sketches.cube(*_DIMENSIONS.values()).agg(
        grouping_level_name(_DIMENSIONS).alias("level"), estimate
    )
    return cube.select("level", *_DIMENSIONS.values(), "application_estimate")
