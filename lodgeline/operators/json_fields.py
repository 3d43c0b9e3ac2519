"""Profile the fields present in the feed's JSON records without a predefined schema."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lodgeline.functions.variants import is_object, json_type
from lodgeline.operators.joins import union_all
from lodgeline.storage.scratch import materialize

# Nesting levels flattened per scan. Deeper values are deferred to the next pass.
LEVELS_PER_PASS = 3

# A feed with more paths than this uses data as keys. The most frequent paths become columns; the rest stay JSON.
MAX_TYPED_PATHS = 500

_SCALAR_TYPES = {
    "string": StringType(),
    "integer": LongType(),
    "number": DoubleType(),
    "boolean": BooleanType(),
}


def _explode_members(df: DataFrame, variant_col: str) -> DataFrame:
    """Explode a JSON column into `pos`, `key` (null for arrays) and `value`, keeping one row if it has no members."""
    return df.lateralJoin(
        df.sparkSession.tvf.variant_explode_outer(F.col(variant_col).outer())
    )


def _flatten_one_level(
    values: DataFrame, infer_type: Callable[[Column], Column]
) -> DataFrame:
    """Keep every row, and add a row for each member of the objects and arrays in the `unopened` column."""
    has_members = F.col("unopened").isNotNull()
    member_flags = F.when(has_members, F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False))
    )
    is_member = F.col("is_member")
    flagged = values.withColumn("is_member", F.explode(member_flags))
    members = _explode_members(
        flagged.withColumn("unopened", F.when(is_member, F.col("unopened"))), "unopened"
    )
    typed_values = members.select(
        F.when(is_member, F.concat("steps", F.array("key")))
        .otherwise(F.col("steps"))
        .alias("steps"),
        F.when(is_member, infer_type(F.col("value")))
        .otherwise(F.col("json_type"))
        .alias("json_type"),
        "value",
        "value_count",
    )
    is_container = F.col("json_type").isin("object", "array")
    return typed_values.withColumn(
        "unopened", F.when(is_container, F.col("value"))
    ).drop("value")


def profile_fields(
    json_records: DataFrame, infer_type: Callable[[Column], Column] = json_type
) -> DataFrame:
    """Count values by path and JSON type, at any depth, for records that are JSON objects.

    `steps` holds a path's keys, with null for an array element. JSON nulls aren't counted.
    """
    null_type = F.lit(None).cast("string").alias("json_type")
    values = json_records.where(is_object(F.col("record"))).select(
        F.array().cast("array<string>").alias("steps"),
        null_type,
        F.lit(1).alias("value_count"),
        F.col("record").alias("unopened"),
    )
    pass_results = []
    while True:
        for _ in range(LEVELS_PER_PASS):
            values = _flatten_one_level(values, infer_type)
        grouped = values.groupBy(
            "steps", "json_type", F.to_json("unopened").alias("unopened")
        )
        pass_results.append(
            materialize(
                grouped.agg(F.sum("value_count").alias("value_count")), "field-census"
            )
        )
        remaining = pass_results[-1].where(F.col("unopened").isNotNull())
        if remaining.isEmpty():
            break
        values = remaining.select(
            "steps",
            null_type,
            "value_count",
            F.parse_json("unopened").alias("unopened"),
        )
    counts = union_all(pass_results).where(F.col("json_type").isNotNull())
    return counts.groupBy("steps", "json_type").agg(
        F.sum("value_count").alias("value_count")
    )


def reconcile_fields(field_profile: DataFrame, expected_fields: DataFrame) -> DataFrame:
    """Compare a field profile with the data dictionary using a full outer join on paths such as `Location[].X`."""
    path_segments = F.transform(
        "steps", lambda step: F.coalesce(F.concat(F.lit("."), step), F.lit("[]"))
    )
    field_path = F.substr(F.array_join(path_segments, ""), F.lit(2)).alias("field_path")
    observed = field_profile.groupBy(field_path, "json_type").agg(
        F.sum("value_count").alias("value_count")
    )
    observed_type = F.col("json_type")
    documented_type = F.col("documented_type")
    verdict = (
        F.when(observed_type.isNull(), "unseen")
        .when(documented_type.isNull(), "undocumented")
        .when(observed_type == documented_type, "expected")
        .otherwise("other_type")
    )
    return observed.join(
        expected_fields.withColumnRenamed("json_type", "documented_type"),
        "field_path",
        "full",
    ).select(
        "field_path",
        F.coalesce(observed_type, documented_type).alias("json_type"),
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
        verdict.alias("verdict"),
    )


def infer_majority_schema(field_profile: DataFrame) -> StructType:
    """Infer a nested schema for the most frequent paths, using each path's most common JSON type.

    Spark's built-in inference widens types to fit every value, so a single string value turns a whole struct into
    a string. Numbers are `bigint` where the profile contains only integers. Objects that are always empty are
    omitted because Parquet can't store them.
    """
    type_name, count = F.col("json_type"), F.col("value_count")
    type_families = field_profile.groupBy(
        "steps",
        F.when(type_name == "integer", "number").otherwise(type_name).alias("family"),
    )
    type_families = type_families.agg(
        F.max(type_name).alias("json_type"), F.sum(count).alias("value_count")
    )
    majority_types = type_families.groupBy("steps").agg(
        F.max_by(type_name, F.struct(count, type_name)).alias("kind"),
        F.sum(count).alias("n"),
    )
    top_paths = (
        majority_types.orderBy(F.desc("n"), "steps").drop("n").take(MAX_TYPED_PATHS)
    )

    child_types: dict[tuple, dict[str | None, str]] = defaultdict(dict)
    for path, type_name in top_paths:
        child_types[tuple(path[:-1])][path[-1]] = type_name

    def build_data_type(path: tuple, type_name: str) -> DataType | None:
        if type_name == "array":
            return ArrayType(
                build_data_type((*path, None), child_types[path].get(None, "string"))
                or StringType()
            )
        if type_name == "object":
            keys = sorted(key for key in child_types[path] if key is not None)
            field_types = {
                key: build_data_type((*path, key), child_types[path][key])
                for key in keys
            }
            fields = [
                StructField(key, data_type)
                for key, data_type in field_types.items()
                if data_type is not None
            ]
            return StructType(fields) if fields else None
        return _SCALAR_TYPES[type_name]

    return build_data_type((), "object") or StructType()


def field_drift(json_records: DataFrame) -> DataFrame:
    """Detect schema drift: count records per fetch month and top-level key, and flag keys that appear or vanish."""
    month = F.trunc(F.col("fetched_at").cast("date"), "month").alias("month_start")
    members = _explode_members(
        json_records.where(is_object(F.col("record"))).select(month, "record"), "record"
    )
    field_counts = members.groupBy("month_start", F.col("key").alias("field_name")).agg(
        F.count_if(F.col("key").isNotNull() & ~F.is_variant_null("value")).alias(
            "carriers"
        ),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("records_begun"),
    )
    field_counts = materialize(field_counts, "field-months")

    # The collected month list and per-key counts stay small, with at most one entry per calendar month.
    monthly_totals = field_counts.groupBy("month_start").agg(
        F.sum("records_begun").alias("records")
    )
    all_months = monthly_totals.agg(
        F.collect_list(F.struct("month_start", "records"))
    ).scalar()
    counts_by_month = F.map_from_entries(
        F.collect_list(F.struct("month_start", "carriers"))
    )
    fields = (
        field_counts.where(F.col("carriers") > 0)
        .groupBy("field_name")
        .agg(counts_by_month.alias("carriers"))
    )
    field_months = fields.select("*", F.inline(all_months))

    count = F.coalesce(F.try_element_at("carriers", "month_start"), F.lit(0))
    previous_count = F.lag(count).over(
        Window.partitionBy("field_name").orderBy("month_start")
    )
    return field_months.select(
        "month_start",
        "field_name",
        count.alias("record_count"),
        (count / F.col("records")).alias("fill_rate"),
        F.when((previous_count == 0) & (count > 0), "appeared")
        .when((previous_count > 0) & (count == 0), "vanished")
        .alias("drift"),
    )
