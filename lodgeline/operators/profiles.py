"""Data profiling: column statistics, array length distributions and stratified sampling."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from lodgeline.functions.numbers import is_finite
from lodgeline.operators.joins import broadcast_if_small, join_null_safe
from lodgeline.operators.ordered import top_n_per_group
from lodgeline.sources.tables import create_small_dataframe


def _scalar_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _scalar_fields(field.dataType, f"{prefix}{field.name}.")
        elif isinstance(field.dataType, (StringType, NumericType)):
            yield f"{prefix}{field.name}", field.dataType


def column_profile(
    df: DataFrame, expected_fields: DataFrame, top_n: int = 5
) -> DataFrame:
    """Profile each string or numeric field outside arrays: null count, exact distinct count, top values or min/max.

    Value counts for all fields are computed in a single scan and shuffle.
    """
    fields = dict(_scalar_fields(df.schema))
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    stack_args = []
    for path, data_type in fields.items():
        if isinstance(data_type, StringType):
            stack_args += [F.lit(path.lower()), F.col(path), null_double]
        else:
            stack_args += [F.lit(path.lower()), null_string, F.col(path).cast("double")]
    unpivoted = df.select(
        F.stack(F.lit(len(fields)), *stack_args).alias("column_name", "text", "number")
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()

    text = F.col("text")
    number = F.col("number")
    count = F.col("count")
    is_null = text.isNull() & number.isNull()
    finite_value = F.when(is_finite(number), number)
    column_stats = value_counts.groupBy("column_name").agg(
        F.sum(F.when(is_null, count)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )
    # Sort nulls last instead of filtering them out, so both branches reuse the shuffle above.
    top_values = top_n_per_group(
        value_counts, ["column_name"], [text.isNull(), count.desc(), text], top_n
    )
    sorted_values = F.sort_array(F.collect_list(F.struct("position", text)))["text"]
    common_values = top_values.groupBy("column_name").agg(
        F.array_compact(sorted_values).alias("common_values")
    )

    column_types = [
        (path.lower(), data_type.simpleString()) for path, data_type in fields.items()
    ]
    documented_fields = expected_fields.select(
        F.lower("field_path").alias("column_name"), F.lit(True).alias("documented")
    )
    return (
        create_small_dataframe(
            df.sparkSession, column_types, "column_name string, data_type string"
        )
        .join(column_stats.join(common_values, "column_name"), "column_name", "left")
        .join(broadcast_if_small(documented_fields.distinct()), "column_name", "left")
        .fillna({"null_count": 0, "distinct_count": 0, "documented": False})
        .select(
            "column_name",
            "data_type",
            "null_count",
            "distinct_count",
            F.when(
                F.col("data_type") == "string", F.coalesce("common_values", F.array())
            ).alias("common_values"),
            "min_value",
            "max_value",
            "documented",
        )
    )


def category_fanout(records: DataFrame) -> DataFrame:
    """Count records, and the bridge table rows they produce, by number of development types."""
    type_count = F.coalesce(F.array_size("development_types"), F.lit(0)).alias(
        "type_count"
    )
    counts = records.groupBy(type_count).agg(F.count("*").alias("application_count"))
    application_count = F.col("application_count")
    return counts.withColumns(
        {
            "share": application_count / records.agg(F.count("*")).scalar(),
            "category_rows": F.col("type_count") * application_count,
        }
    )


def stratified_sample(
    applications: DataFrame, stratum: str, sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` application numbers per stratum, with weights that sum to the stratum size.

    The numbers with the smallest SHA-256 digests are selected, so the sample is deterministic and changes
    little as the data grows.
    """
    population = (
        applications.select(stratum, "application_number")
        .dropna(subset="application_number")
        .distinct()
    )
    sample = top_n_per_group(
        population.withColumn("digest", F.sha2("application_number", 256)),
        [stratum],
        ["digest"],
        sample_size,
    )
    weight = F.col("count") / F.least("count", F.lit(sample_size))
    sample_with_counts = join_null_safe(
        sample, population.groupBy(stratum).count(), [stratum]
    )
    return sample_with_counts.select(
        stratum, "application_number", weight.alias("weight")
    )
