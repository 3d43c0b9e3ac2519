"""Encode records as sets of feature tokens, such as 'main_type=pool' or 'storeys=2', for model training.

Records with identical feature values are aggregated into one weighted example before tokens are generated, so
training cost scales with the number of distinct combinations rather than the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.numbers import is_finite
from lodgeline.functions.text import label_key
from lodgeline.operators.staging import (
    distinct_development_types,
    main_development_type,
)
from lodgeline.storage.scratch import materialize

# Feature tokens are hashed into this many buckets, so model size doesn't depend on the data.
FEATURE_SLOTS = 1 << 18


def log_bucket(amount: Column, buckets_per_doubling: float = 2) -> Column:
    """Return the signed, log-scale integer bucket of an amount, or null if the amount is not finite."""
    bucket = F.rint(F.log2(1 + F.abs(amount)) * buckets_per_doubling) * F.signum(amount)
    return F.when(is_finite(amount), bucket).cast("int")


def work_feature_columns() -> dict[str, Column]:
    """Return feature expressions for the type, size and location of the work in a flattened record."""
    return {
        "council": F.col("council_name"),
        "type": F.col("application_type"),
        "main_type": main_development_type(),
        "dwellings": log_bucket(F.col("number_of_new_dwellings")),
        "storeys": log_bucket(F.col("number_of_storeys")),
        "subdivision": F.col("subdivision_flag"),
        "variation": F.col("variation_flag"),
    }


def with_feature_tokens(df: DataFrame, feature_cols: Iterable[str]) -> DataFrame:
    """Add `traits`: a 'name=value' token per feature column (null is its own value), plus the development types."""
    dtypes = dict(df.dtypes)
    values = {
        name: label_key(F.col(name)) if dtypes[name] == "string" else F.col(name)
        for name in feature_cols
    }
    tokens = F.array(
        *[
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in values.items()
        ]
    )
    return df.withColumn("traits", F.concat(tokens, distinct_development_types()))


def build_weighted_examples(
    records: DataFrame,
    feature_cols: Mapping[str, Column],
    *aggregates: Column,
    also_by: Iterable[str] = (),
) -> DataFrame:
    """Materialize one row per feature combination, with its tokens in `traits` and its record count in `weight`."""
    grouped = records.withColumns(feature_cols).groupBy(
        *feature_cols, "development_types", *also_by
    )
    examples = with_feature_tokens(
        grouped.agg(F.count("*").alias("weight"), *aggregates), feature_cols
    )
    return materialize(examples.drop(*feature_cols, "development_types"), "examples")


def with_features(df: DataFrame) -> DataFrame:
    """Hash the tokens in `traits` into a binary `features` vector, with no minimum frequency."""
    hashing_tf = HashingTF(
        numFeatures=FEATURE_SLOTS, binary=True, inputCol="traits", outputCol="features"
    )
    return hashing_tf.transform(df)
