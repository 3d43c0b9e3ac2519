"""Frequent itemset mining for development types that co-occur in applications."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.storage.scratch import materialize


def frequent_itemsets(
    categories: DataFrame, min_applications: int = 2, support_divisor: int = 1000
) -> DataFrame:
    """Return frequent itemsets of two or more development types.

    An itemset must occur in at least `min_applications` applications and have support of at least
    1 / `support_divisor`. An application's basket contains the development types from all its records. `lift` is
    the ratio of an itemset's support to the support expected if its items were independent.
    """
    baskets = (
        categories.dropna()
        .groupBy("application_number")
        .agg(F.collect_set("development_type").alias("items"))
    )
    baskets = materialize(baskets.select("items"), "baskets")
    is_multi_item = F.size("items") > 1
    basket_count, multi_item_count = baskets.agg(
        F.count("*"), F.count_if(is_multi_item)
    ).first()
    min_count = max(min_applications, math.ceil(basket_count / support_divisor))

    # Most baskets have a single item and can't contribute, so exclude them from FP-Growth. `minSupport` is
    # a fraction, so subtract 0.5 from the count to ensure it rounds up to exactly `min_count`.
    min_support = min((min_count - 0.5) / max(multi_item_count, 1), 1.0)
    itemsets = (
        FPGrowth(itemsCol="items", minSupport=min_support)
        .fit(baskets.where(is_multi_item))
        .freqItemsets
    )
    itemset_members = itemsets.where(
        is_multi_item & (F.col("freq") >= min_count)
    ).select(
        F.sort_array("items").alias("development_types"),
        F.col("freq").alias("application_count"),
        F.explode("items").alias("member"),
    )

    item_counts = (
        baskets.select(F.explode("items").alias("member")).groupBy("member").count()
    )
    support = F.try_divide("application_count", F.lit(basket_count))
    independent_support = F.product(F.try_divide("count", F.lit(basket_count)))
    return (
        itemset_members.join(item_counts, "member")
        .groupBy("development_types", "application_count")
        .agg(support.alias("support"), (support / independent_support).alias("lift"))
    )
