"""Cluster councils into peer groups by their distribution of development types, for like-for-like comparison."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.errors import LodgelineError
from lodgeline.operators.labels import filter_allowed_labels
from lodgeline.storage.scratch import materialize

_SEEDS = range(1, 11)
_MAX_ITERATIONS = 300


def council_category_shares(records: DataFrame, allowed_labels: DataFrame) -> DataFrame:
    """Return `element_count` and `mix`, the share of each allowed development type, for each allowed council.

    Both the row count and the length of `mix` are bounded by the number of allowed labels.
    """
    exploded_df = records.select(
        "council_name", F.explode("development_types").alias("development_type")
    )
    counts = exploded_df.groupBy("council_name", "development_type").count()
    counts = filter_allowed_labels(
        filter_allowed_labels(counts, allowed_labels, "council"),
        allowed_labels,
        "development_type",
    )
    allowed_types = allowed_labels.where(F.col("field_name") == "development_type")
    councils = counts.groupBy("council_name").agg(
        F.sum("count").alias("element_count"),
        F.map_from_entries(F.collect_list(F.struct("development_type", "count"))).alias(
            "counts"
        ),
    )
    total = F.col("element_count")
    shares = F.transform(
        "types",
        lambda name: F.coalesce(F.try_element_at("counts", name), F.lit(0)) / total,
    )
    councils = councils.withColumn(
        "types", allowed_types.agg(F.sort_array(F.collect_set("label"))).scalar()
    )
    return councils.select("council_name", "element_count", shares.alias("mix"))


def _assign_clusters(shares_df: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence and add each council's centroid as `centre`."""
    if shares_df.select("mix").distinct().count() <= num_clusters:
        return shares_df.withColumn("centre", F.col("mix"))
    features_df = shares_df.withColumn("features", array_to_vector("mix"))
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, tol=1e-12, maxIter=_MAX_ITERATIONS
        ).fit(features_df)
        # K-means occasionally produces an empty cluster; if so, retry with the next seed.
        if all(model.summary.clusterSizes):
            centroids = F.array(
                *[F.lit(centroid) for centroid in model.clusterCenters()]
            )
            return model.transform(features_df).withColumn(
                "centre", F.get(centroids, "prediction")
            )
    raise LodgelineError(
        f"The councils' mixes don't separate into {num_clusters} clusters."
    )


def cluster_councils(shares_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each council's `cluster_id` (the smallest council name in its cluster) and `distance` to the centroid."""
    clustered_df = _assign_clusters(
        materialize(shares_df, "council-mixes"), num_clusters
    )
    squared_diffs = F.zip_with("mix", "centre", lambda share, mean: (share - mean) ** 2)
    return clustered_df.select(
        "council_name",
        "element_count",
        F.min("council_name").over(Window.partitionBy("centre")).alias("cluster_id"),
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )
