"""Estimate cost, category and decision time with models trained on records lodged before a cutoff date."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.estimators.features import (
    FEATURE_SLOTS,
    log_bucket,
    build_weighted_examples,
    with_features,
    with_feature_tokens,
    work_feature_columns,
)
from lodgeline.functions.numbers import is_positive_finite
from lodgeline.operators.joins import join_lookup
from lodgeline.operators.labels import allowed_values
from lodgeline.operators.timelines import with_timeline

# The ridge penalty, in records: a feature seen in this many has its coefficient shrunk by about half.
_SHRINKAGE_RECORDS = 2.0
# Additive smoothing: the pseudo-count per category, spread evenly so an unseen feature doesn't give zero probability.
_SMOOTHING_FEATURES = 500


def _regress(
    train_df: DataFrame,
    predict_df: DataFrame,
    feature_cols: Mapping[str, Column],
    target: Column,
) -> DataFrame:
    """Fit a ridge regression for `target` on `train_df` and add a `prediction` column to `predict_df`.

    Predictions are clamped to the range of the training labels, and are 0 if there is no training data.
    """
    examples = build_weighted_examples(
        train_df, feature_cols, F.avg(target).alias("label")
    )
    record_count, min_label, max_label = examples.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return predict_df.withColumn("prediction", F.lit(min_label or 0.0))

    penalty = _SHRINKAGE_RECORDS / record_count
    ridge = LinearRegression(
        weightCol="weight",
        solver="l-bfgs",
        tol=1e-5,
        regParam=penalty,
        standardization=False,
    )
    model = ridge.fit(with_features(examples))
    scored_df = model.transform(
        with_features(
            with_feature_tokens(predict_df.withColumns(feature_cols), feature_cols)
        )
    )
    return scored_df.withColumn(
        "prediction",
        F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label)),
    )


def estimate_costs(records: DataFrame, cutoff: date) -> DataFrame:
    """Train on records lodged before `cutoff` with a positive, finite cost; return the rest with `estimated_cost`."""
    cost = F.col("development_cost")
    is_train = F.coalesce(
        is_positive_finite(cost) & (F.col("lodgement_date") < cutoff), F.lit(False)
    )
    feature_cols = {**work_feature_columns(), "category": F.col("development_category")}
    scored_df = _regress(
        records.where(is_train), records.where(~is_train), feature_cols, F.log(cost)
    )
    return scored_df.select(
        *records.columns, F.exp("prediction").alias("estimated_cost")
    )


def estimate_timelines(records: DataFrame, cutoff: date) -> DataFrame:
    """Add the timeline and `estimated_days` to records lodged since `cutoff`, using features known at lodgement."""
    timelines = with_timeline(records)
    days = F.col("decision_timeline_days")
    lodged = F.col("lodgement_date")
    extra_features = {
        "category": F.col("development_category"),
        "cost": log_bucket(F.col("development_cost"), 1),
    }
    train_df = timelines.where((lodged < cutoff) & days.isNotNull())
    predict_df = timelines.where(lodged >= cutoff)
    scored_df = _regress(
        train_df,
        predict_df,
        {**work_feature_columns(), **extra_features},
        F.log1p(days),
    )
    return scored_df.select(
        *timelines.columns, F.expm1("prediction").alias("estimated_days")
    )


def predict_categories(
    records: DataFrame, allowed_labels: DataFrame, cutoff: date
) -> DataFrame:
    """Return the records outside the training set with `predicted_category` and `confidence` added.

    A naive Bayes model is trained in one pass on records lodged before `cutoff` that have an allowed
    category. If there are none, the prediction is null and the confidence is 0.
    """
    category = F.col("development_category")
    allowed_df = (
        allowed_values(allowed_labels, "category")
        .distinct()
        .withColumn("documented", F.lit(True))
    )
    feature_cols = {
        **work_feature_columns(),
        "cost": log_bucket(F.col("development_cost"), 0.5),
    }
    joined_df = join_lookup(records, allowed_df, ["development_category"], "left")
    is_train = F.coalesce(
        F.col("documented") & (F.col("lodgement_date") < cutoff), F.lit(False)
    )

    predict_df = with_feature_tokens(
        joined_df.where(~is_train).withColumns(feature_cols), feature_cols
    )
    examples = build_weighted_examples(
        joined_df.where(is_train), feature_cols, also_by=["development_category"]
    )
    # Safe to collect: the number of classes is bounded by the allowed categories.
    class_names = examples.agg(F.sort_array(F.collect_set(category))).first()[0]
    if not class_names:
        default_cols = (
            F.lit(None).cast("string").alias("predicted_category"),
            F.lit(0.0).alias("confidence"),
        )
        return predict_df.select(*records.columns, *default_cols)

    classes = F.lit(class_names)
    train_df = examples.withColumn("label", F.array_position(classes, category) - 1)
    model = NaiveBayes(
        weightCol="weight", smoothing=_SMOOTHING_FEATURES / FEATURE_SLOTS
    ).fit(with_features(train_df))
    return model.transform(with_features(predict_df)).select(
        *records.columns,
        F.get(classes, F.col("prediction").cast("int")).alias("predicted_category"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
