"""Anomaly scores that prioritize records with unusual combinations of values for manual review.

Each feature of a record, such as its cost bucket, is compared across records with the same context, such as
the same main development type and dwelling bucket. Its surprisal is the negative log of the fraction of those
records whose value is at least as rare: 0 for the most frequent value, and about 7 for one in a thousand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.estimators.features import log_bucket
from lodgeline.functions.text import label_key
from lodgeline.operators.joins import join_lookup
from lodgeline.operators.staging import main_development_type
from lodgeline.storage.scratch import materialize


def _anomaly_features() -> dict[str, tuple[Column, list[Column]]]:
    """Map each feature name to its value expression and the context columns it is conditioned on."""
    work_type = F.col("kind_of_work")
    application_type = F.col("application_type")
    dwellings = log_bucket(F.col("number_of_new_dwellings"), 1)
    return {
        "cost": (log_bucket(F.col("development_cost"), 1), [work_type, dwellings]),
        "dwellings": (dwellings, [work_type]),
        "storeys": (log_bucket(F.col("number_of_storeys"), 1), [work_type]),
        "development_types": (F.get("development_types", 1), [work_type]),
        "lodgement_year": (F.year("lodgement_date"), []),
        "days_to_lodgement": (
            log_bucket(F.datediff("lodgement_date", "submission_date"), 0.5),
            [],
        ),
        "days_to_decision": (
            log_bucket(F.datediff("decision_date", "lodgement_date"), 1),
            [application_type],
        ),
    }


def score_records(records: DataFrame) -> DataFrame:
    """Add `anomaly_score` and `oddest_aspect`. Missing values are not treated as anomalous.

    The score is the L2 norm of the feature surprisals, so one extreme outlier outweighs several mild ones.
    """
    base_df = records.withColumn("kind_of_work", label_key(main_development_type()))
    features = _anomaly_features()
    context_keys = {
        f"{name}_context": F.xxhash64(F.lit(name), *cols)
        for name, (_, cols) in features.items()
    }
    values = {f"{name}_value": value for name, (value, _) in features.items()}
    cell_keys = {
        f"{name}_cell": F.when(
            F.col(f"{name}_value").isNotNull(),
            F.xxhash64(f"{name}_context", f"{name}_value"),
        )
        for name in features
    }
    keyed_df = base_df.withColumns({**context_keys, **values}).withColumns(cell_keys)

    key_cols = [column for pair in zip(context_keys, cell_keys) for column in pair]
    counts = keyed_df.select(
        F.stack(F.lit(len(features)), *key_cols).alias("context", "cell")
    ).dropna()
    counts = counts.groupBy("context", "cell").count()
    context_window = Window.partitionBy("context")
    surprisal = F.log(
        F.sum("count").over(context_window)
        / F.sum("count").over(context_window.orderBy("count"))
    )
    surprisals = materialize(
        counts.select("cell", surprisal.alias("surprise")), "surprises"
    )

    scored_df = keyed_df
    for name, key in zip(features, cell_keys):
        scored_df = join_lookup(
            scored_df,
            surprisals.toDF(key, f"{name}_surprise"),
            [key],
            "left",
            counted_on=keyed_df,
        )
    feature_scores = F.array(
        *[F.coalesce(f"{name}_surprise", F.lit(0.0)) for name in features]
    )
    max_position = F.array_position("surprises", F.array_max("surprises")).cast("int")
    return scored_df.withColumn("surprises", feature_scores).select(
        *records.columns,
        F.sqrt(F.aggregate("surprises", F.lit(0.0), lambda acc, x: acc + x * x)).alias(
            "anomaly_score"
        ),
        F.when(
            F.array_max("surprises") > 0,
            F.element_at(F.lit(list(features)), max_position),
        ).alias("oddest_aspect"),
    )
