"""Match record labels against the documented enum values and their synonyms.

Records are aggregated to distinct labels first, so normalized keys and edit distances are computed once per label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.rows import stack_columns
from lodgeline.functions.text import label_key
from lodgeline.operators import marts
from lodgeline.operators.joins import broadcast_if_small, union_all
from lodgeline.storage.scratch import materialize

# Maps each enum field name to its label column in the flattened records.
LABEL_COLUMNS = {
    "council": "council_name",
    "status": "application_status",
    "application_type": "application_type",
    "category": "development_category",
    "development_type": "development_type",
}


def allowed_values(allowed_labels: DataFrame, field: str) -> DataFrame:
    """Return the allowed labels for `field`, aliased to its column name in the flattened records."""
    return allowed_labels.where(F.col("field_name") == field).select(
        F.col("label").alias(LABEL_COLUMNS[field])
    )


def filter_allowed_labels(
    df: DataFrame, allowed_labels: DataFrame, field: str
) -> DataFrame:
    """Keep rows whose label for `field` exactly matches an allowed label."""
    return df.join(
        broadcast_if_small(allowed_values(allowed_labels, field)),
        LABEL_COLUMNS[field],
        "left_semi",
    )


def label_counts(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count records (array elements for development types) per `field_name` and `raw_value` as `value_count`."""
    scalar_columns = {
        field: F.col(LABEL_COLUMNS[field])
        for field in fields
        if field != "development_type"
    }
    value_dfs = (
        [records.select(stack_columns(scalar_columns, "field_name", "raw_value"))]
        if scalar_columns
        else []
    )
    if "development_type" in fields:
        exploded_types = records.select(
            F.lit("development_type"), F.explode("development_types")
        )
        value_dfs.append(exploded_types.toDF("field_name", "raw_value"))
    return (
        union_all(value_dfs)
        .groupBy("field_name", "raw_value")
        .agg(F.count("*").alias("value_count"))
    )


def label_dictionary(allowed_labels: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Build a lookup table from field and `label_key` to `canonical_label` and its allowed `spellings`.

    Allowed labels take precedence over synonyms. Ties go to the lexicographically smallest label.
    """
    entries = union_all(
        df.select(
            "field_name",
            label_key(F.col(text_column)).alias("label_key"),
            "label",
            F.lit(is_synonym).alias("synonym"),
        )
        for df, text_column, is_synonym in (
            (allowed_labels, "label", False),
            (synonyms, "variant_text", True),
        )
    )
    return (
        entries.dropna(subset="label_key")
        .groupBy("field_name", "label_key")
        .agg(
            F.min(F.struct("synonym", "label"))["label"].alias("canonical_label"),
            F.collect_set(F.when(~F.col("synonym"), F.col("label"))).alias("spellings"),
        )
    )


def classify_labels(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `verdict` ('missing', 'exact', 'variant', 'synonym', 'unknown') and `canonical_label` to `label_counts`."""
    is_exact = F.array_contains("spellings", F.col("raw_value"))
    verdict = (
        F.when(F.col("label_key").isNull(), "missing")
        .when(F.col("canonical_label").isNull(), "unknown")
        .when(is_exact, "exact")
        .when(F.size("spellings") > 0, "variant")
        .otherwise("synonym")
    )
    canonical_label = F.when(is_exact, F.col("raw_value")).otherwise(
        F.col("canonical_label")
    )
    return (
        counts.withColumn("label_key", label_key(F.col("raw_value")))
        .join(broadcast_if_small(dictionary), ["field_name", "label_key"], "left")
        .select(
            *counts.columns,
            verdict.alias("verdict"),
            canonical_label.alias("canonical_label"),
        )
    )


def validate_enum_labels(
    records: DataFrame, allowed_labels: DataFrame, synonyms: DataFrame, field: str
) -> DataFrame:
    """Run `classify_labels` on one field, adding an 'unseen' row for each allowed label with no exact match."""
    zero_counts = allowed_labels.where(F.col("field_name") == field).select(
        "field_name", "label", F.lit(0)
    )
    counts = (
        label_counts(records, [field])
        .union(zero_counts)
        .groupBy("field_name", "raw_value")
        .agg(F.sum("value_count").alias("value_count"))
    )
    is_unseen = F.col("value_count") == 0
    return classify_labels(
        counts, label_dictionary(allowed_labels, synonyms)
    ).withColumns(
        {
            "verdict": F.when(is_unseen, "unseen").otherwise(F.col("verdict")),
            "canonical_label": F.when(is_unseen, F.col("raw_value")).otherwise(
                F.col("canonical_label")
            ),
        }
    )


def canonical_council_activity(
    applications: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Build the council mart with canonical labels, falling back to the normalized key for unmatched labels."""
    totals = marts.aggregate_totals(applications, marts.COUNCIL_KEYS)
    lookup = dictionary.select(
        F.struct("field_name", "label_key").alias("entry"), "canonical_label"
    )
    for field in ("council", "status", "application_type"):
        column = LABEL_COLUMNS[field]
        join_key = F.struct(
            F.lit(field).alias("field_name"),
            label_key(F.col(column)).alias("label_key"),
        )
        totals = (
            totals.withColumn("entry", join_key)
            .join(broadcast_if_small(lookup), "entry", "left")
            .withColumn(column, F.coalesce("canonical_label", "entry.label_key"))
            .drop("entry", "canonical_label")
        )
    return marts.finalize_mart(
        totals.groupBy(*marts.COUNCIL_KEYS).agg(*marts.merge_aggregate_exprs()),
        marts.COUNCIL_KEYS,
    )


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _shifted_segment(column: str, num_segments: int, shift: Column | int) -> Column:
    """Extract segment number `piece` from `column`, using the bounds for a key of `length`, offset by `shift`."""
    start, end = (
        (F.col("length") * (F.col("piece") + boundary) / num_segments).cast("int")
        for boundary in (0, 1)
    )
    return F.substr(column, start + shift + 1, end - start)


def suggest_labels(
    counts: DataFrame, dictionary: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the nearest allowed label within Levenshtein distance `max_edits` of each unmatched label key.

    Segment-based blocking avoids a cross join. If an allowed key is split into `max_edits + 1` segments,
    at least one is unchanged by the edits and shifted by at most `max_edits` characters. Joining on
    segments therefore finds every pair within the threshold.
    """
    keys = ["field_name", "label_key"]
    # Materialize the counts so the optimizer can't push the key filters, and with them `label_key`, down to the records.
    unmatched = (
        materialize(counts, "label-counts")
        .groupBy("field_name", label_key(F.col("raw_value")).alias("label_key"))
        .agg(F.sum("value_count").alias("value_count"))
        .dropna(subset="label_key")
        .join(broadcast_if_small(dictionary.select(*keys)), keys, "left_anti")
    )
    num_segments = max_edits + 1
    allowed_segments = (
        dictionary.where(F.size("spellings") > 0)
        .select(
            "field_name",
            F.col("label_key").alias("allowed_key"),
            F.col("canonical_label").alias("suggestion"),
        )
        .withColumn("length", F.length("allowed_key"))
        .withColumn("piece", _explode_range(0, max_edits))
        .withColumn("text", _shifted_segment("allowed_key", num_segments, 0))
    )
    probe_segments = (
        unmatched.withColumn(
            "length",
            _explode_range(
                F.length("label_key") - max_edits, F.length("label_key") + max_edits
            ),
        )
        .withColumn("piece", _explode_range(0, max_edits))
        .withColumn("shift", _explode_range(-max_edits, max_edits))
        .withColumn("text", _shifted_segment("label_key", num_segments, F.col("shift")))
    )
    edit_distance = F.levenshtein("label_key", "allowed_key")
    best_match = F.min(
        F.when(
            edit_distance <= max_edits,
            F.struct(edit_distance.alias("edits"), "suggestion"),
        )
    )
    return (
        probe_segments.join(
            broadcast_if_small(allowed_segments),
            ["field_name", "length", "piece", "text"],
            "left",
        )
        .groupBy(*keys, "value_count")
        .agg(best_match.alias("nearest"))
        .select(*keys, "value_count", "nearest.suggestion", "nearest.edits")
    )
