"""Data quality tests, declared once per model. Failures can be counted in one pass or listed row by row."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.dates import hours_between, timestamp_ntz_literal
from lodgeline.functions.rows import true_condition_names, stack_columns
from lodgeline.operators import marts
from lodgeline.operators.joins import prefilter, union_all
from lodgeline.operators.staging import (
    stage_applications,
    stage_categories,
    stage_with_types,
)
from lodgeline.storage.scratch import materialize


@dataclass(frozen=True)
class ModelTests:
    """A model's constraints: not-null columns, a unique key and a positive count."""

    model: str
    required: tuple[str, ...]
    unique_key: tuple[str, ...] = ()
    nulls_are_equal: bool = False
    positive_count: bool = False

    @property
    def not_null_names(self) -> list[str]:
        """The names of the not-null tests, in the order of `required`."""
        return [f"not_null:{column}" for column in self.required]

    @property
    def names(self) -> list[str]:
        """The names of all the model's tests."""
        optional_tests = {
            "unique": self.unique_key,
            "positive_count": self.positive_count,
        }
        return [
            *self.not_null_names,
            *[name for name, enabled in optional_tests.items() if enabled],
        ]

    def has_key(self) -> Column:
        """Return a condition selecting the rows included in the uniqueness test."""
        if self.nulls_are_equal:
            return F.lit(True)
        return reduce(
            operator.and_, [F.col(column).isNotNull() for column in self.unique_key]
        )


APPLICATION_TESTS = ModelTests(
    "applications",
    required=("application_number", *marts.COUNCIL_KEYS, "date_last_updated"),
    unique_key=("application_number",),
)
CATEGORY_TESTS = ModelTests(
    "categories",
    required=("application_number", "development_type"),
    unique_key=("application_number", "development_type"),
    nulls_are_equal=True,
)
COUNCIL_MART_TESTS = ModelTests(
    marts.COUNCIL_MART, required=(*marts.COUNCIL_KEYS, "application_count")
)
CATEGORY_MART_TESTS = ModelTests(
    marts.CATEGORY_MART,
    required=(*marts.CATEGORY_KEYS, "application_count"),
    positive_count=True,
)


def build_unvalidated_models(raw: DataFrame) -> dict[ModelTests, DataFrame]:
    """Build all four models from a raw table, keyed by their tests. Marts are built even if staging tests fail."""
    applications = stage_applications(raw)
    categories = stage_categories(raw)
    return {
        APPLICATION_TESTS: applications,
        CATEGORY_TESTS: categories,
        COUNCIL_MART_TESTS: marts.council_activity(applications),
        CATEGORY_MART_TESTS: marts.category_activity(stage_with_types(raw)),
    }


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)


def failure_counts(
    model: DataFrame, tests: ModelTests, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `row_count` and a failure count column per test in a single scan, optionally grouped by `group_cols`."""
    aggregates = {"row_count": F.count("*")}
    for name, column in zip(tests.not_null_names, tests.required):
        aggregates[name] = F.count_if(F.col(column).isNull())
    if tests.positive_count:
        aggregates["positive_count"] = F.count_if(F.col("application_count") <= 0)
    counts = model.groupBy(*group_cols, *tests.unique_key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    if not tests.unique_key:
        return counts
    duplicate_key_count = F.count_if(tests.has_key() & (F.col("row_count") > 1))
    return counts.groupBy(*group_cols).agg(
        duplicate_key_count.alias("unique"), *[_total(name) for name in aggregates]
    )


def suite_report(raw: DataFrame) -> DataFrame:
    """Return `failures` and `passed` for each model and test. Every test runs even if others fail."""
    reports = [
        failure_counts(model, tests).select(
            F.lit(tests.model).alias("model"),
            stack_columns(
                {name: F.col(name) for name in tests.names}, "check_name", "failures"
            ),
        )
        for tests, model in build_unvalidated_models(raw).items()
    ]
    return union_all(reports).withColumn("passed", F.col("failures") == 0)


def null_violations(model: DataFrame, tests: ModelTests) -> DataFrame:
    """Return each failing row once per null required column, identified by `column_name`."""
    is_null = {column: F.col(column).isNull() for column in tests.required}
    return model.where(reduce(operator.or_, is_null.values())).select(
        F.lit(tests.model).alias("model"),
        F.explode(true_condition_names(is_null)).alias("column_name"),
        "*",
    )


def find_duplicate_keys(model: DataFrame, tests: ModelTests) -> DataFrame:
    """Return the keys that occur more than once, with their `duplicate_count`."""
    counts = (
        model.where(tests.has_key())
        .groupBy(*tests.unique_key)
        .agg(F.count("*").alias("duplicate_count"))
    )
    return counts.where(F.col("duplicate_count") > 1).select(
        F.lit(tests.model).alias("model"), "*"
    )


def non_positive_counts(mart: DataFrame) -> DataFrame:
    """Return mart rows with a non-positive `application_count`, which must not be published."""
    return mart.where(F.col("application_count") <= 0)


def find_orphan_keys(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return non-null child keys with no parent, as `child_key` and `child_rows`. Both inputs have one column."""
    child_counts = (
        child_keys.toDF("child_key")
        .dropna()
        .groupBy("child_key")
        .agg(F.count("*").alias("child_rows"))
    )
    return child_counts.join(
        parent_keys.toDF("child_key").distinct(), "child_key", "left_anti"
    )


def field_violation_conditions() -> dict[str, Column]:
    """Return named row-level conditions under which a flattened record fails the applications model's tests."""
    return {
        f"null:{column}": F.col(column).isNull()
        for column in APPLICATION_TESTS.required
    }


def category_violation_conditions() -> dict[str, Column]:
    """Return named conditions under which a record's `development_types` fails the categories model's tests."""
    development_types = F.coalesce("development_types", F.array())
    null_only = F.array(F.lit(None).cast("string"))
    return {
        "null:development_type": F.size(F.array_intersect(development_types, null_only))
        > 0,
        "repeated:development_type": F.size(F.array_distinct(development_types))
        < F.size(development_types),
    }


def has_any_violation(conditions: Mapping[str, Column]) -> Column:
    """Return whether a record matches at least one violation condition."""
    return reduce(operator.or_, conditions.values())


def all_null_violations(raw: DataFrame) -> DataFrame:
    """Return `null_violations` for all four models without building them from the full raw table.

    A null in a model can only come from a source record with a null, so the models are built from those records.
    The category mart joins records, so it uses every record that shares an application number with them.
    """
    join_key = "application_number"
    records = stage_with_types(raw)
    has_null = (
        has_any_violation(field_violation_conditions())
        | category_violation_conditions()["null:development_type"]
    )
    invalid_records = materialize(records.where(has_null), "records-with-nulls")
    models = {
        APPLICATION_TESTS: invalid_records.drop("development_types"),
        CATEGORY_TESTS: invalid_records.select(
            join_key, F.explode("development_types").alias("development_type")
        ),
        COUNCIL_MART_TESTS: marts.council_activity(invalid_records),
        CATEGORY_MART_TESTS: marts.category_activity(
            prefilter(records, invalid_records, join_key)
        ),
    }
    return union_all(null_violations(model, tests) for tests, model in models.items())


def staging_results(raw: DataFrame, group_col: str) -> DataFrame:
    """Return staging test failure counts per `group_col` value, and which marts each group is valid for."""

    def summarize_failures(
        model: DataFrame,
        tests: ModelTests,
        rows_col: str,
        nulls_col: str,
        duplicates_col: str,
    ) -> DataFrame:
        null_total = reduce(
            operator.add, [F.col(name) for name in tests.not_null_names]
        )
        counts = failure_counts(model, tests, [group_col]).select(
            group_col, "row_count", null_total, "unique"
        )
        return counts.toDF(group_col, rows_col, nulls_col, duplicates_col)

    application_cols = ("record_count", "null_fields", "repeated_numbers")
    category_cols = ("null_pair_fields", "repeated_pairs")
    applications = summarize_failures(
        stage_applications(raw, group_col), APPLICATION_TESTS, *application_cols
    )
    categories = summarize_failures(
        stage_categories(raw, group_col), CATEGORY_TESTS, "pair_count", *category_cols
    )
    applications_pass = F.col("null_fields") + F.col("repeated_numbers") == 0
    categories_pass = F.col("null_pair_fields") + F.col("repeated_pairs") == 0
    return (
        union_all([applications, categories])
        .groupBy(group_col)
        .agg(*[_total(name) for name in (*application_cols, *category_cols)])
        .withColumns(
            {
                "council_mart_ok": applications_pass,
                "category_mart_ok": applications_pass & categories_pass,
            }
        )
    )


def freshness(
    applications: DataFrame, as_of: datetime, warn_hours: float, error_hours: float
) -> DataFrame:
    """Classify the age of the latest update as 'pass', 'warn' or 'error', overall and per council."""
    councils = applications.groupBy("council_name").agg(
        F.max("date_last_updated").alias("latest_update")
    )
    overall = councils.agg(
        F.lit("all").alias("scope"), F.max("latest_update").alias("latest_update")
    )
    age = F.col("age_hours")
    status = (
        F.when(age.isNull() | (age > error_hours), "error")
        .when(age > warn_hours, "warn")
        .otherwise("pass")
    )
    return (
        union_all([councils.select(F.lit("council").alias("scope"), "*"), overall])
        .withColumn(
            "age_hours",
            hours_between(F.col("latest_update"), timestamp_ntz_literal(as_of)),
        )
        .withColumn("verdict", status)
    )


def _unmatched_counts(records: DataFrame) -> DataFrame:
    """Return councils and record counts for application numbers that are null or never have a development type."""
    join_key = "application_number"
    has_key_and_types = F.coalesce(
        F.col(join_key).isNotNull() & (F.size("development_types") > 0), F.lit(False)
    )
    candidates = (
        records.where(~has_key_and_types).groupBy(join_key, "council_name").count()
    )
    candidates = materialize(candidates, "unlisted-records")
    keys_with_types = (
        prefilter(records.where(has_key_and_types), candidates, join_key)
        .select(join_key)
        .distinct()
    )
    return candidates.join(keys_with_types, join_key, "left_anti").select(
        "council_name", "count"
    )


def reconcile_layers(raw: DataFrame) -> DataFrame:
    """Reconcile row counts across layers per council, and count records missing from the category mart."""
    models = build_unvalidated_models(raw)
    layers = {
        "raw_rows": raw.select("council.councilname", F.lit(1)),
        "staged_rows": models[APPLICATION_TESTS].select("council_name", F.lit(1)),
        "council_mart_count": models[COUNCIL_MART_TESTS].select(
            "council_name", "application_count"
        ),
        "category_mart_count": models[CATEGORY_MART_TESTS].select(
            "council_name", "application_count"
        ),
        "unpaired_rows": _unmatched_counts(stage_with_types(raw)),
    }
    counts = union_all(df.toDF("council_name", name) for name, df in layers.items())
    counts_match = (F.col("raw_rows") == F.col("staged_rows")) & (
        F.col("staged_rows") == F.col("council_mart_count")
    )
    return (
        counts.groupBy("council_name")
        .agg(*[_total(name) for name in layers])
        .select(
            "council_name",
            "raw_rows",
            "staged_rows",
            "council_mart_count",
            counts_match.alias("grain_preserved"),
            "category_mart_count",
            "unpaired_rows",
        )
    )
