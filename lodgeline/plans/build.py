"""Build the staging views and marts, testing each model before building its downstream models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.errors import DataTestError
from lodgeline.functions.rows import true_condition_names
from lodgeline.operators import checks, marts, staging
from lodgeline.operators.joins import join_lookup
from lodgeline.operators.runs import LoadedRun
from lodgeline.plans.ingest import set_source_run
from lodgeline.session import run_concurrently
from lodgeline.sources.tables import create_small_dataframe
from lodgeline.storage.scratch import materialize
from lodgeline.storage.warehouse import Transaction, Warehouse

BUILD_REPORT = "build_report"
QUARANTINED_RECORDS = "quarantined_records"
SNAPSHOT_SUMMARY = "snapshot_summary"


class CheckResult(NamedTuple):
    """The result of a model's 'build' step (`n` is the row count) or one of its tests (`n` is the failure count)."""

    model: str
    check_name: str
    status: str
    n: int | None


@dataclass(frozen=True)
class BuildReport:
    """The result of every build step and test: 'pass', 'fail' or 'skipped'."""

    results: Sequence[CheckResult]

    @property
    def passed(self) -> bool:
        """Whether every model was built and every test passed."""
        return all(result.status == "pass" for result in self.results)

    @property
    def summary(self) -> str:
        """A one-line build summary listing each failed test and its failure count."""
        failures = [
            f"{model} {check} ({n})"
            for model, check, status, n in self.results
            if status == "fail"
        ]
        return (
            f"Build failed: {'; '.join(failures)}"
            if failures
            else "Build succeeded: all data tests passed."
        )

    def raise_on_failure(self) -> None:
        """Raise `DataTestError` unless the build passed."""
        if not self.passed:
            raise DataTestError(self.summary)

    def __add__(self, other: BuildReport) -> BuildReport:
        return BuildReport([*self.results, *other.results])


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a session-scoped temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_staging(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Publish and return the application and category staging views."""
    applications = publish_view(
        staging.stage_applications(raw), staging.APPLICATIONS_VIEW
    )
    return applications, publish_view(
        staging.stage_categories(raw), staging.CATEGORIES_VIEW
    )


def run_tests(df: DataFrame, tests: checks.ModelTests) -> BuildReport:
    """Count a model's rows and run all its tests in a single job."""
    counts = checks.failure_counts(df, tests).first()
    results = [
        CheckResult(tests.model, name, "fail" if counts[name] else "pass", counts[name])
        for name in tests.names
    ]
    return BuildReport(
        [CheckResult(tests.model, "build", "pass", counts.row_count), *results]
    )


def _build_mart(
    txn: Transaction,
    df: DataFrame,
    tests: checks.ModelTests,
    upstream_report: BuildReport,
) -> BuildReport:
    if not upstream_report.passed:
        return BuildReport(
            [
                CheckResult(tests.model, name, "skipped", None)
                for name in ("build", *tests.names)
            ]
        )
    return run_tests(txn.replace(tests.model, df), tests)


def build_models(
    txn: Transaction, raw: DataFrame, run: LoadedRun | None = None
) -> BuildReport:
    """Publish and test both staging views, then rebuild and test each mart whose upstream tests passed.

    A skipped mart keeps its existing table. Marts are only built once keys are known to be unique, so the
    category mart needs no join here. The snapshot summary is rebuilt with the council mart and records the
    settings of the `run` that produced `raw`.
    """
    applications, categories = publish_staging(raw)
    applications_report, categories_report = run_concurrently(
        txn.spark,
        lambda: run_tests(applications, checks.APPLICATION_TESTS),
        lambda: run_tests(categories, checks.CATEGORY_TESTS),
    )
    staging_report = applications_report + categories_report

    council_mart = marts.council_activity(applications)
    category_mart = marts.category_activity_from_unique(staging.stage_with_types(raw))
    summary = marts.snapshot_summary(
        applications, run and run.record_limit, run and run.date_filter
    )
    council_mart_report, category_mart_report, _ = run_concurrently(
        txn.spark,
        lambda: _build_mart(
            txn, council_mart, checks.COUNCIL_MART_TESTS, applications_report
        ),
        lambda: _build_mart(
            txn, category_mart, checks.CATEGORY_MART_TESTS, staging_report
        ),
        lambda: (
            txn.replace(SNAPSHOT_SUMMARY, summary)
            if applications_report.passed
            else None
        ),
    )
    report = staging_report + council_mart_report + category_mart_report
    if applications_report.passed:
        set_source_run(txn, SNAPSHOT_SUMMARY, run if report.passed else None)
    return report


def build(
    warehouse: Warehouse, raw: DataFrame, run: LoadedRun | None = None
) -> BuildReport:
    """Run `build_models` and commit the models that were built, along with the build report table."""
    with warehouse.update() as txn:
        report = build_models(txn, raw, run)
        schema = "model string, check_name string, status string, n bigint"
        txn.replace(
            BUILD_REPORT,
            create_small_dataframe(warehouse.spark, report.results, schema),
        )
    return report


def build_from_accepted(
    warehouse: Warehouse, raw: DataFrame, run: LoadedRun | None = None
) -> BuildReport:
    """Quarantine records that fail staging tests and build the models from the remaining records.

    Quarantined records keep all raw columns and gain a `reasons` column. Every record with a duplicate
    application number is quarantined. Nothing is committed unless all tests pass on the accepted records.
    """
    duplicate_keys = checks.find_duplicate_keys(
        staging.stage_applications(raw), checks.APPLICATION_TESTS
    )
    duplicate_keys = materialize(duplicate_keys.drop("model"), "repeated-numbers")
    staged = join_lookup(
        staging.stage_with_types(raw, *raw.columns),
        duplicate_keys,
        ["application_number"],
        "left",
    )
    violations = {
        **checks.field_violation_conditions(),
        **checks.category_violation_conditions(),
        "repeated:application_number": F.col("duplicate_count").isNotNull(),
    }
    quarantined = staged.where(checks.has_any_violation(violations)).select(
        *raw.columns, true_condition_names(violations).alias("reasons")
    )
    accepted = staged.where(~checks.has_any_violation(violations)).select(
        *staging.STAGED_FIELDS
    )

    with warehouse.update() as txn:
        _, report = run_concurrently(
            warehouse.spark,
            lambda: txn.replace(QUARANTINED_RECORDS, quarantined),
            lambda: build_models(txn, materialize(accepted, "accepted-records"), run),
        )
        report.raise_on_failure()
    return report
