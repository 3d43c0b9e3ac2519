"""Derive archive labels, completeness metrics, latest versions and run diffs from saved response pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.dates import parse_date, parse_timestamp
from lodgeline.operators.joins import join_lookup
from lodgeline.operators.merge import latest_per_application
from lodgeline.operators.runs import LoadedRun, is_sample, run_settings
from lodgeline.operators.skew import repartition_selection
from lodgeline.operators.staging import (
    HEADLINE_COLUMNS,
    STAGED_FIELDS,
    stage_applications,
)
from lodgeline.sources.envelopes import is_valid_page, raw_records

# File name templates for archived responses.
SAMPLE_LABEL = "da_sample_%s_raw.json"
SNAPSHOT_LABEL = "da_snapshot_%s_page%03d_raw.json"


def format_run_timestamp(started_at: Column) -> Column:
    """Format a start time to whole seconds, e.g. 20250307T091502Z. `date_format` would apply the session time zone."""
    pattern = r"\A(\d+)-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d).*"
    return F.regexp_replace(started_at.cast("string"), pattern, "$1$2$3T$4$5$6Z")


def with_archive_labels(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the pages of the given runs with an `archive_label` built from the run timestamp and page number."""
    run_timestamps = runs.select(
        "run_id",
        is_sample().alias("sample"),
        format_run_timestamp(F.col("started_at")).alias("stamp"),
    )
    label = F.when(F.col("sample"), F.format_string(SAMPLE_LABEL, "stamp")).otherwise(
        F.format_string(SNAPSHOT_LABEL, "stamp", "page_number")
    )
    return join_lookup(pages, run_timestamps, ["run_id"]).select(
        *pages.columns, label.alias("archive_label")
    )


def page_completeness(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Report each run's invalid and missing pages, duplicates, total count drift and records predating its filter."""
    date_filters = run_settings(runs).select(
        "run_id", parse_date(F.col("date_filter")).alias("filter_day")
    )
    number_field = "planningportalapplicationnumber"
    updated_field = "datelastupdated"
    records = raw_records(
        pages, [number_field, updated_field], keep_empty_pages=True
    ).withColumnRenamed(number_field, "application_number")

    is_first_in_page = F.coalesce(F.col("position") == 1, F.lit(True))
    count_exprs = {
        "good_pages": F.count_if(is_first_in_page & is_valid_page()),
        "bad_pages": F.count_if(~is_valid_page()),
        "numbered_pages": F.count_if(is_first_in_page & (F.col("page_number") >= 1)),
        "record_count": F.count("position"),
        "before_filter": F.count_if(
            parse_timestamp(F.col(updated_field)).cast("date") < F.col("filter_day")
        ),
    }
    per_application = (
        join_lookup(records, date_filters, ["run_id"], counted_on=pages)
        .groupBy("run_id", "application_number")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max("page_number").alias("highest_page"),
            F.min("total_count").alias("min_total_count"),
            F.max("total_count").alias("max_total_count"),
        )
    )
    per_run = per_application.groupBy("run_id").agg(
        F.count_if(
            F.col("application_number").isNotNull() & (F.col("record_count") > 1)
        ).alias("repeated_numbers"),
        *[F.sum(name).alias(name) for name in count_exprs],
        F.max("highest_page").alias("highest_page"),
        F.min("min_total_count").alias("min_total_count"),
        F.max("max_total_count").alias("max_total_count"),
    )
    return (
        runs.join(per_run, "run_id", "left")
        .fillna(0, [*count_exprs, "repeated_numbers"])
        .select(
            "run_id",
            "good_pages",
            "bad_pages",
            (F.greatest("highest_page", F.lit(0)) - F.col("numbered_pages")).alias(
                "missing_pages"
            ),
            "record_count",
            "repeated_numbers",
            "min_total_count",
            "max_total_count",
            "before_filter",
        )
    )


def latest_fetched_versions(pages: DataFrame) -> DataFrame:
    """Return each application's latest version across valid pages, with its occurrence count and fetch time range."""
    provenance_columns = ("fetched_at", "run_id", "page_number", "position")
    records = stage_applications(raw_records(pages, STAGED_FIELDS), *provenance_columns)
    return latest_per_application(
        records.select(*HEADLINE_COLUMNS, "date_last_updated", *provenance_columns),
        ["date_last_updated", *provenance_columns],
        F.count("*").alias("sightings"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    ).drop(*provenance_columns)


def diff_runs(
    pages: DataFrame, new_run: LoadedRun | None = None, old_run: LoadedRun | None = None
) -> DataFrame:
    """Return applications that differ between two runs, comparing each application's last record in each run."""
    in_new_run, in_old_run = (
        run.read_page() if run else F.lit(False) for run in (new_run, old_run)
    )
    raw = raw_records(
        repartition_selection(pages.where(in_new_run | in_old_run)), STAGED_FIELDS
    )
    records = stage_applications(
        raw, "datelastupdated", "run_id", "page_number", "position"
    )
    payload = F.struct(*HEADLINE_COLUMNS[1:], "datelastupdated")
    sort_key = F.struct("page_number", "position")
    comparison = (
        records.where(F.col("application_number").isNotNull())
        .groupBy("application_number")
        .agg(
            F.max_by(payload, F.when(in_old_run, sort_key)).alias("old"),
            F.max_by(payload, F.when(in_new_run, sort_key)).alias("new"),
        )
    )
    before, after = F.col("old"), F.col("new")
    return comparison.where(~before.eqNullSafe(after)).select(
        "application_number",
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        before["application_status"].alias("old_status"),
        after["application_status"].alias("new_status"),
        before["development_cost"].alias("old_cost"),
        after["development_cost"].alias("new_cost"),
    )
