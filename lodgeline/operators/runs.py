"""Determine the outcome of each ingest run.

A run reads pages sequentially from page 1. It completes after its last page, or after a page whose
number reaches the `TotalPages` reported on that page. It fails at the first missing or invalid page.
Pages after the point of completion or failure are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.functions.text import stripped
from lodgeline.operators.checks import (
    has_any_violation,
    category_violation_conditions,
    field_violation_conditions,
)
from lodgeline.operators.joins import broadcast_if_small, join_lookup, prefilter
from lodgeline.operators.ordered import max_before, build_ordered_groups
from lodgeline.operators.skew import repartition_selection
from lodgeline.operators.staging import STAGED_FIELDS, stage_with_types
from lodgeline.sources.envelopes import (
    is_valid_page,
    validate_pages,
    parse_pages,
    raw_records,
)
from lodgeline.storage.scratch import materialize

# Pagination limits for a run's feed requests.
MAX_PAGE_COUNT = 50
SNAPSHOT_PAGE_SIZE = 100
DEFAULT_SAMPLE_SIZE = 50
MAX_SAMPLE_SIZE = 100

# Aggregate pages per block, then per run, so a full-feed run never lands in a single window partition.
PAGES_PER_BLOCK = 4096

# Successive lookback sizes, in runs, when searching for the latest successful run before scanning the full history.
SEARCH_DEPTHS = (8, 128)


@dataclass(frozen=True, order=True)
class LoadedRun:
    """A completed, non-empty run. Sorts by start time (a fixed-width ISO string), then by run ID."""

    started_at: str
    run_id: int
    pages_read: int = field(compare=False)
    record_limit: int | None = field(compare=False)
    date_filter: str | None = field(compare=False)

    def read_page(self) -> Column:
        """Return a predicate matching the pages read by this run."""
        return (F.col("run_id") == self.run_id) & F.col("page_number").between(
            1, self.pages_read
        )

    def precedes_run(self) -> Column:
        """Return a predicate matching runs newer than this one."""
        started_at = F.lit(self.started_at).cast("timestamp_ntz")
        wins_tiebreak = (F.col("started_at") == started_at) & (
            F.col("run_id") > self.run_id
        )
        return (F.col("started_at") > started_at) | wins_tiebreak


def is_sample() -> Column:
    """Return a predicate matching single-page sample runs. A null page count requests the full feed."""
    return F.coalesce(F.col("page_count") <= 1, F.lit(False))


def is_loaded() -> Column:
    """Return a predicate matching completed, non-empty runs in the output of `run_outcomes`."""
    return F.col("outcome") == "loaded"


def _clamped(column_name: str, highest: int) -> Column:
    value = F.col(column_name)
    return F.when(value < 1, 1).when(value > highest, highest).otherwise(value)


def run_settings(runs: DataFrame) -> DataFrame:
    """Return each run's effective `page_limit` (null for the full feed), `page_size` and `date_filter`."""
    sample_size = F.coalesce(
        _clamped("sample_size", MAX_SAMPLE_SIZE), F.lit(DEFAULT_SAMPLE_SIZE)
    )
    return runs.select(
        "run_id",
        "started_at",
        _clamped("page_count", MAX_PAGE_COUNT).cast("bigint").alias("page_limit"),
        F.when(is_sample(), sample_size)
        .otherwise(SNAPSHOT_PAGE_SIZE)
        .alias("page_size"),
        stripped(F.col("updated_from")).alias("date_filter"),
    )


def _merge_page_ranges(
    page_ranges: DataFrame, group: Sequence[str], start: Column
) -> DataFrame:
    """Merge each group's page ranges into one, summing the counts of ranges reachable from page `start`.

    A range is reachable only if pagination continued past every page between `start` and its `first_page`.
    """
    prior_window = (
        Window.partitionBy(*group)
        .orderBy("first_page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_reachable = (
        F.coalesce(F.sum("pages_passed").over(prior_window), F.lit(0))
        == F.col("first_page") - start
    )
    count_columns = ("pages_passed", "pages_read", "record_count")
    return (
        page_ranges.withColumn("reached", is_reachable)
        .groupBy(*group)
        .agg(
            *[
                F.sum(F.when(F.col("reached"), F.col(name))).alias(name)
                for name in count_columns
            ],
            F.max("highest_page").alias("highest_page"),
        )
    )


def run_outcomes(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each run's settings, `outcome`, `pages_read`, `record_count` and `failed_page`.

    The outcome is 'loaded', 'empty' or 'failed'. Response bodies are parsed map-side, so only a few
    numeric values per page are shuffled.
    """
    settings = run_settings(runs)
    page_limits = settings.select(
        "run_id",
        F.col("page_limit").alias("page_number"),
        F.lit(True).alias("at_limit"),
    )
    page_number = F.col("page_number")
    is_last_page = F.coalesce(
        F.col("at_limit"), page_number >= F.col("total_pages"), F.lit(False)
    )
    page_stats = (
        validate_pages(pages.where(page_number >= 1))
        .join(broadcast_if_small(page_limits), ["run_id", "page_number"], "left")
        .select(
            "run_id",
            (page_number - F.pmod(page_number - 1, F.lit(PAGES_PER_BLOCK))).alias(
                "block_start"
            ),
            page_number.alias("first_page"),
            page_number.alias("highest_page"),
            is_valid_page().cast("int").alias("pages_read"),
            (is_valid_page() & ~is_last_page).cast("int").alias("pages_passed"),
            "record_count",
        )
    )
    block_stats = _merge_page_ranges(
        page_stats, ["run_id", "block_start"], F.col("block_start")
    )
    run_stats = _merge_page_ranges(
        block_stats.withColumnRenamed("block_start", "first_page"), ["run_id"], F.lit(1)
    )

    pages_read = F.col("pages_read")
    read_full_feed = F.col("page_limit").isNull() & pages_read.eqNullSafe(
        F.col("highest_page")
    )
    failed = ~((pages_read > F.col("pages_passed")) | read_full_feed)
    return (
        settings.join(run_stats, "run_id", "left")
        .fillna(0, ["pages_passed", "pages_read", "record_count"])
        .select(
            *settings.columns,
            F.when(failed, "failed")
            .when(F.col("record_count") == 0, "empty")
            .otherwise("loaded")
            .alias("outcome"),
            "pages_read",
            "record_count",
            F.when(failed, pages_read + 1).alias("failed_page"),
        )
    )


def with_current_run(outcomes: DataFrame) -> DataFrame:
    """Add `current_run_id`: the raw table's source run after each run, or null before the first load."""
    load_key = F.when(is_loaded(), F.struct("started_at", "run_id"))
    ordered_runs = (
        build_ordered_groups(outcomes, [], ["started_at", "run_id"])
        .scan(earlier_load=max_before(load_key))
        .rows()
    )
    return ordered_runs.withColumn(
        "current_run_id", F.coalesce(load_key, "earlier_load")["run_id"]
    ).drop("earlier_load")


def pages_read_by(outcomes: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the pages successfully read by the runs in a materialized outcomes table."""
    joined = join_lookup(pages, outcomes.select("run_id", "pages_read"), ["run_id"])
    return joined.where(F.col("page_number").between(1, F.col("pages_read"))).drop(
        "pages_read"
    )


def passing_runs(loaded_runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the loaded runs whose records pass all staging tests, validating all runs in a single pass."""
    loaded_runs = materialize(loaded_runs, "loaded-runs")
    records = stage_with_types(
        raw_records(pages_read_by(loaded_runs, pages), STAGED_FIELDS), "run_id"
    )
    is_invalid = (F.count("*") > 1) | F.bool_or(
        has_any_violation(
            {**field_violation_conditions(), **category_violation_conditions()}
        )
    )
    checked_keys = records.groupBy("run_id", "application_number").agg(
        is_invalid.alias("faulty")
    )
    return loaded_runs.join(
        checked_keys.where("faulty").select("run_id").distinct(), "run_id", "left_anti"
    )


def _latest_runs(runs: DataFrame, count: int) -> DataFrame:
    return runs.orderBy(F.desc("started_at"), F.desc("run_id")).limit(count)


def collect_latest_runs(loaded_runs: DataFrame, count: int = 1) -> list[LoadedRun]:
    """Collect the latest `count` runs from a DataFrame of loaded run outcomes, newest first."""
    record_limit = F.col("page_limit") * F.col("page_size")
    rows = (
        _latest_runs(loaded_runs, count)
        .select("started_at", "run_id", "pages_read", record_limit, "date_filter")
        .collect()
    )
    return [
        LoadedRun(started_at.isoformat(timespec="microseconds"), *rest)
        for started_at, *rest in rows
    ]


def find_latest_loaded_runs(
    runs: DataFrame, pages: DataFrame, count: int = 1, *, tested: bool = False
) -> dict[LoadedRun, DataFrame]:
    """Return the latest `count` loaded runs, newest first, each mapped to the pages it read.

    Recent runs are searched first because they almost always suffice and the scan can be pruned to their pages.
    The full history is parsed only as a fallback. If `tested` is set, only runs that pass the staging tests
    qualify, and pages are parsed once and materialized for outcome evaluation, testing and loading.
    """
    pages_by_run: dict[LoadedRun, DataFrame] = {}

    def search_runs(candidate_runs: DataFrame, candidate_pages: DataFrame) -> None:
        parsed = parse_pages(candidate_pages) if tested else candidate_pages
        loaded = run_outcomes(candidate_runs, parsed).where(is_loaded())
        for run in collect_latest_runs(
            passing_runs(loaded, parsed) if tested else loaded,
            count - len(pages_by_run),
        ):
            pages_by_run[run] = parsed.where(run.read_page())

    recent_ids = [
        row.run_id
        for row in _latest_runs(runs, SEARCH_DEPTHS[-1]).select("run_id").collect()
    ]
    for start, end in pairwise((0, *SEARCH_DEPTHS)):
        if len(pages_by_run) < count and recent_ids[start:end]:
            in_batch = F.col("run_id").isin(recent_ids[start:end])
            search_runs(
                runs.where(in_batch), repartition_selection(pages.where(in_batch))
            )
    if len(pages_by_run) < count and len(recent_ids) == SEARCH_DEPTHS[-1]:
        is_older = ~F.col("run_id").isin(recent_ids)
        search_runs(
            runs.where(is_older), prefilter(pages, runs.where(is_older), "run_id")
        )
    return pages_by_run
