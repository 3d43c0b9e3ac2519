"""Paginate the feed. A run's first page reports the page count, so pages are requested in successive batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.operators.joins import union_all
from lodgeline.operators.runs import run_settings
from lodgeline.sources.envelopes import is_valid_page, validate_pages
from lodgeline.sources.feed import PAGE_KEY, HttpFeed, request_headers
from lodgeline.storage.scratch import materialize

# Each batch is materialized before the next starts, so this limits the pages refetched after an executor is lost.
MAX_PAGES_PER_BATCH = 10_000


def page_requests(page_ranges: DataFrame) -> DataFrame:
    """Explode each row of run settings into one request, with headers, per page from `first_page` to `last_page`."""
    headers = request_headers(
        F.col("page_size"), F.col("page_number"), F.col("date_filter")
    )
    pages = page_ranges.withColumn(
        "page_number", F.explode(F.sequence("first_page", "last_page"))
    )
    return pages.select(*PAGE_KEY, headers.alias("headers"), "open_ended")


def planned_pages(runs: DataFrame) -> DataFrame:
    """List the pages each run may request. For a full-feed run, only the first page is known in advance."""
    page_numbers = F.sequence(F.lit(1), F.coalesce("page_limit", F.lit(1)))
    return run_settings(runs).select(
        "run_id", F.explode(page_numbers).alias("page_number")
    )


def _next_ranges(page_ranges: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the next page range for each run that neither failed nor finished in this batch."""
    is_last_page = F.coalesce(
        F.col("page_number") >= F.col("total_pages"), F.lit(False)
    )
    progress = (
        validate_pages(pages)
        .groupBy("run_id")
        .agg(
            F.count_if(is_valid_page() & ~is_last_page).alias("pages_passed"),
            F.max_by("total_pages", "page_number").alias("total_pages"),
            F.max_by("record_count", "page_number").alias("final_records"),
        )
    )
    last_fetched = F.col("last_page")
    page_limit = F.col("page_limit")
    # If the feed reports no page count, a full-feed run continues until it reaches an empty page.
    end_page = F.coalesce(
        F.least(page_limit, "total_pages"),
        F.when(F.col("final_records") > 0, last_fetched + MAX_PAGES_PER_BATCH),
    )
    return (
        page_ranges.join(progress, "run_id")
        .where(
            (F.col("pages_passed") == last_fetched - F.col("first_page") + 1)
            & (end_page > last_fetched)
        )
        .withColumns(
            {
                "first_page": last_fetched + 1,
                "last_page": F.least(end_page, last_fetched + MAX_PAGES_PER_BATCH),
            }
        )
        .withColumn("open_ended", page_limit.isNull() & F.col("total_pages").isNull())
        .select(*page_ranges.columns)
    )


def fetch_runs(runs: DataFrame, feed: HttpFeed) -> DataFrame:
    """Fetch the pages of all runs and return the materialized responses, including failures."""
    first_page = F.lit(1).cast("bigint")
    initial_range = {
        "first_page": first_page,
        "last_page": first_page,
        "open_ended": F.col("page_limit").isNull(),
    }
    page_ranges = run_settings(runs).withColumns(initial_range)
    response_batches = []
    while True:
        response_batches.append(
            materialize(feed.answer(page_requests(page_ranges)), "responses")
        )
        page_ranges = materialize(
            _next_ranges(page_ranges, response_batches[-1]), "page-ranges"
        )
        if page_ranges.isEmpty():
            return union_all(response_batches)
