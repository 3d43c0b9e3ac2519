"""Apply the feed's documented filters to records that are already loaded.

A filter's conditions are combined with AND. Bounds are inclusive, null or empty settings are ignored,
and a null value fails any condition on its column.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time
from functools import reduce
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lodgeline.functions.dates import calendar_day, timestamp_ntz_literal
from lodgeline.operators.joins import union_all
from lodgeline.schemas import INPUT_TABLES
from lodgeline.storage.scratch import materialize

# List and range filter settings, mapped to the record columns they apply to.
_LISTS = {
    "application_numbers": "application_number",
    "councils": "council_name",
    "categories": "development_category",
    "application_types": "application_type",
    "statuses": "application_status",
}
_RANGES = {
    "cost": "development_cost",
    "submitted": "submission_date",
    "lodged": "lodgement_date",
    "decided": "decision_date",
    "updated": "update_day",
}

FILTERS_PER_SCAN = 200


def updated_since(applications: DataFrame, day: str | None) -> DataFrame:
    """Return rows last updated on or after `day` (`yyyy-MM-dd`), or all rows if `day` is blank or None."""
    if not (day and day.strip()):
        return applications
    midnight = datetime.combine(date.fromisoformat(day.strip()), time())
    return applications.where(
        F.col("date_last_updated") >= timestamp_ntz_literal(midnight)
    )


def _build_filter_condition(settings: Mapping[str, Any]) -> Column:
    conditions = [
        F.col(column).isin(settings[name])
        for name, column in _LISTS.items()
        if settings.get(name)
    ]
    for name, column in _RANGES.items():
        for suffix, compare in (("from", operator.ge), ("to", operator.le)):
            if (bound := settings.get(f"{name}_{suffix}")) is not None:
                conditions.append(
                    compare(
                        F.col(column),
                        calendar_day(bound) if isinstance(bound, date) else bound,
                    )
                )
    return reduce(operator.and_, conditions, F.lit(True))


def _with_update_day(records: DataFrame) -> DataFrame:
    return records.withColumn("update_day", F.col("date_last_updated").cast("date"))


def filter_records(records: DataFrame, **settings: Any) -> DataFrame:
    """Return records that match one filter. Settings are named after saved filter columns, e.g. `cost_from=1e6`."""
    unknown_settings = settings.keys() - set(INPUT_TABLES["saved_filters"].names[1:])
    if unknown_settings:
        raise ValueError(
            f"Unknown filter settings: {', '.join(sorted(unknown_settings))}"
        )
    return (
        _with_update_day(records)
        .where(_build_filter_condition(settings))
        .drop("update_day")
    )


def apply_saved_filters(records: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Return one row per record and matching saved filter, tagged with the `filter_id`.

    Filters are evaluated in a single scan that needs no shuffle and emits rows only for matches. More than
    `FILTERS_PER_SCAN` filters are batched into several scans to keep the query plan size bounded.
    """

    def apply_batch(filter_rows: Sequence[Row]) -> DataFrame:
        id_exprs = [
            F.when(_build_filter_condition(row.asDict()), row.filter_id)
            for row in filter_rows
        ]
        matching_ids = F.array_compact(F.array(*id_exprs).cast("array<bigint>"))
        return _with_update_day(records).select(
            F.explode(matching_ids).alias("filter_id"), *records.columns
        )

    filter_rows = saved_filters.take(FILTERS_PER_SCAN + 1)
    if len(filter_rows) <= FILTERS_PER_SCAN:
        return apply_batch(filter_rows)
    batches = batched(saved_filters.toLocalIterator(), FILTERS_PER_SCAN)
    return union_all(
        materialize(apply_batch(filter_rows), "filter-matches")
        for filter_rows in batches
    )
