"""Export the marts as CSV files and compute the dashboard from those files alone."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lodgeline.operators import dashboard, marts
from lodgeline.operators.joins import union_all
from lodgeline.plans.build import SNAPSHOT_SUMMARY
from lodgeline.session import run_concurrently
from lodgeline.storage.scratch import materialize
from lodgeline.storage.site import CsvFile, Site
from lodgeline.storage.warehouse import WarehouseSnapshot

COUNCIL_FILE = "council_activity"
CATEGORY_FILE = "category_activity"
METADATA_FILE = "snapshot_metadata"

_KEYS = {COUNCIL_FILE: marts.COUNCIL_KEYS, CATEGORY_FILE: marts.CATEGORY_KEYS}
_MEASURES_SCHEMA = (
    "application_count bigint, total_development_cost double, average_development_cost double, "
    "latest_source_updated_at timestamp_ntz"
)
_METADATA_SCHEMA = (
    "export_generated_at timestamp, snapshot_record_limit bigint, application_last_updated_from string, "
    "total_applications bigint, distinct_councils bigint, "
    "date_last_updated_min timestamp_ntz, date_last_updated_max timestamp_ntz"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Provenance:
    """A snapshot's fetch settings and export time (default: now). Recorded as metadata, not applied as filters."""

    record_limit: int | None = None
    updated_from: str | None = None
    generated_at: datetime | None = None


def _mart_file(mart: DataFrame, keys: Sequence[str]) -> CsvFile:
    """Build a CSV of only the allow-listed aggregate columns, sorted by all keys so exports can be diffed."""
    return CsvFile(mart.select(*keys, *marts.MEASURES), keys)


def metadata_file(summary: DataFrame, generated_at: datetime | None = None) -> CsvFile:
    """Build the metadata CSV: the export timestamp (default: now) followed by the snapshot summary."""
    export_timestamp = (
        F.current_timestamp() if generated_at is None else F.lit(generated_at)
    )
    return CsvFile(summary.select(export_timestamp.alias("export_generated_at"), "*"))


def export_snapshot(
    site: Site,
    council_mart: DataFrame,
    category_mart: DataFrame,
    summary: DataFrame,
    generated_at: datetime | None,
) -> dict[str, int]:
    """Overwrite the previous export with both marts and the snapshot summary, and return row counts per file."""
    row_counts = site.publish(
        {
            COUNCIL_FILE: _mart_file(council_mart, marts.COUNCIL_KEYS),
            CATEGORY_FILE: _mart_file(category_mart, marts.CATEGORY_KEYS),
            METADATA_FILE: metadata_file(summary, generated_at),
        }
    )
    log.info("Rows exported: %s", row_counts)
    return row_counts


def export_built(
    site: Site, tables: WarehouseSnapshot, generated_at: datetime | None = None
) -> dict[str, int]:
    """Export the marts and summary from the warehouse's latest build."""
    table_names = (marts.COUNCIL_MART, marts.CATEGORY_MART, SNAPSHOT_SUMMARY)
    return export_snapshot(
        site, *[tables.read(name) for name in table_names], generated_at
    )


def export_records(
    site: Site, records: DataFrame, provenance: Provenance
) -> dict[str, int]:
    """Export marts from staged records without running data tests. The council mart and summary share one scan."""
    council_totals, category_mart = run_concurrently(
        site.spark,
        lambda: materialize(marts.council_totals(records), "council-totals"),
        lambda: marts.category_activity(records),
    )
    summary = marts.summarize_totals(
        council_totals, provenance.record_limit, provenance.updated_from
    )
    council_mart = marts.finalize_mart(council_totals, marts.COUNCIL_KEYS)
    return export_snapshot(
        site, council_mart, category_mart, summary, provenance.generated_at
    )


def _read_mart_file(site: Site, name: str) -> DataFrame:
    return site.read(
        name, ", ".join([*[f"{key} string" for key in _KEYS[name]], _MEASURES_SCHEMA])
    )


def read_exported_lines(site: Site) -> DataFrame:
    """Read the rows of both mart files with their `file_name` and actual `line_number` in the file."""
    lines = union_all(
        _read_mart_file(site, name).withColumn("file_name", F.lit(name))
        for name in _KEYS
    )
    return lines.select(
        "file_name",
        "line_number",
        *marts.COUNCIL_KEYS,
        "development_type",
        *marts.MEASURES,
    )


def read_exported_summary(site: Site) -> DataFrame:
    """Read the single row of the metadata file."""
    return site.read(METADATA_FILE, _METADATA_SCHEMA).drop("line_number").limit(1)


@dataclass(frozen=True)
class Dashboard:
    """Dashboard views over the published files. Each mart has its own status filter; None means all statuses."""

    site: Site
    council_status: str | None = None
    category_status: str | None = None

    def summary(self) -> Row:
        """Return the snapshot's export time, fetch settings and coverage."""
        return read_exported_summary(self.site).first()

    def mart(self, name: str) -> DataFrame:
        """Read all rows of `COUNCIL_FILE` or `CATEGORY_FILE`."""
        return _read_mart_file(self.site, name).drop("line_number")

    def status(self, name: str) -> str | None:
        """Return the selected status filter for a mart."""
        return self.council_status if name == COUNCIL_FILE else self.category_status

    def status_choices(self) -> DataFrame:
        """Return the status filter options for each mart."""
        return dashboard.status_choices(*map(self.mart, _KEYS))

    def all_charts(self) -> DataFrame:
        """Return the bars of every chart for every status filter option."""
        return dashboard.all_charts(*map(self.mart, _KEYS))

    def ranking(self, name: str) -> DataFrame:
        """Return the top councils or development types by application count for the selected status."""
        label_col = "council_name" if name == COUNCIL_FILE else "development_type"
        return dashboard.totals_by(
            dashboard.filter_by_status(self.mart(name), self.status(name)),
            label_col,
            dashboard.TOP_BARS,
        )

    def detail_table(self, name: str) -> DataFrame:
        """Return a mart's rows for the selected status, sorted by application count descending."""
        filtered_mart = dashboard.filter_by_status(self.mart(name), self.status(name))
        return filtered_mart.orderBy(
            F.desc("application_count"), *map(F.asc_nulls_last, _KEYS[name])
        )
