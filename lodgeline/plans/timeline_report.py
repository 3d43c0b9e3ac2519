"""Build and publish a report of application volumes and decision timelines from the snapshot and deliveries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.errors import DataTestError
from lodgeline.functions.text import label_key
from lodgeline.operators.checks import ModelTests
from lodgeline.operators.merge import (
    DELIVERY_RANK,
    NUMBER,
    with_null_delivery_id,
    latest_per_application,
)
from lodgeline.operators.timelines import yearly_report
from lodgeline.plans.build import run_tests
from lodgeline.storage.site import CsvFile, Site
from lodgeline.storage.warehouse import Warehouse

REPORT = "timeline_report"
REPORTED_APPLICATIONS = "timeline_report_applications"
UNNUMBERED_RECORDS = "timeline_report_set_aside"

_DIMENSIONS = {"council": "council_name", "category": "development_category"}
_RANK = (*DELIVERY_RANK, "lodgement_date", "decision_date", *_DIMENSIONS.values())
_STAGING_TESTS = ModelTests(
    REPORTED_APPLICATIONS, required=(NUMBER,), unique_key=(NUMBER,)
)

log = logging.getLogger(__name__)


def _test_totals(report: DataFrame, application_count: int) -> None:
    totals = dict(report.groupBy("dimension").sum("application_count").collect())
    for dimension in _DIMENSIONS:
        if (total := totals.get(dimension, 0)) != application_count:
            raise DataTestError(
                f"By {dimension}, the report counts {total} of {application_count} applications."
            )


def publish_report(
    warehouse: Warehouse, site: Site, snapshot: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Stage the latest record per application, then build, test and publish the report and read the file back.

    Records without an application number are quarantined. If a data test fails, the tables and file are unchanged.
    """
    all_records = (
        with_null_delivery_id(snapshot)
        .select(NUMBER, *_RANK)
        .union(deliveries.select(NUMBER, *_RANK))
    )
    normalized_labels = {
        column: label_key(F.col(column)) for column in _DIMENSIONS.values()
    }
    with warehouse.update() as txn:
        staged, quarantined = txn.replace_all(
            {
                REPORTED_APPLICATIONS: latest_per_application(
                    all_records, _RANK
                ).withColumns(normalized_labels),
                UNNUMBERED_RECORDS: all_records.where(F.col(NUMBER).isNull()),
            }
        ).values()
        log.info("Records set aside for want of a number: %d", quarantined.count())
        run_tests(staged, _STAGING_TESTS).raise_on_failure()
        report = txn.replace(REPORT, yearly_report(staged, _DIMENSIONS))
        _test_totals(report, staged.count())
    site.publish({REPORT: CsvFile(report, ["dimension", "label", "lodgement_year"])})
    return site.read(REPORT, report.schema.toDDL()).drop("line_number")
