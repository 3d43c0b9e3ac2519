"""Input readers and date constants shared by the built-in queries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lodgeline.operators.staging import flatten_records, stage_applications
from lodgeline.session import allow_duplicate_json_keys
from lodgeline.sources.tables import read_table

# The raw table was loaded at the start of SNAPSHOT_DAY, so the last day it covers is the day before.
SNAPSHOT_DAY = date(2026, 1, 1)
LAST_DAY = SNAPSHOT_DAY - timedelta(days=1)
LAST_YEAR_START = date(LAST_DAY.year, 1, 1)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw applications snapshot."""
    return read_table(spark, data_dir, "raw_applications")


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot as staged applications."""
    return stage_applications(read_raw(spark, data_dir))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot as flattened records."""
    return flatten_records(read_raw(spark, data_dir))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily updates as flattened records, with `delivery_id` and `received_at`."""
    return flatten_records(
        read_table(spark, data_dir, "application_updates"), "delivery_id", "received_at"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed responses and configure the session to allow duplicate JSON keys when parsing them."""
    allow_duplicate_json_keys(spark)
    return read_table(spark, data_dir, "feed_pages")


def read_runs_and_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ingest run settings and the corresponding feed responses."""
    return read_table(spark, data_dir, "ingest_runs"), read_pages(spark, data_dir)
