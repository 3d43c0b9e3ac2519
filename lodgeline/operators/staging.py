"""Flatten nested raw records, then rename and cast their columns. No filtering or deduplication is applied."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.dates import parse_date, parse_timestamp
from lodgeline.functions.numbers import to_cents, to_whole
from lodgeline.functions.text import label_key, parse_flag

APPLICATIONS_VIEW = "stg_applications"
CATEGORIES_VIEW = "stg_categories"

# Staged column name -> raw field, for fields that only need renaming.
_RENAMED = {
    "application_number": "planningportalapplicationnumber",
    "council_name": "council.councilname",
    "application_status": "applicationstatus",
    "application_type": "applicationtype",
    "development_cost": "costofdevelopment",
    "number_of_new_dwellings": "numberofnewdwellings",
    "number_of_storeys": "numberofstoreys",
}
_DATES = {
    "submission_date": "submissiondate",
    "lodgement_date": "lodgementdate",
    "decision_date": "determinationdate",
}

# Raw columns read by the staging models.
STAGED_FIELDS = (
    *[source.split(".")[0] for source in _RENAMED.values()],
    "datelastupdated",
    "developmenttype",
)

# Columns shown for each record in extracts.
HEADLINE_COLUMNS = (
    "application_number",
    "council_name",
    "application_status",
    "application_type",
    "development_cost",
)


def stage_applications(
    raw: DataFrame, *extra_columns: Column | str, strict: bool = False
) -> DataFrame:
    """Flatten each record to eight allow-listed columns plus `extra_columns`, so location details can't leak.

    An unparseable update timestamp becomes null or, if `strict` is set, fails the job that evaluates it.
    """
    raw_timestamp = F.col("datelastupdated")
    updated_at = parse_timestamp(raw_timestamp)
    if strict:
        parse_error = F.raise_error(
            F.format_string("Unreadable update time: '%s'", raw_timestamp)
        )
        updated_at = F.coalesce(
            updated_at, F.when(raw_timestamp.isNotNull(), parse_error)
        )
    renamed_columns = [F.col(source).alias(name) for name, source in _RENAMED.items()]
    return raw.select(
        *renamed_columns, updated_at.alias("date_last_updated"), *extra_columns
    )


def stage_with_types(raw: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Stage applications with an additional `development_types` string array column."""
    return stage_applications(
        raw,
        F.col("developmenttype.developmenttype").alias("development_types"),
        *extra_columns,
    )


def stage_categories(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each record's development types into one row per element, including null elements."""
    return raw.select(
        F.col(_RENAMED["application_number"]).alias("application_number"),
        F.explode("developmenttype.developmenttype").alias("development_type"),
        *extra_columns,
    )


def flatten_records(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten all fields used in analyses and parse the dates. Spark prunes unused columns.

    Operators that take `records` expect this schema. `parcels` lists the lot and plan of each location.
    """
    return stage_with_types(
        raw,
        F.col("developmentcategory").alias("development_category"),
        *[parse_date(F.col(source)).alias(name) for name, source in _DATES.items()],
        parse_flag(F.col("subdivisionflag")).alias("subdivision_flag"),
        parse_flag(F.col("variationflag")).alias("variation_flag"),
        F.col("location.lotplan").alias("parcels"),
        *extra_columns,
    )


def main_development_type() -> Column:
    """Return a flattened record's first development type, or null if it has none."""
    return F.get("development_types", 0)


def distinct_development_types() -> Column:
    """Return a flattened record's distinct non-null development types, or an empty array if it has none."""
    non_null_types = F.array_except(
        "development_types", F.array(F.lit(None).cast("string"))
    )
    return F.coalesce(non_null_types, F.array())


def type_fields(raw: DataFrame) -> DataFrame:
    """Cast dates, amounts and flags to their target types. `bad_values` counts failed conversions per row."""
    conversions = {
        **{name: (source, parse_date) for name, source in _DATES.items()},
        "development_cost": ("costofdevelopment", to_cents),
        "number_of_new_dwellings": ("numberofnewdwellings", to_whole),
        "number_of_storeys": ("numberofstoreys", to_whole),
        "subdivision_flag": ("subdivisionflag", parse_flag),
        "variation_flag": ("variationflag", parse_flag),
    }
    typed = raw.withColumns(
        {
            name: convert(F.col(source))
            for name, (source, convert) in conversions.items()
        }
    )
    cast_failures = [
        F.col(source).isNotNull() & F.col(name).isNull()
        for name, (source, _) in conversions.items()
    ]
    return typed.select(
        F.col(_RENAMED["application_number"]).alias("application_number"),
        *conversions,
        reduce(operator.add, [flag.cast("int") for flag in cast_failures]).alias(
            "bad_values"
        ),
    )


def with_label_keys(records: DataFrame) -> DataFrame:
    """Return each record's original labels alongside keys with normalized case and whitespace."""
    label_columns = {
        "council_key": "council_name",
        "status_key": "application_status",
        "type_key": "application_type",
        "category_key": "development_category",
    }
    key_columns = [
        label_key(F.col(label)).alias(name) for name, label in label_columns.items()
    ]
    return records.select("application_number", *label_columns.values(), *key_columns)
