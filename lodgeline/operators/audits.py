"""Data quality audits to run on a new extract before building on it. They report issues without removing records."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from lodgeline.functions.dates import (
    parse_compact_date,
    parse_date,
    parse_day_first_date,
    parse_timestamp,
)
from lodgeline.functions.rows import stack_columns
from lodgeline.functions.text import has_text, is_blank
from lodgeline.operators.coverage import MANDATE_DAY
from lodgeline.operators.joins import broadcast_if_small, union_all
from lodgeline.operators.labels import label_counts
from lodgeline.operators.repeats import filter_duplicate_candidates
from lodgeline.operators.staging import flatten_records, stage_applications
from lodgeline.schemas import RAW_RECORD

# Raw fields required for volume and timeline metrics.
ESSENTIAL_FIELDS = {
    "lodgement_date": "lodgementdate",
    "decision_date": "determinationdate",
    "status": "applicationstatus",
    "council": "council.councilname",
    "category": "developmentcategory",
}
DATE_FIELDS = (
    "submissiondate",
    "lodgementdate",
    "determinationdate",
    "datelastupdated",
)


def _record_digest() -> Column:
    """Return the SHA-256 of a raw record, to shuffle 32 bytes instead of the full record and its locations."""

    def normalize_negative_zero(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, ArrayType):
            return F.transform(
                value,
                lambda element: normalize_negative_zero(element, data_type.elementType),
            )
        if isinstance(data_type, StructType):
            fields = [
                normalize_negative_zero(value[field.name], field.dataType)
                for field in data_type
            ]
            return F.when(
                value.isNotNull(),
                F.struct(*[field.alias(str(i)) for i, field in enumerate(fields)]),
            )
        return value + 0.0 if isinstance(data_type, DoubleType) else value

    normalized_record = normalize_negative_zero(F.struct(*RAW_RECORD.names), RAW_RECORD)
    return F.unhex(F.sha2(F.to_json(normalized_record), 256))


def _variants_per_number(raw: DataFrame) -> DataFrame:
    """Count total `records` and distinct records (`variants`) per duplicated application number and council."""
    return (
        filter_duplicate_candidates(stage_applications(raw, *RAW_RECORD.names))
        .groupBy("application_number", "council_name", _record_digest())
        .count()
        .groupBy("application_number", "council_name")
        .agg(F.sum("count").alias("records"), F.count("*").alias("variants"))
    )


def duplicates_by_council(raw: DataFrame) -> DataFrame:
    """Count exact duplicates and null, duplicated or conflicting application numbers per council.

    Duplicated and conflicting numbers are detected across all councils.
    """
    has_number = F.col("application_number").isNotNull()
    # After aggregation, an application number has one row per council regardless of its record count.
    number_window = Window.partitionBy("application_number")
    duplicate_stats = _variants_per_number(raw).select(
        "council_name",
        (F.col("records") - F.col("variants")).alias("copies"),
        (has_number & (F.sum("records").over(number_window) > 1)).alias("repeated"),
        (has_number & (F.sum("variants").over(number_window) > 1)).alias("conflicting"),
    )
    records = stage_applications(raw).select(
        "council_name", (~has_number).alias("unnumbered")
    )
    return (
        union_all([records, duplicate_stats])
        .groupBy("council_name")
        .agg(
            F.count("unnumbered").alias("record_count"),
            F.coalesce(F.sum("copies"), F.lit(0)).alias("duplicate_rows"),
            F.count_if("unnumbered").alias("null_numbers"),
            F.count_if("repeated").alias("repeated_numbers"),
            F.count_if("conflicting").alias("conflicting_numbers"),
        )
    )


def null_rates(
    raw: DataFrame, fields: Mapping[str, str] = ESSENTIAL_FIELDS
) -> DataFrame:
    """Return the null count, blank count and combined missing rate for each text field."""
    field_stats = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("record_count"),
            F.count_if(F.col(column).isNull()).alias("null_count"),
            F.count_if(is_blank(F.col(column))).alias("blank_count"),
        )
        for name, column in fields.items()
    ]
    rate = F.try_divide(F.col("null_count") + F.col("blank_count"), "record_count")
    return (
        raw.agg(F.array(*field_stats).alias("fields"))
        .select(F.inline("fields"))
        .withColumn("missing_rate", rate)
    )


def date_formats(raw: DataFrame) -> DataFrame:
    """Return the value count and date range for each date field and detected format."""
    text = F.col("text")
    parsers = {
        "iso_date": parse_date(text),
        "iso_timestamp": parse_timestamp(text).cast("date"),
        "day_first": parse_day_first_date(text),
        "compact": parse_compact_date(text),
    }
    # The formats differ in length or separator, so only one parser needs to run per value.
    likely_format = (
        F.when(F.octet_length(text) > 10, "iso_timestamp")
        .when(F.octet_length(text) == 8, "compact")
        .when(text.contains("/"), "day_first")
        .otherwise("iso_date")
    )
    parsed_date = F.coalesce(
        *[
            F.when(F.col("likely_format") == name, parsed)
            for name, parsed in parsers.items()
        ]
    )
    date_format = (
        F.when(F.col("day").isNotNull(), F.col("likely_format"))
        .when(text.isNull(), "null")
        .when(is_blank(text), "blank")
        .otherwise("unparseable")
    )
    return (
        raw.select(
            stack_columns(
                {name: F.col(name) for name in DATE_FIELDS}, "column_name", "text"
            )
        )
        .withColumn("likely_format", likely_format)
        .withColumn("day", parsed_date)
        .groupBy("column_name", date_format.alias("date_format"))
        .agg(
            F.count("*").alias("value_count"),
            F.min("day").alias("earliest"),
            F.max("day").alias("latest"),
        )
    )


def date_order_counts(records: DataFrame, *dimensions: str) -> DataFrame:
    """Count records per group by the presence and order of their lodgement and decision dates."""
    lodged = F.col("lodgement_date")
    decided = F.col("decision_date")
    return records.groupBy(*dimensions).agg(
        F.count_if(decided >= lodged).alias("in_order"),
        F.count_if(decided < lodged).alias("decision_before_lodgement"),
        F.count_if(decided.isNotNull() & lodged.isNull()).alias(
            "decision_without_lodgement"
        ),
        F.count_if(decided.isNull() & lodged.isNotNull()).alias(
            "lodgement_without_decision"
        ),
        F.count_if(decided.isNull() & lodged.isNull()).alias("neither_date"),
    )


def _metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    totals = df.agg(
        *[F.coalesce(value, F.lit(0)).alias(name) for name, value in aggregates.items()]
    )
    return totals.select(
        stack_columns({name: F.col(name) for name in aggregates}, "metric", "n")
    )


def extract_checklist(raw: DataFrame, allowed_labels: DataFrame) -> DataFrame:
    """Return summary counts for grain, missing values, date parsing, date order, categories, statuses and coverage."""
    number_counts = (
        _variants_per_number(raw)
        .groupBy("application_number")
        .agg(F.sum("records").alias("copies"), F.sum("variants").alias("variants"))
    )
    grain_metrics = _metrics(
        number_counts,
        repeated_rows=F.sum(F.col("copies") - F.col("variants")),
        repeated_numbers=F.count_if(
            F.col("application_number").isNotNull() & (F.col("copies") > 1)
        ),
    )

    records = flatten_records(raw, *RAW_RECORD.names)
    lodged = F.col("lodgement_date")
    decided = F.col("decision_date")
    has_value = {
        name: has_text(F.col(column)) for name, column in ESSENTIAL_FIELDS.items()
    }
    is_unparseable = (has_value["lodgement_date"] & lodged.isNull()) | (
        has_value["decision_date"] & decided.isNull()
    )
    record_metrics = _metrics(
        records,
        records=F.count("*"),
        incomplete=F.count_if(~reduce(operator.and_, has_value.values())),
        unreadable_dates=F.count_if(is_unparseable),
        negative_timelines=F.count_if(decided < lodged),
        one_date_only=F.count_if(lodged.isNull() != decided.isNull()),
        before_mandate=F.count_if(lodged < MANDATE_DAY),
    )

    label_lookup = allowed_labels.select(
        "field_name", F.col("label").alias("raw_value"), "label"
    ).distinct()
    observed = label_counts(
        records, ["council", "category", "application_type", "status"]
    )
    observed = observed.join(
        broadcast_if_small(label_lookup), ["field_name", "raw_value"], "left"
    ).dropna(subset="raw_value")

    def count_unknown(field: str) -> Column:
        return F.sum(
            F.when(
                (F.col("field_name") == field) & F.col("label").isNull(),
                F.col("value_count"),
            )
        )

    label_metrics = _metrics(
        observed,
        councils=F.count_if(F.col("field_name") == "council"),
        unknown_categories=count_unknown("category"),
        unknown_types=count_unknown("application_type"),
        unknown_statuses=count_unknown("status"),
    )
    return union_all([record_metrics, grain_metrics, label_metrics])
