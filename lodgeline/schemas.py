"""Schemas for feed records and input tables."""

from __future__ import annotations

import re
from collections.abc import Container

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_TEXTS = ArrayType(StringType())
_NUMBER = DoubleType()
_DAY = DateType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def make_unique_name(name: str, existing_names: Container[str]) -> str:
    """Append underscores to `name` until it no longer collides with `existing_names`."""
    return (
        make_unique_name(f"{name}_", existing_names) if name in existing_names else name
    )


def normalize_field_names(data_type: DataType) -> DataType:
    """Recursively convert a type's field names to sanitized, unique, lowercase column names."""
    if isinstance(data_type, ArrayType):
        return ArrayType(normalize_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    fields: dict[str, DataType] = {}
    for field in data_type:
        fields[
            make_unique_name(re.sub(r"\W", "_", field.name.lower()) or "_", fields)
        ] = normalize_field_names(field.dataType)
    return _struct(**fields)


# Source record schema, using the feed's case-sensitive JSON keys.
FEED_RECORD = _struct(
    PlanningPortalApplicationNumber=_TEXT,
    Council=_struct(CouncilName=_TEXT),
    ApplicationStatus=_TEXT,
    ApplicationType=_TEXT,
    CostOfDevelopment=_NUMBER,
    NumberOfNewDwellings=_NUMBER,
    NumberOfStoreys=_NUMBER,
    DateLastUpdated=_TEXT,
    DevelopmentType=ArrayType(_struct(DevelopmentType=_TEXT)),
    DevelopmentCategory=_TEXT,
    SubmissionDate=_TEXT,
    LodgementDate=_TEXT,
    DeterminationDate=_TEXT,
    SubdivisionFlag=_TEXT,
    VariationFlag=_TEXT,
    Location=ArrayType(_struct(FullAddress=_TEXT, X=_NUMBER, Y=_NUMBER, LotPlan=_TEXT)),
)

# Raw table schema: the same fields with lowercase names.
RAW_RECORD = normalize_field_names(FEED_RECORD)

INPUT_TABLES = {
    "raw_applications": RAW_RECORD,
    "application_updates": StructType(
        [*_struct(delivery_id=LongType(), received_at=TimestampNTZType()), *RAW_RECORD]
    ),
    "ingest_runs": _struct(
        run_id=LongType(),
        started_at=TimestampNTZType(),
        page_count=IntegerType(),
        sample_size=IntegerType(),
        updated_from=_TEXT,
    ),
    "feed_pages": _struct(
        run_id=LongType(),
        page_number=LongType(),
        fetched_at=TimestampNTZType(),
        http_status=IntegerType(),
        body=_TEXT,
    ),
    "allowed_labels": _struct(field_name=_TEXT, label=_TEXT),
    "label_synonyms": _struct(field_name=_TEXT, variant_text=_TEXT, label=_TEXT),
    "expected_fields": _struct(field_path=_TEXT, json_type=_TEXT),
    "saved_filters": _struct(
        filter_id=LongType(),
        councils=_TEXTS,
        application_types=_TEXTS,
        categories=_TEXTS,
        statuses=_TEXTS,
        application_numbers=_TEXTS,
        cost_from=_NUMBER,
        cost_to=_NUMBER,
        submitted_from=_DAY,
        submitted_to=_DAY,
        lodged_from=_DAY,
        lodged_to=_DAY,
        decided_from=_DAY,
        decided_to=_DAY,
        updated_from=_DAY,
        updated_to=_DAY,
    ),
}
