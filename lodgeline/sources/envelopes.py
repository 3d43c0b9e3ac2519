"""Validate feed response pages and extract their records. Each body is parsed once, where it is read."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from lodgeline.functions.variants import (
    array_length,
    cast_or_null,
    is_object,
    mismatched_fields,
    extract_unchecked,
)
from lodgeline.operators.skew import repartition_if_small
from lodgeline.schemas import (
    FEED_RECORD,
    RAW_RECORD,
    make_unique_name,
    normalize_field_names,
)
from lodgeline.storage.scratch import materialize

# Spark's JSON parser ignores trailing content after the first value. To detect it, each body is wrapped as
# `[<body>, "<hash of the body>"]`: the sentinel hash is the second element only if the body is exactly one value.
_ENVELOPE = "$[0]"
_RECORDS = f"{_ENVELOPE}.Application"


def is_http_success() -> Column:
    """Return whether a page's HTTP status is below 400."""
    return F.col("http_status") < 400


def is_valid_page() -> Column:
    """Return whether a page passed `validate_pages`."""
    return F.col("verdict") == "ok"


def validate_pages(pages: DataFrame) -> DataFrame:
    """Add `verdict` and `parsed` to each page, plus `record_count`, `total_pages` and `total_count` if it is valid.

    The verdict is the first failed check ('no_answer', 'http_error', 'not_json', 'not_object' or
    'no_list'), otherwise 'ok'. An empty record list is valid, and individual records aren't validated.

    Already validated pages, such as the output of `parse_pages`, are returned unchanged. The parser supports numbers
    of up to 1,000 digits and up to 1,000 levels of nesting. For duplicate keys, see `allow_duplicate_json_keys`.
    """
    if "parsed" in pages.columns:
        return pages
    sentinel = F.xxhash64("body").cast("string")
    wrapped_body = F.concat(
        F.lit("["), F.col("body"), F.lit(',"'), sentinel, F.lit('"]')
    )
    # Wrapping the parse in a generator prevents the optimizer from inlining it into downstream filters.
    parse_once = F.explode(
        F.array(F.try_parse_json(F.when(is_http_success(), wrapped_body)))
    )

    parsed = F.col("parsed")
    verdict = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(~is_http_success(), "http_error")
        .when(
            ~F.try_variant_get(parsed, "$[1]", "string").eqNullSafe(sentinel),
            "not_json",
        )
        .when(~is_object(parsed, _ENVELOPE), "not_object")
        .when(array_length(parsed, _RECORDS).isNull(), "no_list")
        .otherwise("ok")
    )
    count_columns = {
        "record_count": array_length(parsed, _RECORDS).cast("bigint"),
        "total_pages": cast_or_null(
            extract_unchecked(parsed, f"{_ENVELOPE}.TotalPages", LongType()), LongType()
        ),
        "total_count": cast_or_null(
            extract_unchecked(parsed, f"{_ENVELOPE}.TotalCount", LongType()), LongType()
        ),
    }
    return (
        repartition_if_small(pages)
        .withColumn("parsed", parse_once)
        .withColumn("verdict", verdict)
        .withColumns(
            {
                name: F.when(is_valid_page(), value)
                for name, value in count_columns.items()
            }
        )
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Validate pages and materialize them without their raw bodies, for jobs that scan them more than once."""
    return materialize(validate_pages(pages).drop("body"), "parsed-pages")


def _explode_records(
    pages: DataFrame, records: Column, keep_empty_pages: bool
) -> DataFrame:
    explode_fn = F.posexplode_outer if keep_empty_pages else F.posexplode
    validated_df = validate_pages(pages)
    page_columns = [
        "run_id",
        "page_number",
        "fetched_at",
        *(["verdict", "total_count"] if keep_empty_pages else []),
    ]
    df = validated_df.select(
        *page_columns,
        explode_fn(F.when(is_valid_page(), records)).alias("position", "record"),
    )
    return df.withColumn("position", F.col("position").cast("bigint") + 1)


def json_records(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per record: run ID, page, fetch time, 1-based `position` and JSON `record`."""
    return _explode_records(
        pages,
        F.try_variant_get("parsed", _RECORDS, "array<variant>"),
        keep_empty_pages=False,
    )


def record_lines(pages: DataFrame) -> DataFrame:
    """Serialize records from valid pages as JSON Lines, each with its run ID, page, position and full `record`."""
    # Copying each element's raw text is several times faster than serializing a variant, but unquotes strings.
    has_no_strings = F.array_max(
        F.try_variant_get("parsed", _RECORDS, "array<binary>")
    ).isNull()
    raw_json = F.from_json("body", "Application array<string>")["Application"]
    serialized = F.transform(
        F.try_variant_get("parsed", _RECORDS, "array<variant>"),
        lambda record: F.to_json(record),
    )
    df = _explode_records(
        pages,
        F.coalesce(F.when(has_no_strings, raw_json), serialized),
        keep_empty_pages=False,
    )
    json_fields = [
        F.concat(F.lit(f'"{name}":'), name)
        for name in ("run_id", "page_number", "position", "record")
    ]
    return df.fillna("null").select(
        F.concat(F.lit("{"), F.concat_ws(",", *json_fields), F.lit("}")).alias("value")
    )


def typed_records(
    pages: DataFrame, schema: StructType, *, keep_empty_pages: bool = False
) -> DataFrame:
    """Extract records like `json_records`, with one lowercase column per field of `schema`.

    Missing fields and type mismatches become null. With `keep_empty_pages`, rows also include their page's
    `verdict` and `total_count`, and an invalid or empty page produces one row with a null position.
    """
    df = _explode_records(
        pages,
        extract_unchecked(F.col("parsed"), _RECORDS, ArrayType(schema)),
        keep_empty_pages,
    )
    return _with_field_columns(df, schema)


def lossless_records(pages: DataFrame, schema: StructType) -> DataFrame:
    """Extract records like `typed_records`, saving fields that don't convert losslessly as JSON in `misfits`.

    `misfits` is null if there are no such fields, and holds the entire record if it isn't a JSON object.
    """
    record = F.col("record")
    mismatches = F.col("misfits")
    as_json = F.when(
        mismatches.isNull(), F.nullif(F.to_json(record), F.lit("null"))
    ).when(F.size(mismatches) > 0, F.to_json(mismatches))
    df = (
        json_records(pages)
        .withColumn("misfits", mismatched_fields(record, schema))
        .withColumn("misfits", as_json)
    )
    return _with_field_columns(
        df.withColumn("record", extract_unchecked(record, "$", schema)), schema
    )


def _with_field_columns(df: DataFrame, schema: StructType) -> DataFrame:
    columns = {name: F.col(name) for name in df.columns if name != "record"}
    for field in normalize_field_names(schema):
        columns[make_unique_name(field.name, columns)] = cast_or_null(
            F.col("record")[field.name], field.dataType
        )
    return df.select(*[column.alias(name) for name, column in columns.items()])


def raw_records(
    pages: DataFrame,
    fields: Collection[str] = tuple(RAW_RECORD.names),
    *,
    keep_empty_pages: bool = False,
) -> DataFrame:
    """Extract `typed_records` with the raw table schema. Spark can't prune inside JSON, so pass the `fields` needed."""
    pruned_schema = StructType(
        [field for field in FEED_RECORD if field.name.lower() in fields]
    )
    return typed_records(pages, pruned_schema, keep_empty_pages=keep_empty_pages)
