"""Typed access to JSON stored as `variant`, returning null for values of the wrong JSON type.

Spark's built-in casts coerce types: they read "12" as a number and an object as a string. Strings are therefore
extracted as `binary`, to which only a JSON string converts, and other scalars stay variants until type-checked.
A field with a type mismatch becomes null without affecting the rest of its record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from lodgeline.schemas import normalize_field_names


def json_type(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'object' or 'array', or null for a JSON null."""
    scalar_type = F.schema_of_variant(value)
    return (
        F.when(F.try_variant_get(value, "$", "binary").isNotNull(), "string")
        .when(is_object(value), "object")
        .when(array_length(value).isNotNull(), "array")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(scalar_type != "VOID", "number")
    )


def json_type_or_integer(value: Column) -> Column:
    """Like `json_type`, but return 'integer' for a number written without a fraction that fits in 64 bits."""
    type_name = json_type(value)
    return F.when(
        (type_name == "number") & (F.schema_of_variant(value) == "BIGINT"), "integer"
    ).otherwise(type_name)


def is_object(value: Column, path: str = "$") -> Column:
    """Return whether the value at `path` is a JSON object."""
    return F.try_variant_get(value, path, "struct<>").isNotNull()


def array_length(value: Column, path: str = "$") -> Column:
    """Return the length of the JSON array at `path` without copying its elements, or null if it isn't an array."""
    return F.array_size(F.try_variant_get(value, path, "array<boolean>"))


def _unchecked_type(data_type: DataType, string_type: str) -> str:
    if isinstance(data_type, StructType):
        escaped_fields = {
            field.name.replace("`", "``"): field.dataType for field in data_type
        }
        fields = [
            f"`{name}`:{_unchecked_type(field_type, string_type)}"
            for name, field_type in escaped_fields.items()
        ]
        return f"struct<{','.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_unchecked_type(data_type.elementType, string_type)}>"
    return string_type if isinstance(data_type, StringType) else "variant"


def extract_unchecked(value: Column, path: str, data_type: DataType) -> Column:
    """Extract the JSON at `path` in the shape of `data_type` in one traversal; pass the result to `cast_or_null`.

    Field names in `data_type` are case-sensitive JSON keys. They become lowercase column names in the result.
    """
    extracted = F.try_variant_get(value, path, _unchecked_type(data_type, "binary"))
    return extracted.cast(_unchecked_type(normalize_field_names(data_type), "string"))


def cast_or_null(value: Column, data_type: DataType) -> Column:
    """Cast the remaining variants in all or part of an `extract_unchecked` result; type mismatches become null."""
    if _is_all_text(data_type):
        return value
    if isinstance(data_type, StructType):
        schema = normalize_field_names(data_type)
        fields = [
            cast_or_null(value[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: cast_or_null(element, data_type.elementType)
        )
    actual_type = F.schema_of_variant(value)
    type_checks = {
        DoubleType(): ~actual_type.isin("STRING", "BOOLEAN"),
        LongType(): actual_type == "BIGINT",
        BooleanType(): actual_type == "BOOLEAN",
    }
    return F.when(type_checks[data_type], value.try_cast(data_type))


def mismatched_fields(value: Column, schema: StructType) -> Column:
    """Return a JSON object's fields that aren't in `schema` or can't be cast losslessly, or null for non-objects."""

    def is_mismatch(key: Column, member: Column) -> Column:
        field_checks = [
            F.when(key == field.name, _casts_losslessly(member, field.dataType))
            for field in schema
        ]
        return ~F.coalesce(*field_checks, F.is_variant_null(member) | member.isNull())

    return F.map_filter(
        F.try_variant_get(value, "$", "map<string, variant>"), is_mismatch
    )


def _casts_losslessly(value: Column, data_type: DataType) -> Column:
    """Return whether `cast_or_null` converts a JSON value without data loss."""
    if isinstance(data_type, StructType):
        is_lossless = F.size(mismatched_fields(value, data_type)) == 0
    elif isinstance(data_type, ArrayType):
        elements = F.try_variant_get(value, "$", "array<variant>")
        is_lossless = F.forall(
            elements, lambda element: _casts_losslessly(element, data_type.elementType)
        )
    elif isinstance(data_type, DoubleType):
        number = cast_or_null(value, data_type)
        decimal_type = "decimal(38, 20)"
        preserves_precision = number.cast("string").try_cast(
            decimal_type
        ) == value.try_cast(decimal_type)
        is_lossless = number.isNotNull() & (
            preserves_precision | (F.schema_of_variant(value) == "DOUBLE")
        )
    else:
        is_lossless = cast_or_null(
            extract_unchecked(value, "$", data_type), data_type
        ).isNotNull()
    return (
        F.coalesce(is_lossless, F.lit(False))
        | F.is_variant_null(value)
        | value.isNull()
    )


def _is_all_text(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_all_text(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_all_text(data_type.elementType)
    return isinstance(data_type, StringType)
