"""Column helpers and utilities for applying Arrow array functions to text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per character, so texts are processed in slices of about this many bytes.
SLICE_BYTES = 1 << 19


def text_or_empty(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, dropping any existing columns with the same names."""
    name = unique_column_name(df, "result")
    extended = df.withColumn(name, struct_col)
    return (
        extended.drop(*extended.schema[name].dataType.names)
        .select("*", f"{name}.*")
        .drop(name)
    )


def release_unused_memory() -> None:
    """Release freed buffers to the OS. A reused worker would otherwise retain its peak memory across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Iterate over consecutive slices of an array, each at most `max_bytes` excluding its first text."""
    release_unused_memory()
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (
        texts[start:end] for start, end in pairwise([0, *split_indices, len(texts)])
    )


def map_texts(
    column: Column | str,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `function` to slices of a text column in an Arrow UDF. Nulls are passed as empty strings."""

    @F.arrow_udf(result_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(text_slice) for text_slice in iter_slices(texts, max_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer can't copy it into a filter and evaluate it twice.
    return map_slices.asNondeterministic()(text_or_empty(column))
