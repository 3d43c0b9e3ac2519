"""Readers for input tables, each stored as a `<name>.parquet` file or directory under the data directory."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgeline.errors import MissingTableError
from lodgeline.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, declared: bool = True
) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema from its files if `declared` is False."""
    path = table_path(data_dir, name)
    try:
        return (
            spark.read.schema(INPUT_TABLES[name]) if declared else spark.read
        ).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingTableError(
            f"There is no table '{name}' at {path}; load it first."
        ) from None


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a run's settings, via Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
