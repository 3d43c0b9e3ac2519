"""Streaming file sources for the input tables."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lodgeline.operators.skew import estimated_bytes
from lodgeline.schemas import INPUT_TABLES
from lodgeline.sources.tables import read_table, table_path

# Session config for the maximum input bytes per micro-batch. A single larger file can exceed the limit.
MAX_BATCH_BYTES_SETTING = "spark.lodgeline.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 64 << 30

# Each micro-batch gets one more file, and so one more task, per this many bytes of table size.
_BYTES_PER_TASK = 1 << 20


def _max_batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BATCH_BYTES_SETTING, str(DEFAULT_MAX_BATCH_BYTES)))


def read_parquet_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using an input table's declared schema."""
    reader = spark.readStream.schema(INPUT_TABLES[table])
    return reader.option("maxBytesPerTrigger", _max_batch_bytes(spark)).parquet(folder)


def _to_glob_pattern(path: str) -> str:
    """Return a glob that matches only this path. Unlike a plain path, it also lets a stream read a single file."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path[:-1]) + f"[{path[-1]}]"


def _rows_per_file(df: DataFrame, num_batches: int) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    files_per_batch = min(estimated_bytes(df) // _BYTES_PER_TASK + 1, parallelism)
    return math.ceil(df.count() / (num_batches * files_per_batch))


def replay_table_as_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    landing_dir: str,
    cols: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> DataFrame:
    """Replay the given columns of an input table in about `num_batches` micro-batches, or more if it is large.

    Each call first ingests the table's new files into `landing_dir` exactly once, splitting them into smaller files.
    Batching is therefore independent of the table's file layout, and a resumed stream picks up newly added data.
    """
    df = read_table(spark, data_dir, table).select(*cols)
    landing_writer = (
        read_parquet_stream(spark, _to_glob_pattern(table_path(data_dir, table)), table)
        .select(*cols)
        .writeStream.trigger(availableNow=True)
        .options(
            checkpointLocation=f"{landing_dir}/checkpoint",
            maxRecordsPerFile=_rows_per_file(df, num_batches),
        )
    )
    landing_writer.start(f"{landing_dir}/files", "parquet").awaitTermination()

    landed_bytes = estimated_bytes(
        spark.read.schema(df.schema).parquet(f"{landing_dir}/files")
    )
    # File sizes vary slightly, so add headroom to keep the last files from forming an extra batch.
    batch_bytes = min(
        math.ceil(1.1 * landed_bytes / num_batches) + 1, _max_batch_bytes(spark)
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{landing_dir}/files")
    )
