"""Reader for archived responses, stored as one JSON file each and named by archive label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LABEL = r"\Ada_(sample|snapshot)_(\d{8}T\d{6}Z)(?:_page(\d+))?_raw\.json\z"
_STAMP_FORMAT = "yyyyMMdd'T'HHmmss'Z'"


def read_saved_responses(
    spark: SparkSession, input_dir: str, page_count: int
) -> tuple[DataFrame, DataFrame]:
    """Read a directory of saved responses into DataFrames of runs and pages. Other files are ignored.

    A run ID is the digits of its timestamp followed by 0 for a sample or 1 for a snapshot. File names don't record
    how many pages a snapshot requested, so without `page_count` an interrupted run would look complete.
    """
    files_df = spark.read.text(
        input_dir, wholetext=True, pathGlobFilter="da_*_raw.json"
    )
    file_name = F.col("_metadata.file_name")
    mode, timestamp, page_number = (
        F.regexp_extract(file_name, _LABEL, group) for group in (1, 2, 3)
    )
    is_snapshot = mode == "snapshot"
    responses = files_df.where(file_name.rlike(_LABEL)).select(
        (
            F.translate(timestamp, "TZ", "").cast("bigint") * 10
            + is_snapshot.cast("int")
        ).alias("run_id"),
        F.coalesce(page_number.try_cast("bigint"), F.lit(1)).alias("page_number"),
        F.to_timestamp_ntz(timestamp, F.lit(_STAMP_FORMAT)).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
        F.when(is_snapshot, page_count).otherwise(1).alias("page_count"),
    )
    runs = responses.select(
        "run_id",
        F.col("fetched_at").alias("started_at"),
        "page_count",
        F.lit(None).cast("int").alias("sample_size"),
        F.lit(None).cast("string").alias("updated_from"),
    )
    return runs.distinct(), responses.drop("page_count")
