"""A public directory of CSV exports with stable file names, readable without this library."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodgeline.errors import MissingTableError
from lodgeline.functions.numbers import is_finite
from lodgeline.functions.rows import position_in_partition
from lodgeline.session import run_concurrently
from lodgeline.storage.files import Folder, TemporaryFolder
from lodgeline.storage.scratch import scratch_path

# These options make a CSV round trip lossless, except that empty strings and nulls are indistinguishable.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}

# This pattern has enough decimal places for any double.
_PLAIN_DECIMAL = "0.0" + "#" * 339


class CsvFile(NamedTuple):
    """Aggregated `rows` to publish, sorted ascending by the `order` columns with nulls last."""

    rows: DataFrame
    order: Sequence[str] = ()


def _format_plain_decimal(number: Column) -> Column:
    return F.when(
        is_finite(number),
        F.call_function("format_number", number, F.lit(_PLAIN_DECIMAL)),
    ).otherwise(number.cast("string"))


class Site:
    """A directory of `<name>.csv` files. Defaults to an application scratch directory if `root` is omitted."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, root or scratch_path(spark, "site"))
        self.root = self._folder.path

    def path(self, name: str) -> str:
        """Return the path of the named CSV file."""
        return f"{self.root}/{name}.csv"

    def has(self, name: str) -> bool:
        """Return whether the file has been published."""
        return self._folder.has(f"{name}.csv")

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a published file and append each row's 1-based position as `line_number`."""
        if not self.has(name):
            raise MissingTableError(
                f"There is no file {self.path(name)}; export it first."
            )
        df = self.spark.read.schema(schema).options(**_CSV_OPTIONS).csv(self.path(name))
        return df.withColumn("line_number", position_in_partition() + 1)

    def publish(self, files: Mapping[str, CsvFile]) -> dict[str, int]:
        """Overwrite the named files and return the row count of each.

        All files are written to a staging directory first, then moved into place with one rename each, so a failure
        while computing or writing leaves the existing files unchanged. Each file is written by a single task,
        which suits aggregates but not record-level data.
        """
        staging_dir = TemporaryFolder(self.spark, self.root, ".drafts")
        try:
            write_actions = [
                partial(self._write, file, f"{staging_dir.path}/{name}")
                for name, file in files.items()
            ]
            row_counts = dict(zip(files, run_concurrently(self.spark, *write_actions)))
            for name in files:
                (part_file,) = [
                    file_name
                    for file_name in staging_dir.names(name)
                    if file_name.endswith(".csv")
                ]
                staging_dir.put_in_place(f"{name}/{part_file}", self.path(name))
        finally:
            staging_dir.remove()
        return row_counts

    @staticmethod
    def _write(file: CsvFile, path: str) -> int:
        df, observation = file.rows.repartition(1), Observation()
        if file.order:
            df = df.sortWithinPartitions(*map(F.asc_nulls_last, file.order))
        df = df.withColumns(
            {
                name: _format_plain_decimal(F.col(name))
                for name, dtype in df.dtypes
                if dtype == "double"
            }
        )
        df.observe(observation, F.count("*").alias("rows")).write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=0
        ).csv(path)
        return observation.get["rows"]
