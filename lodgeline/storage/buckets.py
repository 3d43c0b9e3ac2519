"""Tables bucketed and sorted by key, so that lookups and upserts shuffle only the affected keys.

Each bucket has its own directory, and an update rewrites only the buckets containing its keys. The directories are
plain Parquet and need no merge on read.

Rows are bucketed by key and salt. The salt is 0 except for hot keys, whose rows are spread over several salt values.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeline.operators.joins import broadcast_if_small, with_salt
from lodgeline.operators.skew import (
    estimated_bytes,
    shuffle_parallelism,
    hot_key_task_count,
)
from lodgeline.storage.files import Folder
from lodgeline.storage.scratch import materialize_observing

SALT = "key_salt"
BUCKET = "key_bucket"
FOLDER_PREFIX = f"{BUCKET}="

_BUCKET_BYTES = 256 << 20


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield an external table name, since bucketing requires the catalog. On exit, drop the table but not its files."""
    table_name = f"lodgeline_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def buckets_for(df: DataFrame) -> int:
    """Choose a bucket count from the estimated data size, capped at the shuffle parallelism but at least one per core."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        min(estimated_bytes(df) // _BUCKET_BYTES, shuffle_parallelism(spark)),
    )


class Bucketing(NamedTuple):
    """A table's bucket spec: its `key` column, its bucket `count`, and whether any hot keys have been salted."""

    key: str
    count: int
    has_hot_keys: bool = False

    @property
    def columns(self) -> list[str]:
        """The join keys required to avoid shuffling the stored table."""
        return [self.key, SALT]

    def bucket(self) -> Column:
        """Return a row's bucket ID, matching Spark's bucket assignment."""
        return F.pmod(F.hash(*self.columns), F.lit(self.count))

    def home(self) -> Column:
        """Return the bucket ID for a row whose key is unique and therefore unsalted."""
        return F.pmod(F.hash(self.key, F.lit(0)), F.lit(self.count))

    def salted(
        self, df: DataFrame, has_unique_keys: bool
    ) -> tuple[DataFrame, Bucketing]:
        """Salt new rows and repartition them by bucket. Return them with the updated bucket spec."""
        task_count = None if has_unique_keys else hot_key_task_count(df, [self.key])
        bucketing = self if task_count is None else self._replace(has_hot_keys=True)
        return (
            with_salt(df, SALT, task_count).repartition(self.count, *self.columns),
            bucketing,
        )

    def locate(
        self, df: DataFrame, table_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[int]]:
        """Return `df` materialized, the (key, salt) pairs it may match in `table_df`, and their bucket IDs."""
        buckets_agg = F.collect_set(self.bucket())
        df, bucket_ids = materialize_observing(
            df.withColumn(SALT, F.lit(0)), "keyed-rows", buckets_agg
        )
        salted_keys = df.select(*self.columns).distinct()
        if self.has_hot_keys:
            hot_keys = (
                table_df.where(F.col(SALT) > 0)
                .select(*self.columns)
                .distinct()
                .join(salted_keys, self.key, "left_semi")
            )
            salted_keys, bucket_ids = materialize_observing(
                salted_keys.union(hot_keys), "key-places", buckets_agg
            )
        return df.drop(SALT), broadcast_if_small(salted_keys), bucket_ids

    def write(self, df: DataFrame, output_dir: str) -> None:
        """Write salted rows to one subdirectory per bucket, without a shuffle."""
        output_uri = Folder(df.sparkSession, output_dir).address()
        writer = (
            df.withColumn(BUCKET, self.bucket())
            .write.format("parquet")
            .option("path", output_uri)
        )
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.partitionBy(BUCKET).bucketBy(self.count, *self.columns).sortBy(
                self.key
            ).saveAsTable(table_name)

    @contextmanager
    def opened(
        self, spark: SparkSession, schema: StructType, bucket_dirs: Mapping[int, str]
    ) -> Iterator[DataFrame]:
        """Yield a DataFrame over `bucket_dirs`, with its bucketing registered in the catalog until the context exits."""

        def quote_path(path: str) -> str:
            return (
                "'"
                + Folder(spark, path)
                .address()
                .replace("\\", "\\\\")
                .replace("'", "\\'")
                + "'"
            )

        if not bucket_dirs:
            yield spark.read.schema(schema).parquet()
            return
        table_location = next(iter(bucket_dirs.values())).rpartition("/")[0]
        partition_specs = [
            f"PARTITION ({BUCKET} = {bucket}) LOCATION {quote_path(path)}"
            for bucket, path in bucket_dirs.items()
        ]
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}, {BUCKET} int) USING parquet "
                f"PARTITIONED BY ({BUCKET}) CLUSTERED BY (`{self.key}`, {SALT}) INTO {self.count} BUCKETS "
                f"LOCATION {quote_path(table_location)}"
            )
            spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
            yield spark.table(table_name).drop(BUCKET)
