"""Incrementally update an application table and its marts from batches of deliveries.

The table is bucketed by application number, so a batch reads and rewrites only the affected buckets, and only the
batch is shuffled. Each mart is backed by per-bucket running totals, so recomputing a bucket never reads any other.
The table and its marts are updated in one commit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.operators import marts
from lodgeline.operators.incremental import (
    update_running_totals,
    running_totals,
    with_stale_recounted,
)
from lodgeline.operators.joins import semi_join
from lodgeline.operators.merge import (
    DELIVERY_RANK,
    NUMBER,
    with_null_delivery_id,
    latest_per_application,
    select_upserts,
)
from lodgeline.session import run_concurrently
from lodgeline.storage.buckets import BUCKET
from lodgeline.storage.scratch import materialize, scratch_path, scratch_scope
from lodgeline.storage.warehouse import WarehouseSnapshot, Transaction, Warehouse


@dataclass(frozen=True)
class LiveMart:
    """A mart stored as running totals: its table, grouping keys and a transform from applications to input rows."""

    table: str
    keys: Sequence[str]
    contributions: Callable[[DataFrame], DataFrame] = lambda applications: applications

    @property
    def partial_table(self) -> str:
        """Name of the table of running totals per application bucket."""
        return f"{self.table}_by_bucket"

    @property
    def partial_keys(self) -> list[str]:
        """Grouping keys of `partial_table`."""
        return [BUCKET, *self.keys]

    def store(self, txn: Transaction, partial_totals: DataFrame) -> None:
        """Overwrite the per-bucket totals and rebuild the mart by aggregating them."""
        stored_totals = txn.replace(self.partial_table, partial_totals)
        txn.replace(
            self.table,
            stored_totals.groupBy(*self.keys).agg(*marts.merge_aggregate_exprs()),
        )

    def read(self, tables: WarehouseSnapshot) -> DataFrame:
        """Read the mart with its four standard measures."""
        return marts.finalize_mart(tables.read(self.table), self.keys)


LIVE_COUNCIL_MART = LiveMart("live_council_mart", marts.COUNCIL_KEYS)
LIVE_CATEGORY_MART = LiveMart(
    "live_category_mart", marts.CATEGORY_KEYS, marts.per_development_type
)


def batch_by_arrival(deliveries: DataFrame, batches: int) -> list[DataFrame]:
    """Split deliveries into consecutive batches covering equal arrival-time intervals, materialized in one write."""
    epoch_seconds = F.timestamp_diff(
        "SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("received_at")
    )
    start, end = deliveries.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    if start is None:
        return []
    spark = deliveries.sparkSession
    batch_index = F.floor((epoch_seconds - start) * batches / (end - start + 1)).cast(
        "int"
    )
    path = scratch_path(spark, "batches")
    batched = deliveries.withColumn("batch", batch_index)
    batched.write.partitionBy("batch").parquet(path)
    materialized = spark.read.schema(batched.schema).parquet(path)
    return [
        materialized.where(F.col("batch") == index).drop("batch")
        for index in range(batches)
    ]


@dataclass(frozen=True)
class LiveTable:
    """An application table that deliveries are upserted into, with its incrementally maintained marts.

    Rows need `application_number`, `date_last_updated` and the columns that the marts use, and may have others.
    Deliveries also have `delivery_id` and `received_at`.
    """

    name: str
    live_marts: Sequence[LiveMart] = ()

    @property
    def set_aside(self) -> str:
        """Name of the quarantine table for deliveries without an application number."""
        return f"{self.name}_set_aside"

    def start(self, txn: Transaction, applications: DataFrame) -> None:
        """Create the table and its marts."""
        txn.upsert(self.name, applications, NUMBER)
        for mart in self.live_marts:
            self._count_afresh(txn, mart)

    def merge_batch(self, txn: Transaction, deliveries: DataFrame) -> None:
        """Upsert one batch, moving updated applications between the marts' groups.

        The merge is idempotent: a replayed delivery never ranks higher than the row already stored.
        """
        has_number = F.col(NUMBER).isNotNull()
        run_concurrently(
            txn.spark,
            lambda: self._merge_numbered(
                txn, deliveries.where(has_number).drop("received_at")
            ),
            lambda: self._set_aside(txn, deliveries.where(~has_number).distinct()),
        )

    def catch_up(
        self,
        warehouse: Warehouse,
        snapshot: DataFrame,
        deliveries: DataFrame,
        batches: int = 3,
    ) -> WarehouseSnapshot:
        """Initialize the table from the snapshot if missing, then merge the deliveries with one commit per batch."""

        def initialize_if_missing() -> None:
            with warehouse.update() as txn:
                if not txn.has(self.name):
                    self.start(txn, with_null_delivery_id(snapshot))

        _, delivery_batches = run_concurrently(
            warehouse.spark,
            initialize_if_missing,
            lambda: batch_by_arrival(deliveries, batches),
        )
        for batch in delivery_batches:
            with scratch_scope(warehouse.spark), warehouse.update() as txn:
                self.merge_batch(txn, batch)
        return warehouse.tables()

    def _set_aside(self, txn: Transaction, deliveries: DataFrame) -> None:
        if txn.has(self.set_aside):
            quarantined = txn.read(self.set_aside)
            deliveries = deliveries.join(
                quarantined, "delivery_id", "left_anti"
            ).select(*deliveries.columns)
        txn.append(self.set_aside, deliveries)

    def _merge_numbered(self, txn: Transaction, deliveries: DataFrame) -> None:
        if not txn.has(self.name):
            self.start(
                txn,
                materialize(
                    latest_per_application(deliveries, DELIVERY_RANK), "first-batch"
                ),
            )
            return
        columns = txn.read(self.name).columns
        bucketing = txn.bucketing(self.name)
        lookup_columns = (
            [*columns, BUCKET] if self.live_marts else [NUMBER, *DELIVERY_RANK]
        )
        existing_rows = txn.look_up(self.name, deliveries, lookup_columns)
        upserts = select_upserts(existing_rows, deliveries.select(*columns))
        added = txn.upsert(self.name, upserts, NUMBER, unique=True).withColumn(
            BUCKET, bucketing.home()
        )
        for mart in self.live_marts:
            if (
                txn.has(mart.partial_table)
                and txn.bucketing(self.name).count == bucketing.count
            ):
                self._adjust(
                    txn,
                    mart,
                    added,
                    withdrawn=semi_join(existing_rows, added, [NUMBER]),
                )
            else:
                self._count_afresh(txn, mart)

    def _contributions(
        self, tables: WarehouseSnapshot, mart: LiveMart, buckets: Iterable[int]
    ) -> DataFrame:
        return mart.contributions(tables.read_buckets(self.name, buckets))

    def _count_afresh(self, txn: Transaction, mart: LiveMart) -> None:
        """Recompute totals for all buckets, for a new mart or after the table has been rebucketed."""
        contributions = self._contributions(
            txn, mart, range(txn.bucketing(self.name).count)
        )
        mart.store(txn, running_totals(contributions, mart.partial_keys))

    def _adjust(
        self, txn: Transaction, mart: LiveMart, added: DataFrame, withdrawn: DataFrame
    ) -> None:
        changes = (mart.contributions(added), mart.contributions(withdrawn))
        keys = mart.partial_keys
        updated_totals = update_running_totals(
            txn.read(mart.partial_table), *changes, keys
        )
        mart.store(
            txn,
            with_stale_recounted(
                updated_totals, keys, BUCKET, partial(self._contributions, txn, mart)
            ),
        )
