"""Write a stream to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lodgeline.errors import LodgelineError
from lodgeline.storage.files import Folder
from lodgeline.storage.scratch import scratch_scope
from lodgeline.storage.warehouse import WarehouseSnapshot, Transaction, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes each micro-batch of `rows` with `apply_batch`.

    A batch's writes are committed atomically with its batch ID. If Spark replays the batch after a restart,
    it is recognised by that ID and skipped, which makes the writes idempotent.
    """

    name: str
    rows: DataFrame
    apply_batch: Callable[[Transaction, DataFrame], None]

    def start(
        self, warehouse: Warehouse, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without an interval such as '1 minute', process all available input and stop."""
        checkpoint = Folder(
            warehouse.spark, f"{warehouse.root}/_checkpoints/{self.name}"
        )
        if warehouse.tables().note(
            self._progress_note
        ) is not None and not checkpoint.has("offsets"):
            raise LodgelineError(
                f"{checkpoint.path} is gone, so resuming would repeat rows; use a new warehouse."
            )

        return (
            self.rows.writeStream.option("checkpointLocation", checkpoint.path)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(
                lambda batch_df, batch_id: self._commit_once(
                    warehouse, batch_df, batch_id
                )
            )
            .start()
        )

    def catch_up(self, warehouse: Warehouse) -> WarehouseSnapshot:
        """Process all available input and return the resulting snapshot."""
        self.start(warehouse).awaitTermination()
        return warehouse.tables()

    @property
    def _progress_note(self) -> str:
        return f"batch:{self.name}"

    def _commit_once(
        self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        with scratch_scope(warehouse.spark), warehouse.update() as txn:
            if txn.note(self._progress_note) != batch_id:
                self.apply_batch(txn, batch_df)
                txn.set_note(self._progress_note, batch_id)
