"""Micro-batch execution of streaming jobs against the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tellerlake.operators.skew import has_known_size
from tellerlake.session import materialize, scratch_scope
from tellerlake.warehouse import Warehouse
from tellerlake.warehouse.version import Progress


@dataclass(frozen=True, eq=False)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    Attributes:
        name: Identifies the job's checkpoint in the warehouse and its progress in each table.
        apply_batch: Must pass the progress to every write that needs to be idempotent, because
            Spark commits the stream's offsets only after the handler returns.
    """

    warehouse: Warehouse
    name: str
    rows: DataFrame
    apply_batch: Callable[[DataFrame, Progress], object]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that processes new rows at the given trigger interval until stopped."""
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then return."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def _writer(self) -> DataStreamWriter:
        writer = self.rows.writeStream.foreachBatch(self._on_batch)
        return writer.option(
            "checkpointLocation", self.warehouse.checkpoint_location(self.name)
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        checkpoint_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            # Files are cheap to re-read; materialize broker batches so they are fetched only once.
            df = batch if has_known_size(batch) else materialize(batch)
            self.apply_batch(df, Progress(self.name, batch_id, checkpoint_id))
