"""Trigger configuration and micro-batch execution for streams that write to a table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bidtally.sources.inputs import read_stream
from bidtally.sources.schemas import InputTable
from bidtally.sources.tables import Table


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default it processes all available files in one micro-batch and stops.

    If ``every`` is set, for example to ``"5 minutes"``, it keeps running and polls for new files at that interval.
    """

    files_per_delivery: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, folder: str, table: InputTable) -> DataFrame:
        """Read an input table as a stream."""
        return read_stream(spark, folder, table, self.files_per_delivery)

    def consume(
        self,
        stream_df: DataFrame,
        table: Table,
        process_batch: Callable[[DataFrame, int], None],
    ) -> DataFrame:
        """Call ``process_batch`` with each micro-batch's new or updated rows and its id, then return the table's rows.

        The checkpoint is stored in the table's folder. Spark may replay the last micro-batch after a restart, so
        ``process_batch`` must be idempotent.
        """
        if table.latest().number and not table.folder.count("progress"):
            raise RuntimeError(
                f"{table.path} has lost its saved progress; start the stream again in a new warehouse"
            )
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{table.path}/progress"
        )
        query = writer.trigger(**trigger).foreachBatch(process_batch).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return table.read()
