"""Track processed late-arriving rows so that each repair only reads newer batches."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtally.hours import Hours
from bidtally.operators.aggregates import union_by_name
from bidtally.operators.merges import BATCH_TAG_COLUMN
from bidtally.session import checkpointed, scratch_space
from bidtally.sources.tables import Warehouse, collect_slice_keys

LATE_ARRIVALS_SCHEMA = "table_name string, etl_batch_tag string, late_hour timestamp_ntz, row_count bigint, arrival_day date"


class LateArrivalLog:
    """Log of late-arriving row counts per table, batch and hour."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = warehouse.table(name, "arrival_day", LATE_ARRIVALS_SCHEMA)

    def handled(self) -> Hours:
        """Return all hours whose late rows have been processed by a repair."""
        return Hours(collect_slice_keys(self.table.read(), "late_hour"))

    @contextmanager
    def new_hours(self, late_dfs: Mapping[str, DataFrame]) -> Iterator[Hours]:
        """Yield the hours with unprocessed late rows, and mark them as processed if the block succeeds.

        ``late_dfs`` maps each table name to its late rows, including the batch tag and ``late_hour`` columns. Batches
        before a table's high-water mark are skipped; the last recorded batch is reread because it may have grown.
        """
        recorded_df = self.table.read()
        high_water_marks = dict(
            recorded_df.groupBy("table_name").agg(F.max(BATCH_TAG_COLUMN)).collect()
        )
        recent_df = union_by_name(
            df.filter(F.col(BATCH_TAG_COLUMN) >= high_water_marks.get(name, "")).select(
                F.lit(name).alias("table_name"), BATCH_TAG_COLUMN, "late_hour"
            )
            for name, df in late_dfs.items()
        )
        counts_df = recent_df.groupBy(*recent_df.columns).agg(
            F.count("*").alias("row_count")
        )
        with scratch_space(self.table.spark):
            unprocessed_df = checkpointed(
                counts_df.join(recorded_df, counts_df.columns, "left_anti")
            )
            hours = Hours(collect_slice_keys(unprocessed_df, "late_hour"))
            yield hours
            if hours:
                self.table.append(
                    unprocessed_df.withColumn(
                        "arrival_day", F.to_date(BATCH_TAG_COLUMN)
                    )
                )
