"""Retention for the landing and log tables.

The cutoff is always at midnight, so tables partitioned by their retention date expire whole partitions. Trimming reads
no rows, never touches retained rows, and is safe to interrupt.

The jobs trim copies in the warehouse and delete only files written by the same run. Files from earlier runs are removed
from the table and logged for the owner to delete. For live catalog tables partitioned by retention date and exemption
flag, ``trim_statements`` generates the SQL for the owner to run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.hours import DAY
from bidtally.operators.aggregates import union_by_name, sum_measures
from bidtally.session import run_in_parallel
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import (
    ADSERVER_EVENTS,
    BEACONS,
    BID_REQUESTS,
    REQUEST_BODIES,
    RESPONSES,
    InputTable,
)
from bidtally.sources.tables import NULL_PARTITION, Table, Warehouse

RETENTION_DAYS = 3

DEFAULT_RUN_DAY = date(2024, 4, 3)
DEFAULT_TODAY = date(2024, 4, 4)

PARTITION_COLUMNS = ("row_day", "is_exempt")

# Partition column of the warehouse copies: the row's date, or null if it never expires.
EXPIRY_DAY = "expiry_day"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetentionPolicy:
    """A table's retention settings: the column that determines row age and the SQL predicate for exempt rows."""

    table: InputTable
    aged_by: str = "event_timestamp"
    exempt: str = "false"

    def classify(self, inputs: Inputs) -> DataFrame:
        """Read the table and add ``row_day`` and ``is_exempt``. Rows with a null ``row_day`` never expire."""
        return inputs.read(self.table).selectExpr(
            "*", f"date({self.aged_by}) AS row_day", f"{self.exempt} AS is_exempt"
        )

    def rows_to_copy(self, inputs: Inputs) -> DataFrame:
        """Return the classified rows with the ``expiry_day`` partition column added."""
        return self.classify(inputs).withColumn(
            EXPIRY_DAY, F.expr("IF(is_exempt, NULL, row_day)")
        )


RETENTION_POLICIES = (
    RetentionPolicy(REQUEST_BODIES),
    RetentionPolicy(ADSERVER_EVENTS),
    RetentionPolicy(BEACONS, exempt="source_bucket IS NOT NULL"),
    RetentionPolicy(RESPONSES),
    RetentionPolicy(BID_REQUESTS, aged_by="etl_batch_tag"),
)


@dataclass(frozen=True)
class RetentionWindow:
    """A retention window of ``keep_days`` days, up to and including ``run_day``."""

    run_day: date
    keep_days: int
    today: date

    def __post_init__(self) -> None:
        if self.keep_days < 1:
            raise ValueError("retention must keep at least one day")

    @property
    def cutoff(self) -> date:
        """The earliest retained day."""
        return self.run_day - (self.keep_days - 1) * DAY

    @property
    def may_delete(self) -> bool:
        """Whether deletion is allowed. A cutoff on or after today indicates a wrong run day, so nothing expires."""
        return self.cutoff < self.today

    @property
    def is_expired(self) -> str:
        """The SQL predicate that matches expired rows in a warehouse copy."""
        return f"({self.may_delete} AND {EXPIRY_DAY} < DATE '{self.cutoff}') IS TRUE"

    def trim(self, table: Table) -> None:
        """Drop the expired partitions from a warehouse copy."""
        if self.may_delete:
            table.expire(self.cutoff)


def report_orphaned_folders(table: Table) -> None:
    """Log a trimmed table's orphaned folders, which this run must not delete because it did not write them."""
    if folders := table.unused_folders():
        log.warning(
            "these folders are no longer part of their table and can be deleted: %s",
            ", ".join(folders),
        )


def build_drop_partitions_sql(
    spark: SparkSession, table_name: str, retention: RetentionWindow
) -> str | None:
    """Return the statement that drops a catalog table's expired partitions, or ``None`` if there are none."""
    expired_specs = []
    for (partition,) in spark.sql(f"SHOW PARTITIONS {table_name}").collect():
        partition_values = dict(part.split("=", 1) for part in partition.split("/"))
        if tuple(partition_values) != PARTITION_COLUMNS:
            raise ValueError(
                f"retention needs {table_name} partitioned by {', '.join(PARTITION_COLUMNS)}"
            )
        day, is_exempt = partition_values.values()
        if (
            is_exempt == "false"
            and day != NULL_PARTITION
            and day < str(retention.cutoff)
        ):
            expired_specs.append(f"PARTITION (row_day = '{day}', is_exempt = false)")
    return (
        f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(expired_specs)}"
        if expired_specs and retention.may_delete
        else None
    )


def trim_statements(
    spark: SparkSession,
    namespace: str,
    run_day: date,
    today: date,
    keep_days: int = RETENTION_DAYS,
) -> list[str]:
    """Return the SQL that applies retention to the five live tables in a catalog namespace, for their owner to run."""
    retention = RetentionWindow(run_day, keep_days, today)
    statements = (
        build_drop_partitions_sql(spark, f"{namespace}.{policy.table.name}", retention)
        for policy in RETENTION_POLICIES
    )
    return [statement for statement in statements if statement]


def trim_three_day_tables(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
    keep_days: int = RETENTION_DAYS,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Apply retention to copies of the five tables, exempting replayed beacons, and count the remaining rows per day.

    The copies persist in the warehouse as ``trimmed_<table>``. A missing copy is created without the already expired
    rows, so an interrupted run leaves none of those behind and the next call completes the work.
    """
    inputs = Inputs.of(spark, source)
    target = Warehouse(spark, warehouse)
    retention = RetentionWindow(run_day, keep_days, today)

    def apply_retention(policy: RetentionPolicy) -> DataFrame:
        table = target.table(f"trimmed_{policy.table.name}", EXPIRY_DAY)
        if table.latest().number:
            retention.trim(table)
        else:
            table.append(
                policy.rows_to_copy(inputs).filter(f"NOT {retention.is_expired}")
            )
        report_orphaned_folders(table)
        return table.read().selectExpr(
            f"'{policy.table.name}' AS table_name", "row_day"
        )

    retained_df = union_by_name(
        run_in_parallel(spark, apply_retention, RETENTION_POLICIES)
    )
    return retained_df.groupBy("table_name", "row_day").agg(
        F.count("*").alias("row_count")
    )


def retention_dry_run(
    spark: SparkSession,
    source: Source,
    run_days: Sequence[date] = (DEFAULT_RUN_DAY, date(2024, 4, 6)),
    periods: Sequence[int] = (RETENTION_DAYS, 7),
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Count the rows each run day and retention period would delete, exempt and keep, in a single read-only scan."""
    inputs = Inputs.of(spark, source)
    classified_df = union_by_name(
        policy.classify(inputs).selectExpr(
            f"'{policy.table.name}' AS table_name", *PARTITION_COLUMNS, "1L AS rows"
        )
        for policy in RETENTION_POLICIES
    )
    table_names_df = spark.range(1).select(
        F.explode(F.lit([policy.table.name for policy in RETENTION_POLICIES])).alias(
            "table_name"
        )
    )
    counts_df = sum_measures(
        union_by_name([classified_df, table_names_df]),
        ["table_name", *PARTITION_COLUMNS],
        ["rows"],
    )
    windows = [
        RetentionWindow(day, keep_days, today)
        for day, keep_days in product(set(run_days), set(periods))
    ]
    windows_sql = ", ".join(
        f"(DATE '{window.run_day}', {window.keep_days}, DATE '{window.cutoff}', {window.may_delete})"
        for window in windows
    )
    is_expired = "may_delete AND row_day < cutoff_day"
    per_window_df = counts_df.selectExpr(
        "*",
        f"inline(array({windows_sql})) AS (run_day, keep_days, cutoff_day, may_delete)",
    )
    outcomes_df = per_window_df.selectExpr(
        "*",
        f"IF({is_expired} AND NOT is_exempt, rows, 0) AS delete_count",
        f"IF({is_expired} AND is_exempt, rows, 0) AS exempt_count",
        f"IF({is_expired} AND NOT is_exempt, 0, rows) AS keep_count",
    )
    return sum_measures(
        outcomes_df,
        ["table_name", "run_day", "keep_days", "cutoff_day"],
        ["delete_count", "exempt_count", "keep_count"],
    )
