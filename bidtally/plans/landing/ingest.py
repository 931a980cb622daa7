"""Ingest JSON event files into a staging table and quarantine invalid lines.

Files contain one event per line and are partitioned like ``<root>/event_hour=2024-04-01T02/event_type=bid-error/``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.functions.times import try_timestamp
from bidtally.hours import Hours
from bidtally.operators.aggregates import union_by_name
from bidtally.operators.conform import conform
from bidtally.operators.joins import with_parsed_payload
from bidtally.operators.merges import BATCH_TAG_COLUMN
from bidtally.plans.logs import REQUEST_ID
from bidtally.session import run_in_parallel, staged
from bidtally.sources.files import Folder
from bidtally.sources.tables import Table, Warehouse

STAGED = "staged"

HOUR_PARTITION_FORMAT = "event_hour=%Y-%m-%dT%H"

FILE_SCHEMA = "value string, event_hour string, event_type string"
EVENT_SCHEMA = "struct<timestamp: string, data: struct<adserverRequestId: string>>"
STAGING_SCHEMA = """etl_batch_tag string NOT NULL, event_type string, adserver_request_id string NOT NULL,
    event_timestamp timestamp_ntz NOT NULL, src string NOT NULL"""
QUARANTINE_SCHEMA = "etl_batch_tag string NOT NULL, event_type string, outcome string NOT NULL, src string"


def staging_table(warehouse: Warehouse) -> Table:
    """Return the table of valid events, partitioned by batch and sorted by event type."""
    return warehouse.table(
        "adserver_staging", BATCH_TAG_COLUMN, STAGING_SCHEMA, sort_by=["event_type"]
    )


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of invalid lines, with their raw text and rejection reason."""
    return warehouse.table(
        "adserver_quarantine",
        BATCH_TAG_COLUMN,
        QUARANTINE_SCHEMA,
        sort_by=["event_type"],
    )


def list_delivered_hours(spark: SparkSession, root: str) -> Hours:
    """Return the hours that have a partition folder under ``root``."""
    names = Folder(spark, root).names(".")
    return Hours(
        datetime.strptime(name, HOUR_PARTITION_FORMAT)
        for name in names
        if name.startswith("event_hour=")
    )


def read_event_files(spark: SparkSession, root: str, hours: Hours) -> DataFrame:
    """Read each line in the given hourly partitions as ``src``, with its batch tag and event type."""
    partition_paths = [
        f"{root}/{hour:{HOUR_PARTITION_FORMAT}}"
        for hour in sorted(set(hours).intersection(list_delivered_hours(spark, root)))
    ]
    lines_df = (
        spark.read.schema(FILE_SCHEMA).option("basePath", root).text(partition_paths)
    )
    lines_df = lines_df.selectExpr(
        f"event_hour || ':00:00' AS {BATCH_TAG_COLUMN}", "event_type", "value AS src"
    )
    # With no input files, Spark cannot discover the partition columns and the scan fails.
    return lines_df if lines_df.inputFiles() else lines_df.limit(0)


def validate_events(lines_df: DataFrame) -> DataFrame:
    """Add each line's request id, timestamp and ``outcome``, which is ``staged`` or its first validation failure."""
    events_df = with_parsed_payload(lines_df, "src", EVENT_SCHEMA).withColumns(
        {
            REQUEST_ID: F.expr("nullif(payload.data.adserverRequestId, '')"),
            "event_timestamp": try_timestamp(F.col("payload.timestamp")),
        }
    )
    outcome = (
        F.when(F.isnull("payload"), "malformed")
        .when(F.isnull(REQUEST_ID), "no_request_id")
        .when(F.isnull("event_timestamp"), "bad_timestamp")
        .otherwise(STAGED)
    )
    return events_df.withColumn("outcome", outcome).drop("payload")


def ingest_event_files(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    hours: Hours | None = None,
) -> DataFrame:
    """Overwrite the hourly batches in staging and quarantine, and return the written line counts by outcome."""
    target = Warehouse(spark, warehouse)
    staging = staging_table(target)
    quarantine = quarantine_table(target)
    batch_hours = list_delivered_hours(spark, root) if hours is None else hours
    with staged(
        validate_events(read_event_files(spark, root, batch_hours))
    ) as events_df:

        def overwrite_batches(table: Table) -> None:
            df = events_df.filter((F.col("outcome") == STAGED) == (table is staging))
            table.replace(conform(df, table.schema), batch_hours)

        run_in_parallel(spark, overwrite_batches, [staging, quarantine])
    written_df = union_by_name(
        [
            staging.read(batch_hours).withColumn("outcome", F.lit(STAGED)),
            quarantine.read(batch_hours),
        ]
    )
    return written_df.groupBy(BATCH_TAG_COLUMN, "event_type", "outcome").agg(
        F.count("*").alias("line_count")
    )
