"""Streaming row counts and readiness checks, as an alternative to polling the tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidtally.hours import HOURS_PER_DAY
from bidtally.operators.completeness import hourly_counts, with_thresholds
from bidtally.operators.joins import exclude_existing_keys
from bidtally.operators.merges import BATCH_TAG_COLUMN
from bidtally.plans.quality.readiness import FACT_ROWS_PER_HOUR
from bidtally.session import clone_session
from bidtally.sources.schemas import BEACON_FACT, IMPRESSION_REQUESTS
from bidtally.sources.tables import Warehouse
from bidtally.streaming.deliveries import Pace

# Each micro-batch commits one state store per shuffle partition, so use few: the state is only one count per hour.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, row_count bigint"
READINESS_SCHEMA = "event_day date, min_rows bigint, full_hours bigint, is_complete boolean, ready_batch_tag string"
RELEASE_SCHEMA = "event_day date, min_rows bigint"


def stream_hourly_counts(
    spark: SparkSession, folder: str, warehouse: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain impression request counts per event-time hour. Each micro-batch overwrites only the changed hours."""
    table = Warehouse(spark, warehouse).table(
        "hourly_request_counts", "window_start", WINDOW_SCHEMA
    )
    requests_df = pace.read(
        clone_session(spark, SMALL_STATE_SETTINGS), folder, IMPRESSION_REQUESTS
    )
    windowed_df = hourly_counts(
        requests_df, F.window("impression_request_timestamp", "1 hour")
    )
    counts_df = windowed_df.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "row_count"
    )
    return pace.consume(
        counts_df,
        table,
        lambda batch_df, _: table.replace(
            batch_df.repartition(F.to_date("window_start"))
        ),
    )


def day_readiness(counts_df: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count the hours that meet each threshold per day, and find the ETL batch that completed the day.

    ``counts_df`` holds row counts per hour and batch tag.
    """
    running_count = F.sum("row_count").over(
        Window.partitionBy("event_day", "event_hour").orderBy(BATCH_TAG_COLUMN)
    )
    is_complete = f"count(full_since) = {HOURS_PER_DAY}"
    return (
        with_thresholds(
            counts_df.repartition("event_day").withColumn("so_far", running_count),
            thresholds,
        )
        .groupBy("event_day", "event_hour", "min_rows")
        .agg(
            F.expr(
                f"min(IF(so_far >= min_rows, {BATCH_TAG_COLUMN}, NULL)) AS full_since"
            )
        )
        .groupBy("event_day", "min_rows")
        .agg(
            F.count("full_since").alias("full_hours"),
            F.expr(f"{is_complete} AS is_complete"),
            F.expr(f"IF({is_complete}, max(full_since), NULL) AS ready_batch_tag"),
        )
    )


def stream_day_readiness(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    pace: Pace = Pace(),
    thresholds: Sequence[int] = (FACT_ROWS_PER_HOUR, 7, 1),
) -> DataFrame:
    """Track daily completeness of the beacon fact and record complete days in ``day_releases``, once per threshold."""
    target = Warehouse(spark, warehouse)
    counts_table = target.table("beacon_fact_batch_counts", "event_day")
    readiness_table = target.table("day_readiness", "event_day", READINESS_SCHEMA)
    releases_table = target.table("day_releases", "event_day", RELEASE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = counts_table.append(
            hourly_counts(batch_df, "event_day", "event_hour", BATCH_TAG_COLUMN),
            batch_id,
        )
        readiness_table.replace(
            day_readiness(counts_table.read(days), thresholds), days
        )
        complete_df = (
            readiness_table.read(days)
            .filter("is_complete")
            .select("event_day", "min_rows")
        )
        releases_table.append(
            exclude_existing_keys(
                complete_df, releases_table.read(days), complete_df.columns
            ),
            batch_id,
        )

    return pace.consume(
        pace.read(spark, folder, BEACON_FACT), readiness_table, process_batch
    )
