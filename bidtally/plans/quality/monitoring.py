"""Reports on input volume and latency. Window functions run over hourly aggregates, never over raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidtally.functions.times import add_hours, hours_between, batch_tag_to_hour
from bidtally.operators.aggregates import union_by_name, sum_measures
from bidtally.operators.completeness import (
    fill_gaps,
    hour_gaps,
    hourly_counts,
    with_usual_count,
)
from bidtally.operators.merges import BATCH_TAG_COLUMN
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import (
    BEACON_FACT,
    BID_FACT,
    BID_REQUESTS,
    IMPRESSION_REQUESTS,
    LANDING_TABLES,
    TAGGED_TABLES,
)

BUYER_COLUMNS = {
    BID_FACT: "source_id",
    BEACON_FACT: "source_id",
    BID_REQUESTS: "endpoint_source_id",
}


def missing_hour_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the gaps in each buyer's hourly data in the fact tables and the bid-request log, for backfills."""
    inputs = Inputs.of(spark, source)
    group_keys = ["table_name", "source_id"]
    observed_hours = union_by_name(
        inputs.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{buyer_column} AS source_id",
            f"{table.time} AS hour",
        )
        for table, buyer_column in BUYER_COLUMNS.items()
    )
    gaps = hour_gaps(observed_hours.distinct(), group_keys, "hour").filter(
        "missing_hours > 0"
    )
    return gaps.select(
        *group_keys,
        add_hours("hour", 1).alias("first_missing_hour"),
        add_hours("hour", F.col("missing_hours")).alias("last_missing_hour"),
        "missing_hours",
    )


def hourly_volume_anomalies(
    spark: SparkSession, source: Source, deviation: float = 0.5
) -> DataFrame:
    """Return the hours whose row count differs from the baseline by more than the fraction ``deviation``.

    The baseline is the table's median row count for the same hour of day on all other days.
    """
    inputs = Inputs.of(spark, source)
    rows = union_by_name(
        inputs.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"{table.time} AS event_hour"
        )
        for table in (IMPRESSION_REQUESTS, BID_REQUESTS, BID_FACT, BEACON_FACT)
    )
    counts = fill_gaps(
        hourly_counts(rows.dropna(), *rows.columns), ["table_name"], "event_hour"
    )
    direction = f"""CASE WHEN row_count < usual_count * {1 - deviation} THEN 'low'
                         WHEN row_count > usual_count * {1 + deviation} THEN 'high' END AS direction"""
    with_baseline = with_usual_count(counts, ["table_name", F.hour("event_hour")])
    return with_baseline.selectExpr("*", direction).dropna(subset="direction")


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each input's distribution of arrival delays in hours, for tuning wait times and reprocessing windows."""
    inputs = Inputs.of(spark, source)
    delays = {
        table: hours_between("event_timestamp", "event_hour")
        for table in LANDING_TABLES
    }
    delays |= {
        table: hours_between(table.time, batch_tag_to_hour(BATCH_TAG_COLUMN))
        for table in TAGGED_TABLES
    }
    rows = union_by_name(
        inputs.read(table).select(
            F.lit(table.name).alias("table_name"),
            delay.alias("delay_hours"),
            F.expr("1L AS row_count"),
        )
        for table, delay in delays.items()
    )
    counts = sum_measures(rows, ["table_name", "delay_hours"], ["row_count"]).dropna()
    table_window = Window.partitionBy("table_name")
    cumulative_count = F.sum("row_count").over(table_window.orderBy("delay_hours"))
    return counts.withColumn(
        "cumulative_share", cumulative_count / F.sum("row_count").over(table_window)
    )
