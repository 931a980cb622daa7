"""Streaming jobs that deduplicate beacons and join them to their requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.functions.times import add_hours, batch_hour
from bidtally.hours import Hours
from bidtally.operators.aggregates import union_by_name
from bidtally.operators.joins import exclude_existing_keys, salted_join
from bidtally.plans.logs import BEACON_DEDUP_KEYS, DOMAIN, REQUEST_ID
from bidtally.session import staged
from bidtally.sources.schemas import BEACONS, IMPRESSION_REQUESTS
from bidtally.sources.tables import Warehouse, collect_slice_keys
from bidtally.streaming.deliveries import Pace

LOG_SCHEMA = """event_type string, event_timestamp timestamp_ntz, adserver_request_id string, source_id string,
    seat_id string, deal_id string, creative_id string, duration_ms int, gross_revenue_usd decimal(16,5),
    event_hour timestamp_ntz"""
IS_VALID_BEACON = f"event_type IS NOT NULL AND event_timestamp IS NOT NULL AND {REQUEST_ID} IS NOT NULL"

EVENT_SCHEMA = """adserver_request_id string, event_type string, event_timestamp timestamp_ntz,
    placement_domain_key string, event_hour timestamp_ntz"""
MATCH_SCHEMA = """adserver_request_id string, impression_request_timestamp timestamp_ntz, placement_domain_key string,
    event_type string, event_timestamp timestamp_ntz, delay_ms bigint, event_hour timestamp_ntz"""


def stream_beacon_dedup(
    spark: SparkSession, folder: str, warehouse: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append each beacon to the raw log exactly once, however late its duplicates arrive, and return the log.

    Duplicates share an event timestamp, so only the hours present in a micro-batch are looked up. Rows with a null
    event type, timestamp or request id are written to ``beacon_quarantine``.
    """
    target = Warehouse(spark, warehouse)
    log_table = target.table("raw_log_beacons", "event_hour", LOG_SCHEMA)
    quarantine_table = target.table("beacon_quarantine", "arrival_day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            invalid_df = staged_df.filter(f"NOT ({IS_VALID_BEACON})").withColumn(
                "arrival_day", F.to_date("event_hour")
            )
            quarantine_table.append(invalid_df, batch_id)
            valid_df = staged_df.filter(IS_VALID_BEACON).select(
                *BEACON_DEDUP_KEYS, batch_hour("event_timestamp").alias("event_hour")
            )
            existing_df = log_table.read(collect_slice_keys(valid_df, "event_hour"))
            log_table.append(
                exclude_existing_keys(
                    valid_df.distinct(), existing_df, BEACON_DEDUP_KEYS
                ),
                batch_id,
            )

    return pace.consume(
        pace.read(spark, folder, BEACONS), log_table, process_batch
    ).drop("event_hour")


def join_requests_to_beacons(
    request_source_df: DataFrame, beacon_source_df: DataFrame
) -> DataFrame:
    """Join the requests in the first DataFrame to the beacons in the second that follow them within an hour.

    The hour is part of the join key, so a request id that is reused for days does not fan out across all of them.
    """
    requests_df = request_source_df.filter("event_type = 'request'").select(
        REQUEST_ID,
        F.col("event_timestamp").alias("impression_request_timestamp"),
        DOMAIN,
        F.explode(F.array("event_hour", add_hours("event_hour", 1))).alias(
            "event_hour"
        ),
    )
    beacons_df = beacon_source_df.filter("event_type <> 'request'").drop(DOMAIN)
    delay_sql = "(event_timestamp - impression_request_timestamp)"
    return (
        salted_join(beacons_df, requests_df, [REQUEST_ID, "event_hour"])
        .filter(f"{delay_sql} BETWEEN INTERVAL 0 HOURS AND INTERVAL 1 HOUR")
        .selectExpr(
            REQUEST_ID,
            "impression_request_timestamp",
            DOMAIN,
            "event_type",
            "event_timestamp",
            f"{delay_sql} DIV INTERVAL 1 MILLISECOND AS delay_ms",
            "event_hour",
        )
    )


def stream_request_beacon_join(
    spark: SparkSession, folder: str, warehouse: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Enrich renders and clicks with the domain of each matching request made up to an hour earlier.

    Either side may arrive first. Each micro-batch joins its beacons to all stored requests in the surrounding hours,
    and its requests to the beacons from earlier micro-batches.
    """
    target = Warehouse(spark, warehouse)
    events_table = target.table("request_beacon_events", "event_hour", EVENT_SCHEMA)
    matches_table = target.table("request_beacon_matches", "event_hour", MATCH_SCHEMA)
    requests_df = pace.read(spark, folder, IMPRESSION_REQUESTS).selectExpr(
        REQUEST_ID,
        "'request' AS event_type",
        "impression_request_timestamp AS event_timestamp",
        DOMAIN,
    )
    beacons_df = pace.read(spark, folder, BEACONS).filter(
        "event_type IN ('rendered', 'click')"
    )
    events_df = (
        union_by_name(
            [
                requests_df,
                beacons_df.select(REQUEST_ID, "event_type", "event_timestamp"),
            ]
        )
        .dropna(subset=[REQUEST_ID, "event_timestamp"])
        .withColumn("event_hour", batch_hour("event_timestamp"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_version = events_table.latest()
        new_df = batch_df.distinct()
        hours = Hours(events_table.append(new_df, batch_id)).padded(before=1, after=1)
        matched_df = (
            join_requests_to_beacons(events_table.read(hours), new_df)
            .union(
                join_requests_to_beacons(
                    new_df, events_table.read(hours, previous_version)
                )
            )
            .distinct()
        )
        matches_table.append(
            exclude_existing_keys(
                matched_df, matches_table.read(hours), matched_df.columns
            ),
            batch_id,
        )

    return pace.consume(events_df, matches_table, process_batch).drop("event_hour")
