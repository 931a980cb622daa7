"""Shared helpers that parse the exchange's logs and remove duplicate deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtally.functions.numbers import REVENUE_TYPE, total
from bidtally.functions.payloads import parse_json_payload
from bidtally.functions.times import batch_hour
from bidtally.hours import Hours
from bidtally.operators.aggregates import first_per_key, sum_measures
from bidtally.operators.joins import with_parsed_payload
from bidtally.sources.inputs import Inputs
from bidtally.sources.schemas import (
    ADSERVER_EVENTS,
    BEACONS,
    IMPRESSION_REQUESTS,
    RESPONSES,
)

REQUEST_ID = "adserver_request_id"
DOMAIN = "placement_domain_key"

# Warehouse placeholder values for the open auction's deal id and for unknown request attributes.
NO_DEAL_ID = "[no_deal_id]"
UNKNOWN_PLACEHOLDERS = {
    "placement_domain_key": "[unknown_placement_domain]",
    "country_code": "unknown_country",
    "user_agent_device_category": "[unknown_user_agent_device_category]",
    "user_agent_browser": "[unknown_user_agent_browser]",
}
ATTRIBUTES = tuple(UNKNOWN_PLACEHOLDERS)

# The uid shared by all users who opted out.
OPTED_OUT_UID = "000000000000"

# Columns that identify a beacon. Arrival hour and source bucket are excluded because they can differ on redelivery.
BEACON_DEDUP_KEYS = (
    "event_type",
    "event_timestamp",
    "adserver_request_id",
    "source_id",
    "seat_id",
    "deal_id",
    "creative_id",
    "duration_ms",
    "gross_revenue_usd",
)

# Beacons assigned to hours by event time rather than arrival time.
BEACONS_BY_EVENT_TIME = replace(BEACONS, time="event_timestamp")


def extract_deal_ids() -> Column:
    """Return the nullable id of each deal in a bid request, or null if the deals array is missing or malformed."""
    return parse_json_payload(
        "imp_pmp_json", "struct<deals: array<struct<id: string>>>"
    )["deals"]["id"]


def filter_by_hours(
    df: DataFrame, hours: Hours | None, column: str = "event_hour"
) -> DataFrame:
    """Keep the rows whose timestamp in ``column`` falls within the given hours."""
    return df if hours is None else df.filter(hours.cover(column))


def filter_by_days(
    df: DataFrame, hours: Hours | None, column: str = "event_day"
) -> DataFrame:
    """Keep the rows whose date in ``column`` overlaps the given hours."""
    return df if hours is None else df.filter(F.col(column).isin(hours.days))


def sum_by_attributes(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Apply ``sum_measures`` over keys made up of a time, a buyer and request attributes, including the domain.

    These keys have too high a cardinality for map-side aggregation to help. Rows are therefore repartitioned by time
    and attributes only, which keeps a request's rows adjacent so they compress well. The many rows with an unknown
    domain are salted with a hash of the full key to avoid skew.
    """
    partition_keys = [key for key in keys if key not in ("source_id", "deal_id")]
    salted_df = df.withColumn(
        "spread", F.when(F.col(DOMAIN) == UNKNOWN_PLACEHOLDERS[DOMAIN], F.hash(*keys))
    )
    return sum_measures(
        salted_df.repartition(*partition_keys, "spread"),
        [*keys, "spread"],
        measures,
        *extra_aggs,
    ).drop("spread")


def get_first_request_attributes(
    inputs: Inputs, attributes: Sequence[str]
) -> DataFrame:
    """Return the attributes of each request id's earliest impression request across all hours, breaking ties on them."""
    requests_df = inputs.read(IMPRESSION_REQUESTS).dropna(subset=REQUEST_ID)
    earliest_df = first_per_key(
        requests_df, REQUEST_ID, ["impression_request_timestamp", *attributes]
    )
    return earliest_df.drop("impression_request_timestamp")


def get_first_requests(
    inputs: Inputs, columns: Sequence[str], hours: Hours | None = None
) -> DataFrame:
    """Deduplicate requests, keeping the ``event_hour`` and given columns of the earliest row with a non-null hour.

    A request is included only if that row falls within ``hours``, so hourly loads never double-count it.
    """
    requests_df = inputs.read(IMPRESSION_REQUESTS).withColumnRenamed(
        "impression_request_hour", "event_hour"
    )
    valid_df = requests_df.dropna(subset=[REQUEST_ID, "event_hour"])
    earliest_df = first_per_key(
        valid_df, REQUEST_ID, ["impression_request_timestamp", "event_hour", *columns]
    )
    return filter_by_hours(earliest_df.drop("impression_request_timestamp"), hours)


def read_distinct_responses(inputs: Inputs, hours: Hours | None = None) -> DataFrame:
    """Read deduplicated responses, with ``event_hour`` derived from the event timestamp."""
    return inputs.read_distinct(RESPONSES, hours).withColumn(
        "event_hour", batch_hour("event_timestamp")
    )


def bid_count() -> Column:
    """Return the number of non-null bids in a response."""
    return F.expr("bigint(coalesce(array_size(array_compact(bids)), 0))")


def explode_bids(responses_df: DataFrame) -> DataFrame:
    """Explode responses into one row per bid, flattening the bid fields alongside the response columns."""
    bids_df = responses_df.withColumn("bid", F.explode("bids")).filter(
        "bid IS NOT NULL"
    )
    return bids_df.select("*", "bid.*").drop("bids", "bid")


def read_distinct_beacons(
    inputs: Inputs, event_types: Sequence[str] = (), hours: Hours | None = None
) -> DataFrame:
    """Read deduplicated beacons, optionally filtered by type. ``event_hour`` is event time, not arrival time."""
    beacons_df = inputs.read_distinct(BEACONS_BY_EVENT_TIME, hours, BEACON_DEDUP_KEYS)
    if event_types:
        beacons_df = beacons_df.filter(F.col("event_type").isin(*event_types))
    return beacons_df.withColumn("event_hour", batch_hour("event_timestamp"))


def beacon_measures(event_types: Sequence[str]) -> list[Column]:
    """Return beacon aggregates: ``<type>_count`` for each event type, and ``gross_revenue_usd`` from rendered events."""
    counts = [
        F.expr(f"count_if(event_type = '{event_type}') AS {event_type}_count")
        for event_type in event_types
    ]
    revenue = total(
        F.expr("IF(event_type = 'rendered', gross_revenue_usd, NULL)"), REVENUE_TYPE
    )
    return [*counts, revenue.alias("gross_revenue_usd")]


def parse_adserver_events(
    landing_df: DataFrame,
    event_types: Sequence[str],
    data_fields: Sequence[str] = (),
    envelope_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse ad-server events of the given types and extract their request id, dropping malformed payloads.

    ``data_fields`` declares extra fields, such as ``"code: string"``, inside the payload's ``data`` object, and
    ``envelope_fields`` declares top-level ones. Both are returned in the ``payload`` column.
    """
    data_schema = (
        f"data: struct<{', '.join(['adserverRequestId: string', *data_fields])}>"
    )
    events_df = with_parsed_payload(
        landing_df.filter(F.col("event_type").isin(*event_types)),
        "src",
        f"struct<{', '.join([*envelope_fields, data_schema])}>",
    )
    return events_df.filter("payload IS NOT NULL").selectExpr(
        "event_type",
        "event_hour",
        f"payload.data.adserverRequestId AS {REQUEST_ID}",
        "payload",
    )


def read_throttling_events(inputs: Inputs, hours: Hours | None = None) -> DataFrame:
    """Return one row per throttled buyer in each throttling event, with the throttle reason."""
    throttled_field = "throttled: array<struct<sourceId: string, reason: string>>"
    events_df = parse_adserver_events(
        inputs.read(ADSERVER_EVENTS, hours), ["smart-throttling"], [throttled_field]
    )
    return events_df.selectExpr(
        "event_hour",
        REQUEST_ID,
        "inline(payload.data.throttled) AS (source_id, throttle_reason)",
    )
