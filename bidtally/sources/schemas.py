"""Schemas and time columns of the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidtally.functions.times import batch_hour


@dataclass(frozen=True)
class InputTable:
    """Definition of an upstream table.

    ``time`` is the column that assigns rows to a batch hour; ``day`` is the matching date column, if there is one.
    """

    name: str
    schema: str
    time: str | None = None
    day: str | None = None

    @property
    def hour(self) -> Column:
        """Column expression for the batch hour of a row."""
        return (
            F.col(self.time) if self.time.endswith("_hour") else batch_hour(self.time)
        )


_ATTRIBUTES = "placement_domain_key string, country_code string, user_agent_device_category string, user_agent_browser string"
_FACT_DIMENSIONS = f"""event_hour timestamp_ntz, event_day date, etl_batch_tag string, source_id string,
    deal_id string, {_ATTRIBUTES}, seat_id string"""

IMPRESSION_REQUESTS = InputTable(
    "impression_requests",
    f"""adserver_request_id string, impression_request_timestamp timestamp_ntz,
    impression_request_hour timestamp_ntz, impression_request_day date, etl_batch_tag string,
    {_ATTRIBUTES}, uid string, sync_uid string""",
    time="impression_request_hour",
    day="impression_request_day",
)
BID_REQUESTS = InputTable(
    "raw_log_bid_request_imp",
    """adserver_request_id string, bid_request_timestamp timestamp_ntz, bid_request_hour timestamp_ntz,
    bid_request_day date, etl_batch_tag string, endpoint_source_id string, imp_pmp_json string,
    has_native_bid_request boolean, has_video_bid_request boolean, has_banner_bid_request boolean""",
    time="bid_request_hour",
    day="bid_request_day",
)
RESPONSES = InputTable(
    "raw_log_enriched_bid_response_seat",
    """adserver_request_id string, event_timestamp timestamp_ntz, etl_batch_tag string, source_id string,
    seat_id string, response_ms int,
    bids array<struct<bid_id: string, deal_id: string, adomain: string, price_cpm_usd: decimal(12,4)>>""",
    time="event_timestamp",
)
BID_FACT = InputTable(
    "bid_fact",
    f"{_FACT_DIMENSIONS}, adomain string, bid_count bigint, bid_amount_usd decimal(20,10)",
    time="event_hour",
    day="event_day",
)
BEACON_FACT = InputTable(
    "beacon_metric_fact",
    f"""{_FACT_DIMENSIONS}, impression_rendered_count bigint, server_impression_count bigint, click_count bigint,
    exchange_gross_revenue_usd decimal(16,5), publisher_earnings_usd decimal(16,5), fees_usd decimal(16,5)""",
    time="event_hour",
    day="event_day",
)
ADSERVER_EVENTS = InputTable(
    "adserver_ingest_initial",
    "event_type string, event_hour timestamp_ntz, event_timestamp timestamp_ntz, src string",
    time="event_hour",
)
BEACONS = InputTable(
    "beacon_ingest_initial",
    """event_type string, event_hour timestamp_ntz, event_timestamp timestamp_ntz, source_bucket string,
    adserver_request_id string, source_id string, seat_id string, deal_id string, creative_id string,
    duration_ms int, gross_revenue_usd decimal(16,5)""",
    time="event_hour",
)
REQUEST_BODIES = InputTable(
    "bidrequest_ingest_initial",
    "event_hour timestamp_ntz, event_timestamp timestamp_ntz, src string",
    time="event_hour",
)
REPORT_LINES = InputTable(
    "dsp_report_lines",
    """report_line_id bigint, revision int, report_day date, source_id string, seat_id string, deal_id string,
    reported_impressions bigint, reported_spend string, is_withdrawn boolean, sent_at_local timestamp_ntz,
    time_zone string""",
)
PLACEMENT_DOMAINS = InputTable(
    "placement_domains",
    "placement_domain_key string, domain_name string, publisher_id bigint, publisher_name string",
)
DIMENSION_MEMBERS = InputTable(
    "dimension_members", "dimension_name string, member_key string, member_name string"
)
DEAL_AUDIENCES = InputTable("deal_audiences", "deal_id string, audience_id string")

# Landing tables store the ingestion hour in event_hour; tagged tables store it in etl_batch_tag.
LANDING_TABLES = (ADSERVER_EVENTS, BEACONS, REQUEST_BODIES)
TAGGED_TABLES = (IMPRESSION_REQUESTS, BID_REQUESTS, RESPONSES, BID_FACT, BEACON_FACT)

INPUT_TABLES = {
    table.name: table
    for table in (
        *TAGGED_TABLES,
        *LANDING_TABLES,
        REPORT_LINES,
        PLACEMENT_DOMAINS,
        DIMENSION_MEMBERS,
        DEAL_AUDIENCES,
    )
}
