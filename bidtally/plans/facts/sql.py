"""DuckDB reference queries for the request-level tables and hourly fact tables."""

from __future__ import annotations

from bidtally.plans.sql import (
    ATTRIBUTES,
    COALESCED_ATTRIBUTES,
    COALESCED_COUNTRY,
    COALESCED_DEVICE,
    COALESCED_DOMAIN,
    WITH_LOGS,
    counts,
    revenue_sums,
    json_array_elements,
    first_request_with_hour_sql,
    first_request_sql,
)

DOMAIN_JOIN = (
    f"LEFT JOIN {first_request_sql('placement_domain_key')} USING (adserver_request_id)"
)
ATTRIBUTES_JOIN = f"LEFT JOIN {first_request_sql(*ATTRIBUTES.split(', '))} USING (adserver_request_id)"
DEAL_HOUR_COLUMNS = "event_hour, event_hour::DATE AS event_day, source_id, coalesce(deal_id, '[no_deal_id]') AS deal_id"

SEGMENTS_SUBQUERY = f"""(
    SELECT adserver_request_id, list_sort(list_distinct(list(segment ->> '$'))) AS segments
    FROM (SELECT adserver_request_id, unnest({json_array_elements("doc", "$.data.segments")}) AS segment
          FROM adserver_events WHERE event_type = 'audience-segments')
    GROUP BY ALL)"""


def _beacon_counts(*event_types: str) -> str:
    return ", ".join(
        f"count(*) FILTER (event_type = '{event_type}') AS {event_type}_count"
        for event_type in event_types
    )


def _count_requests_with_events(condition: str) -> str:
    return f"count(*) FILTER (adserver_request_id IN (SELECT adserver_request_id FROM adserver_events WHERE {condition}))"


IMPRESSION_REQUEST_FACT_LOAD_SQL = f"""{WITH_LOGS}
SELECT impression_request_hour AS event_hour, {ATTRIBUTES}, count(*) AS impression_request_count,
       {_count_requests_with_events("event_type = 'fraud-lookup' AND (doc ->> '$.data.verdict') = 'fraud'")} AS fraud_request_count,
       {_count_requests_with_events("event_type = 'request-filter'")} AS filtered_request_count
FROM {first_request_with_hour_sql(*ATTRIBUTES.split(", "))} GROUP BY impression_request_hour, {ATTRIBUTES}
"""

BID_REQUEST_FACT_LOAD_SQL = f"""
SELECT bid_request_hour AS event_hour, bid_request_day AS event_day, endpoint_source_id AS source_id,
       {COALESCED_DOMAIN}, {COALESCED_COUNTRY}, {COALESCED_DEVICE}, 10 * count(DISTINCT [adserver_request_id]) AS bid_request_count
FROM raw_log_bid_request_imp {ATTRIBUTES_JOIN} GROUP BY 1, 2, 3, 4, 5, 6
"""

THROTTLED_BID_REQUEST_FACT_LOAD_SQL = f"""{WITH_LOGS}
SELECT event_hour, buyer ->> '$.sourceId' AS source_id, buyer ->> '$.reason' AS throttle_reason, {COALESCED_DOMAIN},
       count(DISTINCT [adserver_request_id]) AS throttled_request_count
FROM (SELECT *, unnest({json_array_elements("doc", "$.data.throttled")}) AS buyer FROM adserver_events
      WHERE event_type = 'smart-throttling')
{DOMAIN_JOIN} GROUP BY 1, 2, 3, 4
"""

BID_RESPONSE_SEAT_FACT_LOAD_SQL = f"""{WITH_LOGS}
SELECT event_hour, source_id, seat_id, {COALESCED_DOMAIN}, count(*) AS response_count,
       count(*) FILTER (bid_count = 0) AS no_bid_count, {counts("bid_count")},
       avg(response_ms) AS avg_response_ms, max(response_ms) AS max_response_ms
FROM responses {DOMAIN_JOIN} WHERE event_hour IS NOT NULL GROUP BY 1, 2, 3, 4
"""

BID_FACT_LOAD_SQL = f"""{WITH_LOGS}
SELECT {DEAL_HOUR_COLUMNS}, {COALESCED_ATTRIBUTES}, count(*) AS bid_count,
       (coalesce(sum(price_cpm_usd), 0) * 0.001)::DECIMAL(20,10) AS bid_amount_usd
FROM logged_bids {ATTRIBUTES_JOIN} WHERE event_hour IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""

BID_ERROR_FACT_LOAD_SQL = f"""{WITH_LOGS}, errors AS (
    SELECT DISTINCT event_hour, adserver_request_id, doc ->> '$.data.sourceId' AS source_id,
           doc ->> '$.data.code' AS error_code
    FROM adserver_events WHERE event_type = 'bid-error' AND json_type(doc) = 'OBJECT'
)
SELECT event_hour, source_id, error_code, {COALESCED_DOMAIN}, count(*) AS error_count,
       count(*) FILTER (EXISTS (FROM responses WHERE responses.adserver_request_id = errors.adserver_request_id
                                                 AND responses.source_id = errors.source_id)) AS answered_error_count
FROM errors {DOMAIN_JOIN} GROUP BY 1, 2, 3, 4
"""

BEACON_METRIC_FACT_LOAD_SQL = f"""{WITH_LOGS}
SELECT {DEAL_HOUR_COLUMNS}, {COALESCED_ATTRIBUTES}, sum(served_count)::BIGINT AS server_impression_count,
       sum(rendered_count)::BIGINT AS impression_rendered_count, {counts("click_count")},
       coalesce(sum(gross_revenue_usd), 0)::DECIMAL(16,5) AS exchange_gross_revenue_usd
FROM beacons {ATTRIBUTES_JOIN}
WHERE event_hour IS NOT NULL AND event_type IN ('served', 'rendered', 'click') GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""

BEACON_PIVOT_BY_REQUEST_SQL = f"""{WITH_LOGS}
SELECT adserver_request_id, min(event_timestamp) AS first_beacon_timestamp,
       {_beacon_counts("served", "rendered", "visible", "video", "click", "share", "qr_scan")},
       max(duration_ms) FILTER (event_type = 'video') AS max_duration_ms,
       coalesce(max_duration_ms >= 15000, false) AS watched_15s, {revenue_sums("gross_revenue_usd")}
FROM beacons WHERE adserver_request_id IS NOT NULL GROUP BY adserver_request_id
"""

AUCTION_BID_RESPONSE_JOINED_SQL = f"""{WITH_LOGS}, auctions AS (
    SELECT adserver_request_id, count(*) AS bid_count, count(DISTINCT source_id) AS source_count,
           list(logged_bids ORDER BY price_cpm_usd DESC, event_timestamp, source_id, seat_id, deal_id) AS ranked
    FROM logged_bids WHERE adserver_request_id IS NOT NULL AND price_cpm_usd > 0 GROUP BY ALL
)
SELECT adserver_request_id, bid_count, source_count, ranked[1].source_id AS top_source_id,
       ranked[1].seat_id AS top_seat_id,
       ranked[1].deal_id AS top_deal_id, ranked[1].price_cpm_usd AS top_price_cpm_usd,
       ranked[2].price_cpm_usd AS second_price_cpm_usd,
       EXISTS (FROM beacons WHERE event_type = 'served' AND beacons.adserver_request_id = auctions.adserver_request_id
                              AND beacons.source_id = ranked[1].source_id) AS is_served
FROM auctions
"""

AUDIENCE_SEGMENTS_LOAD_SQL = f"""{WITH_LOGS}
SELECT adserver_request_id, event_hour, coalesce(segments, []) AS audience_segments,
       len(audience_segments)::INT AS segment_count
FROM (SELECT adserver_request_id, min(event_hour) AS event_hour FROM responses GROUP BY ALL)
LEFT JOIN {SEGMENTS_SUBQUERY} USING (adserver_request_id) WHERE adserver_request_id IS NOT NULL
"""

BEACON_ADSERVER_JOINED_SQL = f"""{WITH_LOGS}
SELECT adserver_request_id, event_hour, placement_domain_key, country_code, uid,
       coalesce(buyers, 0) AS requested_source_count, coalesce(bid_count, 0) AS bid_count, top_price_cpm_usd,
       coalesce(segments, []) AS audience_segments, served_count, rendered_count, click_count, share_count,
       gross_revenue_usd
FROM (SELECT adserver_request_id, min(event_hour) AS event_hour,
             {_beacon_counts("served", "rendered", "click", "share")},
             {revenue_sums("gross_revenue_usd")}
      FROM beacons WHERE adserver_request_id IS NOT NULL GROUP BY ALL)
LEFT JOIN {first_request_sql("placement_domain_key", "country_code", "uid")} USING (adserver_request_id)
LEFT JOIN (SELECT adserver_request_id, count(DISTINCT endpoint_source_id) AS buyers
           FROM raw_log_bid_request_imp GROUP BY ALL) USING (adserver_request_id)
LEFT JOIN (SELECT adserver_request_id, count(*) AS bid_count, max(price_cpm_usd) AS top_price_cpm_usd
           FROM logged_bids GROUP BY ALL) USING (adserver_request_id)
LEFT JOIN {SEGMENTS_SUBQUERY} USING (adserver_request_id)
"""
