"""DuckDB reference queries that compute the exact ground truth for the estimation jobs."""

from __future__ import annotations

from bidtally.plans.sql import WITH_LOGS

UID_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE sightings AS (SELECT DISTINCT uid, sync_uid FROM impression_requests WHERE uid <> '000000000000'),
links AS (SELECT DISTINCT one.uid, other.uid AS linked FROM sightings AS one JOIN sightings AS other USING (sync_uid)),
reached AS (
    SELECT uid AS origin, uid FROM sightings
    UNION
    SELECT origin, linked FROM reached JOIN links USING (uid)
)
SELECT origin AS uid, min(uid) AS cluster_uid, count(DISTINCT uid) AS cluster_size FROM reached GROUP BY origin
"""

HEAVY_DEALS_SQL = f"""{WITH_LOGS}
SELECT bid_request_day AS event_day, listed_id AS deal_id, count(DISTINCT log_row) AS listing_count,
       (sum(listing_count) OVER (PARTITION BY event_day))::BIGINT AS day_listing_count
FROM listings WHERE listed_id IS NOT NULL GROUP BY 1, 2 QUALIFY 200 * listing_count >= day_listing_count
"""

EXACT_DEAL_REACH_SQL = f"""{WITH_LOGS}
SELECT listed_id AS deal_id, bid_request_day AS event_day, count(DISTINCT uid) AS user_count
FROM listings JOIN impression_requests USING (adserver_request_id)
WHERE listed_id IS NOT NULL AND uid <> '000000000000' GROUP BY GROUPING SETS ((listed_id, bid_request_day), (listed_id))
"""

SORTED_BID_PRICES_SQL = f"""{WITH_LOGS}
SELECT event_timestamp::DATE AS event_day, source_id, list(price_cpm_usd ORDER BY price_cpm_usd) AS prices
FROM logged_bids WHERE event_timestamp IS NOT NULL AND price_cpm_usd > 0 GROUP BY ALL
"""

BID_PROPENSITY_EXAMPLES_SQL = f"""{WITH_LOGS}
SELECT adserver_request_id, source_id, bool_or(did_bid IS NOT NULL) AS did_bid, min(bid_request_day) AS example_day
FROM (SELECT *, endpoint_source_id AS source_id FROM raw_log_bid_request_imp WHERE adserver_request_id IS NOT NULL)
LEFT JOIN (SELECT DISTINCT adserver_request_id, source_id, true AS did_bid FROM logged_bids)
USING (adserver_request_id, source_id)
GROUP BY ALL
"""

BID_PRICE_EXAMPLES_SQL = f"""{WITH_LOGS}
SELECT adserver_request_id, source_id, max(price_cpm_usd) AS top_price_cpm_usd,
       min(event_timestamp)::DATE AS example_day
FROM logged_bids
WHERE price_cpm_usd > 0 AND adserver_request_id IS NOT NULL AND source_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY ALL
"""

HOURLY_BUYER_VOLUMES_SQL = """
SELECT endpoint_source_id AS source_id, bid_request_hour AS event_hour, count(*) AS row_count
FROM raw_log_bid_request_imp GROUP BY ALL
"""
