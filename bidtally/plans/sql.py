"""Shared SQL fragments for the DuckDB reference queries. Only tests run these queries, to verify job output."""

from __future__ import annotations

TAG_FORMAT = "'%Y-%m-%dT%H:00:00'"

ATTRIBUTES = (
    "placement_domain_key, country_code, user_agent_device_category, user_agent_browser"
)
COALESCED_DOMAIN = "coalesce(placement_domain_key, '[unknown_placement_domain]') AS placement_domain_key"
COALESCED_COUNTRY = "coalesce(country_code, 'unknown_country') AS country_code"
COALESCED_DEVICE = "coalesce(user_agent_device_category, '[unknown_user_agent_device_category]') AS user_agent_device_category"
COALESCED_BROWSER = (
    "coalesce(user_agent_browser, '[unknown_user_agent_browser]') AS user_agent_browser"
)
COALESCED_ATTRIBUTES = (
    f"{COALESCED_DOMAIN}, {COALESCED_COUNTRY}, {COALESCED_DEVICE}, {COALESCED_BROWSER}"
)


def try_parse_timestamp(expr: str) -> str:
    """Build SQL that parses an ISO 8601 string as a timestamp, ignoring the time zone suffix; null if invalid."""
    pattern = r"^(\d{4}-\d\d-\d\d(?:[T ][0-9:.]+)?)(?:Z|[-+]\d\d:\d\d)?$"
    return f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS TIMESTAMP)"


def try_parse_json(expr: str) -> str:
    """Build SQL that parses a string as JSON; null if malformed."""
    return f"CASE WHEN json_valid({expr}) THEN {expr}::JSON END"


def json_array_elements(json_expr: str, path: str) -> str:
    """Build SQL that extracts the JSON array at ``path`` as a list; empty if the value is not an array."""
    return f"CASE WHEN json_type({json_expr}, '{path}') = 'ARRAY' THEN json_extract({json_expr}, '{path}[*]') ELSE [] END"


def counts(*columns: str) -> str:
    """Build SQL that sums each integer column, defaulting to 0."""
    return ", ".join(
        f"coalesce(sum({column}), 0)::BIGINT AS {column}" for column in columns
    )


def revenue_sums(*columns: str) -> str:
    """Build SQL that sums each revenue column, defaulting to 0."""
    return ", ".join(
        f"coalesce(sum({column}), 0)::DECIMAL(16,5) AS {column}" for column in columns
    )


def first_request_sql(*tiebreakers: str, where: str = "true") -> str:
    """Build a subquery for the first impression request per request ID, ordered by timestamp, then ``tiebreakers``."""
    order_by = ", ".join(
        f"{column} NULLS LAST"
        for column in ("impression_request_timestamp", *tiebreakers)
    )
    return f"""(SELECT * EXCLUDE (etl_batch_tag) FROM impression_requests WHERE adserver_request_id IS NOT NULL
                AND {where}
        QUALIFY row_number() OVER (PARTITION BY adserver_request_id ORDER BY {order_by}) = 1)"""


def first_request_with_hour_sql(*tiebreakers: str) -> str:
    """Build the ``first_request_sql`` subquery over rows with a non-null request hour."""
    return first_request_sql(
        "impression_request_hour",
        *tiebreakers,
        where="impression_request_hour IS NOT NULL",
    )


BID_SUMS = f"{counts('bid_count')}, coalesce(sum(bid_amount_usd), 0)::DECIMAL(20,10) AS bid_amount_usd"
BEACON_SUMS = f"{counts('impression_rendered_count', 'server_impression_count')}, {revenue_sums('exchange_gross_revenue_usd')}"

# Query prefix with CTEs that parse and deduplicate the logs.
WITH_LOGS = f"""
WITH RECURSIVE adserver_events AS (
    SELECT event_type, event_hour, {try_parse_json("src")} AS doc, doc ->> '$.data.adserverRequestId' AS adserver_request_id
    FROM adserver_ingest_initial
), announced AS (
    SELECT event_hour, adserver_request_id, {try_parse_timestamp("doc ->> '$.timestamp'")} AS payload_time,
           experiment ->> '$.label' AS experiment_label, experiment ->> '$.group' AS experiment_group
    FROM (SELECT *, unnest({json_array_elements("doc", "$.data.experiments")}) AS experiment
          FROM adserver_events WHERE event_type = 'experimental-group')
), memberships AS (
    SELECT DISTINCT adserver_request_id, experiment_label, experiment_group FROM announced
    WHERE adserver_request_id IS NOT NULL AND experiment_label IS NOT NULL AND experiment_group IS NOT NULL
), listings AS (
    SELECT *, endpoint_source_id AS source_id, deal ->> '$.id' AS listed_id
    FROM (SELECT * EXCLUDE (deals), unnest(CASE WHEN len(deals) > 0 THEN deals ELSE [NULL] END) AS deal
          FROM (SELECT *, row_number() OVER () AS log_row, {json_array_elements(try_parse_json("imp_pmp_json"), "$.deals")} AS deals
                FROM raw_log_bid_request_imp))
), responses AS (
    SELECT DISTINCT *, date_trunc('hour', event_timestamp) AS event_hour,
           coalesce(len([bid FOR bid IN bids IF bid IS NOT NULL]), 0) AS bid_count
    FROM raw_log_enriched_bid_response_seat
), logged_bids AS (
    SELECT * EXCLUDE (bid), bid.* FROM (SELECT * EXCLUDE (bids, bid_count), unnest(bids) AS bid FROM responses)
    WHERE bid IS NOT NULL
), beacons AS (
    SELECT * EXCLUDE (gross_revenue_usd), date_trunc('hour', event_timestamp) AS event_hour,
           (event_type = 'served')::INT AS served_count, (event_type = 'rendered')::INT AS rendered_count,
           (event_type = 'click')::INT AS click_count,
           CASE WHEN event_type = 'rendered' THEN gross_revenue_usd END AS gross_revenue_usd
    FROM (SELECT DISTINCT * EXCLUDE (event_hour, source_bucket) FROM beacon_ingest_initial)
)"""
