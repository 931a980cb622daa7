"""DuckDB SQL equivalents of the hourly and daily aggregates."""

from __future__ import annotations

from bidtally.plans.sql import (
    BEACON_SUMS,
    BID_SUMS,
    COALESCED_DOMAIN,
    WITH_LOGS,
    counts,
    revenue_sums,
    json_array_elements,
    first_request_with_hour_sql,
    try_parse_json,
)

RENDER_AND_REVENUE_SUMS = f"{counts('impression_rendered_count')}, {revenue_sums('exchange_gross_revenue_usd')}"

BEACON_METRIC_FACT_LITE_SQL = f"""
SELECT event_hour, event_hour::DATE AS event_day, source_id, seat_id, placement_domain_key, user_agent_device_category,
       {counts("impression_rendered_count", "server_impression_count", "click_count")},
       {revenue_sums("exchange_gross_revenue_usd", "publisher_earnings_usd", "fees_usd")}
FROM beacon_metric_fact GROUP BY ALL
"""

ALL_DOMAINS_METRICS_SQL = f"""
WITH requests AS (
    SELECT impression_request_hour AS event_hour, {COALESCED_DOMAIN},
           10 * count(DISTINCT adserver_request_id) AS impression_request_count
    FROM impression_requests WHERE adserver_request_id IS NOT NULL AND impression_request_hour IS NOT NULL GROUP BY 1, 2
), domains AS (
    SELECT event_hour, placement_domain_key, domain_name, publisher_id, {counts("impression_request_count")}, {RENDER_AND_REVENUE_SUMS}
    FROM requests
    FULL JOIN (SELECT event_hour, placement_domain_key, {RENDER_AND_REVENUE_SUMS} FROM beacon_metric_fact GROUP BY ALL)
         USING (event_hour, placement_domain_key)
    LEFT JOIN placement_domains USING (placement_domain_key) GROUP BY ALL
)
SELECT *, impression_rendered_count / nullif(impression_request_count, 0) AS fill_rate FROM domains
"""


def _count_requests_in_log(log: str) -> str:
    return f"count(*) FILTER (adserver_request_id IN (SELECT adserver_request_id FROM {log}))"


_THROTTLED_BUYERS = json_array_elements("doc", "$.data.throttled")
_THROTTLING_EVENTS = f"adserver_events WHERE event_type = 'smart-throttling' AND len({_THROTTLED_BUYERS}) > 0"

MULTI_LEVEL_IMPRESSION_REQUEST_SUPPLY_SQL = f"""{WITH_LOGS}
SELECT impression_request_hour AS event_hour, {COALESCED_DOMAIN}, count(*) AS impression_request_count,
       {_count_requests_in_log("raw_log_bid_request_imp")} AS sent_count, {_count_requests_in_log(_THROTTLING_EVENTS)} AS throttled_count,
       {_count_requests_in_log("responses")} AS answered_count, {_count_requests_in_log("logged_bids")} AS with_bid_count,
       {_count_requests_in_log("beacons WHERE event_type = 'served'")} AS served_count,
       {_count_requests_in_log("beacons WHERE event_type = 'rendered'")} AS rendered_count
FROM {first_request_with_hour_sql("placement_domain_key")} GROUP BY 1, 2
"""

MULTI_LEVEL_BID_DEMAND_SQL = f"""
SELECT *, server_impression_count / nullif(bid_count, 0) AS win_rate
FROM (SELECT event_hour, source_id, seat_id, deal_id, {BID_SUMS},
             {counts("server_impression_count", "impression_rendered_count", "click_count")},
             {revenue_sums("exchange_gross_revenue_usd")}
      FROM (FROM bid_fact UNION ALL BY NAME FROM beacon_metric_fact) GROUP BY ALL)
"""

BEACON_METRIC_EXPERIMENT_SQL = f"""{WITH_LOGS}
SELECT event_hour, experiment_label, experiment_group, {counts("served_count", "rendered_count", "click_count")},
       {revenue_sums("gross_revenue_usd")}
FROM beacons JOIN memberships USING (adserver_request_id)
WHERE event_hour IS NOT NULL AND event_type IN ('served', 'rendered', 'click') GROUP BY ALL
"""

WITH_SAMPLED_REQUESTS = f"""{WITH_LOGS}, sampled AS (
    FROM {first_request_with_hour_sql("uid")} WHERE uid <> '000000000000' AND ('0x' || md5(uid)[:8])::BIGINT % 10 = 0
)"""

UID_SAMPLED_METRICS_SQL = f"""{WITH_SAMPLED_REQUESTS}
SELECT impression_request_hour AS event_hour, uid, count(DISTINCT adserver_request_id) AS request_count,
       {counts("rendered_count", "click_count")}, {revenue_sums("gross_revenue_usd")}, 10 AS sample_weight
FROM sampled LEFT JOIN beacons USING (adserver_request_id) GROUP BY 1, 2
"""

DSP_TARGETING_PERFORMANCE_SQL = f"""{WITH_SAMPLED_REQUESTS}
SELECT *, rendered_count / nullif(users_reached, 0) AS frequency
FROM (SELECT impression_request_hour::DATE AS event_day, source_id,
             10 * count(DISTINCT uid) FILTER (event_type = 'rendered') AS users_reached,
             10 * sum(rendered_count)::BIGINT AS rendered_count, 10 * sum(click_count)::BIGINT AS click_count,
             (10 * coalesce(sum(gross_revenue_usd), 0))::DECIMAL(16,5) AS gross_revenue_usd
      FROM sampled JOIN beacons USING (adserver_request_id) WHERE event_type IN ('rendered', 'click') GROUP BY 1, 2)
"""

WITH_ORTB_FIELDS = f"""{WITH_LOGS}, bodies AS (
    SELECT event_hour, {try_parse_json("src")} AS doc FROM (SELECT DISTINCT * FROM bidrequest_ingest_initial)
), fields AS (
    SELECT *, coalesce(json_type(doc, '$.' || field_path) = 'VARCHAR'
                       AND replace(doc ->> ('$.' || field_path), ' ', '') <> '', false) AS is_filled
    FROM (SELECT *, unnest(['site.domain', 'site.page', 'device.ua', 'device.ip', 'device.geo.country', 'user.id',
                            'user.consent']) AS field_path
          FROM bodies WHERE json_type(doc) = 'OBJECT')
)"""

ORTB_HEALTH_METRICS_SQL = f"""{WITH_ORTB_FIELDS}
SELECT event_hour::DATE AS event_day,
       CASE WHEN json_type(doc, '$.site.domain') = 'VARCHAR' AND replace(doc ->> '$.site.domain', ' ', '') <> ''
            THEN doc ->> '$.site.domain' ELSE '[unknown_placement_domain]' END AS site_domain,
       field_path, count(*) AS request_count, count(*) FILTER (is_filled) AS filled_count,
       avg(is_filled::INT) AS filled_share
FROM fields GROUP BY 1, 2, 3
"""

ORTB_HEALTH_BEACON_METRICS_SQL = f"""{WITH_ORTB_FIELDS}, requests AS (
    SELECT doc ->> '$.id' AS adserver_request_id, field_path, min(event_hour) AS event_hour,
           bool_or(is_filled) AS is_filled
    FROM fields WHERE adserver_request_id IS NOT NULL GROUP BY 1, 2
)
SELECT requests.event_hour, field_path, is_filled, count(DISTINCT adserver_request_id) AS request_count,
       {counts("rendered_count")}, {revenue_sums("gross_revenue_usd")}
FROM requests LEFT JOIN beacons USING (adserver_request_id) GROUP BY ALL
"""


def _build_retention_ctes(entity_keys: str, measure: str, from_clause: str) -> str:
    return f"""
    WITH daily AS (SELECT event_day, {entity_keys}, coalesce(sum({measure}), 0) AS amount FROM {from_clause} GROUP BY ALL),
    retention AS (
        SELECT event_day, {entity_keys}, amount IS NOT NULL AS is_active, earlier IS NOT NULL AS was_active,
               coalesce(amount, 0)::DECIMAL(16,5) AS today, coalesce(earlier, 0)::DECIMAL(16,5) AS yesterday,
               today::DOUBLE / nullif(yesterday, 0) AS retention_ratio
        FROM daily FULL JOIN (SELECT event_day + 1 AS event_day, {entity_keys}, amount AS earlier FROM daily)
        USING (event_day, {entity_keys})
        WHERE event_day <= (SELECT max(event_day) FROM beacon_metric_fact)
    )"""


WITH_PUBLISHER_RETENTION = _build_retention_ctes(
    "publisher_id",
    "publisher_earnings_usd",
    "beacon_metric_fact JOIN placement_domains USING (placement_domain_key) WHERE publisher_id IS NOT NULL",
)
WITH_SEAT_RETENTION = _build_retention_ctes(
    "source_id, seat_id",
    "exchange_gross_revenue_usd",
    "beacon_metric_fact WHERE seat_id IS NOT NULL",
)

PRIMARY_PUBLISHER_RETENTION_SQL = f"""{WITH_PUBLISHER_RETENTION}
SELECT event_day, publisher_id, today AS earnings_usd, yesterday AS previous_earnings_usd, retention_ratio
FROM retention
"""

TRADER_SEAT_RETENTION_SQL = f"""{WITH_SEAT_RETENTION}
SELECT event_day, source_id, seat_id, today AS revenue_usd, yesterday AS previous_revenue_usd, retention_ratio
FROM retention
"""

TRADER_SEAT_RETENTION_STATUS_SQL = f"""{WITH_SEAT_RETENTION}
SELECT event_day, source_id, seat_id, first_active_day,
       CASE WHEN is_active AND was_active THEN 'retained' WHEN was_active THEN 'churned'
            WHEN event_day > first_active_day THEN 'returned' ELSE 'new' END AS status
FROM retention JOIN (SELECT source_id, seat_id, min(event_day) AS first_active_day FROM daily GROUP BY ALL)
USING (source_id, seat_id)
"""

DSP_SEAT_DAILY_EARNINGS_SQL = f"""
SELECT event_day, source_id, seat_id, {revenue_sums("publisher_earnings_usd", "exchange_gross_revenue_usd")}
FROM beacon_metric_fact GROUP BY ALL
"""

DAILY_QRCODE_METRICS_SQL = f"""{WITH_LOGS}, scans AS (
    SELECT event_timestamp::DATE AS event_day, source_id, coalesce(deal_id, '[no_deal_id]') AS deal_id,
           10 * count(*) AS scan_count
    FROM beacons WHERE event_type = 'qr_scan' AND event_timestamp IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, scan_count / nullif(impression_rendered_count, 0) AS scan_rate
FROM (SELECT event_day, source_id, deal_id, {counts("scan_count")}, {RENDER_AND_REVENUE_SUMS}
      FROM scans FULL JOIN (SELECT event_day, source_id, deal_id, {RENDER_AND_REVENUE_SUMS} FROM beacon_metric_fact GROUP BY ALL)
      USING (event_day, source_id, deal_id) GROUP BY ALL)
"""

AUDIENCE_DEAL_BID_PERFORMANCE_SQL = f"""{WITH_LOGS}, requests AS (
    SELECT bid_request_day AS event_day, source_id, listed_id AS deal_id,
           10 * count(DISTINCT (bid_request_hour, adserver_request_id)) AS bid_request_count
    FROM listings GROUP BY ALL
)
SELECT event_day, audience_id, source_id, count(DISTINCT deal_id) AS deal_count, {counts("bid_request_count")},
       {BID_SUMS}, {BEACON_SUMS}
FROM (FROM requests UNION ALL BY NAME FROM bid_fact UNION ALL BY NAME FROM beacon_metric_fact)
JOIN (SELECT DISTINCT * FROM deal_audiences WHERE audience_id IS NOT NULL) USING (deal_id) GROUP BY ALL
"""
