"""DuckDB reference queries for the hourly and daily run reports."""

from __future__ import annotations

from bidtally.plans.buyer_reports.sql import DSP_DISCREPANCY_ADJUSTMENT_SQL
from bidtally.plans.marts import sql as marts
from bidtally.plans.quality.sql import (
    HOURLY_INPUTS_READY_SQL,
    INPUT_ROWS,
    UNMATCHED_REFERENCES,
)
from bidtally.plans.sql import (
    ATTRIBUTES,
    BEACON_SUMS,
    BID_SUMS,
    WITH_LOGS,
    counts,
    revenue_sums,
    first_request_sql,
)

HOURLY_AGGREGATES_RUN_SQL = f"""{WITH_LOGS}, statuses AS (
    SELECT batch_hour, CASE WHEN batch_hour IN (SELECT event_hour FROM {UNMATCHED_REFERENCES}) THEN 'failed'
                            WHEN min(row_count) = 0 THEN 'waiting' ELSE 'loaded' END AS status
    FROM ({HOURLY_INPUTS_READY_SQL}) GROUP BY batch_hour
)
SELECT *,
       (SELECT 10 * count(DISTINCT (adserver_request_id, endpoint_source_id))
        FROM raw_log_bid_request_imp WHERE bid_request_hour = batch_hour) AS bid_request_count,
       (SELECT count(*) FROM logged_bids WHERE event_hour = batch_hour) AS bid_count,
       (SELECT {revenue_sums("exchange_gross_revenue_usd")}
        FROM beacon_metric_fact WHERE event_hour = batch_hour) AS exchange_gross_revenue_usd
FROM statuses WHERE status = 'loaded'
UNION ALL BY NAME
FROM statuses WHERE status <> 'loaded'
"""

DEAL_AGGREGATE_CONTROL_TOTALS_SQL = f"""
SELECT *, COLUMNS(* EXCLUDE (event_day)) AS 'fact_\\0', true AS is_consistent
FROM (SELECT event_day, {BID_SUMS}, {BEACON_SUMS}
      FROM (FROM bid_fact UNION ALL BY NAME FROM beacon_metric_fact
            UNION ALL BY NAME SELECT DISTINCT bid_request_day AS event_day FROM raw_log_bid_request_imp)
      GROUP BY ALL)
"""

_DAILY_TASKS = {
    "primary_publisher_retention": (
        marts.PRIMARY_PUBLISHER_RETENTION_SQL,
        ["beacon_metric_fact"],
    ),
    "dsp_seat_daily_earnings": (
        marts.DSP_SEAT_DAILY_EARNINGS_SQL,
        ["beacon_metric_fact"],
    ),
    "trader_seat_retention": (marts.TRADER_SEAT_RETENTION_SQL, ["beacon_metric_fact"]),
    "trader_seat_retention_status": (
        marts.TRADER_SEAT_RETENTION_STATUS_SQL,
        ["beacon_metric_fact"],
    ),
    "daily_qrcode_metrics": (marts.DAILY_QRCODE_METRICS_SQL, ["beacon_metric_fact"]),
    "audience_deal_bid_performance": (
        marts.AUDIENCE_DEAL_BID_PERFORMANCE_SQL,
        ["raw_log_bid_request_imp", "bid_fact", "beacon_metric_fact"],
    ),
    "dsp_discrepancy_adjustment": (DSP_DISCREPANCY_ADJUSTMENT_SQL, []),
}

_TASK_REPORTS = "\nUNION ALL\n".join(f"""SELECT run_day, '{task}' AS task_name,
               CASE WHEN list_has_all(complete_tables, {dependencies}) THEN 'loaded' ELSE 'waiting' END AS status,
               CASE WHEN status = 'loaded' THEN coalesce(size, 0) ELSE 0 END AS rows_written
        FROM run_days LEFT JOIN (SELECT event_day AS run_day, count(*) AS size FROM ({query}) GROUP BY ALL)
        USING (run_day)""" for task, (query, dependencies) in _DAILY_TASKS.items())

DAILY_AGGREGATES_RUN_SQL = f"""
WITH complete AS (
    SELECT table_name, event_hour::DATE AS run_day FROM {INPUT_ROWS} GROUP BY ALL HAVING count(DISTINCT event_hour) = 24
), run_days AS (
    SELECT run_day, list(table_name) AS complete_tables
    FROM (SELECT unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY))::DATE AS run_day
          FROM beacon_metric_fact)
    LEFT JOIN complete USING (run_day) GROUP BY ALL
)
{_TASK_REPORTS}
"""

BEACON_CHAIN_RUN_SQL = f"""{WITH_LOGS}, joined AS (
    SELECT *, uid <> '000000000000' AND ('0x' || md5(uid)[:8])::BIGINT % 10 = 0 AS is_sampled
    FROM beacons LEFT JOIN {first_request_sql(*ATTRIBUTES.split(", "), "uid")} USING (adserver_request_id)
    WHERE event_type IN ('served', 'rendered', 'click') AND event_timestamp IS NOT NULL
), placed AS (
    SELECT *, unnest(['joined', 'fact', 'lite', 'users', 'targeting']) AS table_name,
           unnest([[seat_id, deal_id, adserver_request_id], [seat_id, deal_id, {ATTRIBUTES}],
                   [seat_id, placement_domain_key, user_agent_device_category], [uid], []]) AS grain
    FROM joined
), periods AS (
    SELECT table_name, event_hour::DATE AS event_day, IF(table_name = 'targeting', NULL, event_hour) AS period,
           count(DISTINCT (source_id, grain)) AS row_count,
           sum(IF(table_name = 'targeting', 10, 1) * rendered_count) AS rendered_count,
           sum(IF(table_name = 'targeting', 10, 1) * gross_revenue_usd) AS gross_revenue_usd
    FROM placed WHERE is_sampled OR table_name NOT IN ('users', 'targeting') GROUP BY ALL
)
SELECT table_name, event_day, {counts("row_count", "rendered_count")}, {revenue_sums("gross_revenue_usd")},
       IF(table_name = 'targeting', NULL, count(*) FILTER (periods.row_count >= 7) = 24) AS is_ready
FROM periods GROUP BY table_name, event_day
"""

SEAT_REVENUE_RESTATEMENT_SQL = """
WITH active AS (
    SELECT state, event_hour::DATE AS event_day, source_id, seat_id, sum(exchange_gross_revenue_usd) AS revenue,
           1 AS seen
    FROM (SELECT *, unnest(['old', 'new']) AS state FROM beacon_metric_fact WHERE seat_id IS NOT NULL)
    WHERE state = 'new' OR etl_batch_tag::TIMESTAMP < event_hour::DATE + INTERVAL 26 HOUR GROUP BY ALL
), records AS (
    SELECT state, event_day, source_id, seat_id, coalesce(today.revenue, 0)::DECIMAL(16,5) AS revenue_usd,
           coalesce(before.revenue, 0)::DECIMAL(16,5) AS previous_usd,
           CASE WHEN event_day = min(event_day) OVER (PARTITION BY state, source_id, seat_id) THEN 'new'
                WHEN today.seen = before.seen THEN 'retained' WHEN today.seen IS NULL THEN 'churned'
                ELSE 'returned' END AS status
    FROM active AS today FULL JOIN (SELECT * REPLACE (event_day + 1 AS event_day) FROM active) AS before
        USING (state, event_day, source_id, seat_id)
    WHERE event_day <= (SELECT max(event_hour)::DATE FROM beacon_metric_fact)
)
SELECT event_day, source_id, seat_id, o.revenue_usd AS old_revenue_usd, n.revenue_usd AS new_revenue_usd,
       o.previous_usd AS old_previous_revenue_usd, n.previous_usd AS new_previous_revenue_usd,
       o.status AS old_status, n.status AS new_status
FROM (FROM records WHERE state = 'old') AS o FULL JOIN (FROM records WHERE state = 'new') AS n
    USING (event_day, source_id, seat_id)
WHERE (o.revenue_usd, o.previous_usd, o.status) IS DISTINCT FROM (n.revenue_usd, n.previous_usd, n.status)
"""
