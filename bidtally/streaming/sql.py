"""DuckDB reference queries for the expected output of each stream once all input has been processed."""

from __future__ import annotations

from bidtally.plans.deals.sql import DAY_END, build_windowed_deal_sql

_STREAMED_DAYS = build_windowed_deal_sql(
    "CASE WHEN h::DATE IN (SELECT bid_request_day FROM raw_log_bid_request_imp) THEN h END"
)

STREAM_DEAL_PERFORMANCE_SQL = (
    f"SELECT * EXCLUDE (etl_batch_tag) FROM ({_STREAMED_DAYS})"
)

STREAM_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', impression_request_timestamp) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS row_count
FROM impression_requests WHERE impression_request_timestamp IS NOT NULL GROUP BY 1
"""

STREAM_DAY_READINESS_SQL = """
WITH hours AS (
    SELECT event_day, event_hour, list(etl_batch_tag ORDER BY etl_batch_tag) AS tags, unnest([150000, 7, 1]) AS min_rows
    FROM beacon_metric_fact GROUP BY event_day, event_hour
)
SELECT event_day, min_rows::BIGINT AS min_rows, count(*) FILTER (len(tags) >= min_rows) AS full_hours,
       full_hours = 24 AS is_complete, CASE WHEN is_complete THEN max(tags[min_rows]) END AS ready_batch_tag
FROM hours GROUP BY event_day, min_rows
"""

STREAM_BEACON_DEDUP_SQL = """
SELECT DISTINCT * EXCLUDE (event_hour, source_bucket) FROM beacon_ingest_initial
WHERE event_type IS NOT NULL AND event_timestamp IS NOT NULL AND adserver_request_id IS NOT NULL
"""

STREAM_REQUEST_BEACON_JOIN_SQL = """
SELECT DISTINCT adserver_request_id, impression_request_timestamp, placement_domain_key, event_type, event_timestamp,
       (epoch_us(event_timestamp) - epoch_us(impression_request_timestamp)) // 1000 AS delay_ms
FROM impression_requests JOIN beacon_ingest_initial USING (adserver_request_id)
WHERE event_type IN ('rendered', 'click')
  AND impression_request_timestamp BETWEEN event_timestamp - INTERVAL 1 HOUR AND event_timestamp
"""

STREAM_LATE_REPAIR_SQL = build_windowed_deal_sql(
    f"CASE WHEN h::DATE IN (SELECT event_day FROM facts WHERE etl_batch_tag::DATE > event_day) THEN {DAY_END} END"
)
