"""DuckDB SQL reference queries for the landing table jobs."""

from __future__ import annotations

from bidtally.plans.sql import TAG_FORMAT, try_parse_json

ROW_AGES_SUBQUERY = """(
    SELECT 'bidrequest_ingest_initial' AS table_name, event_timestamp AS age, false AS replayed
    FROM bidrequest_ingest_initial
    UNION ALL SELECT 'adserver_ingest_initial', event_timestamp, false FROM adserver_ingest_initial
    UNION ALL SELECT 'beacon_ingest_initial', event_timestamp, source_bucket IS NOT NULL FROM beacon_ingest_initial
    UNION ALL SELECT 'raw_log_enriched_bid_response_seat', event_timestamp, false
              FROM raw_log_enriched_bid_response_seat
    UNION ALL SELECT 'raw_log_bid_request_imp', etl_batch_tag::TIMESTAMP, false FROM raw_log_bid_request_imp)"""

TRIM_THREE_DAY_TABLES_SQL = f"""
SELECT table_name, age::DATE AS row_day, count(*) AS row_count
FROM {ROW_AGES_SUBQUERY} WHERE age IS NULL OR age >= '2024-04-01' OR replayed GROUP BY ALL
"""

RETENTION_DRY_RUN_SQL = f"""
WITH runs AS (
    SELECT unnest(['bidrequest_ingest_initial', 'adserver_ingest_initial', 'beacon_ingest_initial',
                   'raw_log_enriched_bid_response_seat', 'raw_log_bid_request_imp']) AS table_name,
           run_day, keep_days, run_day - keep_days + 1 AS cutoff_day
    FROM (VALUES (DATE '2024-04-03', 3), (DATE '2024-04-03', 7), (DATE '2024-04-06', 3), (DATE '2024-04-06', 7))
         AS given (run_day, keep_days)
)
SELECT table_name, run_day, keep_days, cutoff_day,
       count(*) FILTER (age < cutoff_day AND cutoff_day < '2024-04-04' AND NOT replayed) AS delete_count,
       count(*) FILTER (age < cutoff_day AND cutoff_day < '2024-04-04' AND replayed) AS exempt_count,
       count(replayed) - delete_count AS keep_count
FROM runs LEFT JOIN {ROW_AGES_SUBQUERY} USING (table_name) GROUP BY 1, 2, 3, 4
"""

BATCH_TAG_SQL_REPORT_SQL = f"""
WITH volumes AS (
    SELECT date_trunc('hour', event_timestamp) AS batch_hour, event_type, count(*) AS row_count
    FROM adserver_ingest_initial WHERE event_timestamp IS NOT NULL GROUP BY ALL
)
SELECT own.batch_hour, own.event_type, strftime(own.batch_hour, {TAG_FORMAT}) AS etl_batch_tag,
       strftime(own.batch_hour - INTERVAL 1 HOUR, {TAG_FORMAT}) AS previous_batch_tag,
       own.batch_hour::DATE - 2 AS cutoff_day, strftime(cutoff_day, {TAG_FORMAT}) AS cutoff_tag,
       own.row_count, coalesce(earlier.row_count, 0) AS previous_row_count
FROM volumes AS own LEFT JOIN volumes AS earlier
  ON earlier.batch_hour = own.batch_hour - INTERVAL 1 HOUR AND earlier.event_type IS NOT DISTINCT FROM own.event_type
"""

PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH RECURSIVE payloads AS MATERIALIZED (
    SELECT row_number() OVER () AS payload, table_name, event_hour, {try_parse_json("src")} AS doc
    FROM (SELECT 'adserver_ingest_initial' AS table_name, event_hour, src FROM adserver_ingest_initial
          UNION ALL SELECT 'bidrequest_ingest_initial', event_hour, src FROM bidrequest_ingest_initial)
    WHERE src IS NOT NULL
), nodes AS (
    SELECT payload, '$' AS json_path, doc AS node FROM payloads
    UNION ALL
    SELECT payload, json_path || coalesce('.' || name, '[]'), coalesce(child, 'null'::JSON)
    FROM (SELECT payload, json_path, unnest(json_keys(node)) AS name,
                 unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child FROM nodes)
)
SELECT table_name, json_path,
       CASE WHEN node IS NULL THEN 'malformed' WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS value_type,
       count(DISTINCT payload) AS row_count, min(event_hour) AS first_hour, max(event_hour) AS last_hour
FROM nodes JOIN payloads USING (payload) GROUP BY 1, 2, 3
"""

LAND_LOAD_TRIM_CYCLE_SQL = """
WITH landed (table_name, arrived, aged) AS (
    SELECT 'bidrequest_ingest_initial', event_hour::DATE, event_timestamp::DATE FROM bidrequest_ingest_initial
    UNION ALL SELECT 'adserver_ingest_initial', event_hour::DATE, event_timestamp::DATE FROM adserver_ingest_initial
    UNION ALL SELECT 'beacon_ingest_initial', event_hour::DATE, IF(source_bucket IS NULL, event_timestamp::DATE, NULL)
    FROM beacon_ingest_initial
    UNION ALL SELECT 'raw_log_enriched_bid_response_seat', etl_batch_tag::DATE, event_timestamp::DATE
    FROM raw_log_enriched_bid_response_seat
    UNION ALL SELECT 'raw_log_bid_request_imp', etl_batch_tag::DATE, etl_batch_tag::DATE FROM raw_log_bid_request_imp
), runs AS (
    SELECT DISTINCT arrived AS run_day FROM landed
), lives AS (
    SELECT *, (SELECT min(run_day) FROM runs WHERE run_day >= arrived AND aged < run_day - 2) AS deleted FROM landed
), requests AS (
    SELECT min(etl_batch_tag::DATE) AS loaded FROM raw_log_bid_request_imp
    WHERE bid_request_hour >= etl_batch_tag::DATE - 2 GROUP BY bid_request_hour, adserver_request_id, endpoint_source_id
)
SELECT run_day, table_name, count(*) FILTER (arrived = run_day) AS appended_count,
       count(*) FILTER (deleted = run_day) AS deleted_count,
       count(*) FILTER (arrived <= run_day AND coalesce(deleted > run_day, true)) AS kept_count,
       CASE WHEN table_name = 'raw_log_bid_request_imp'
            THEN (SELECT 10 * count(*) FROM requests WHERE loaded <= run_day)
       END AS loaded_request_count
FROM (SELECT run_day, unnest(['bidrequest_ingest_initial', 'adserver_ingest_initial', 'beacon_ingest_initial',
                              'raw_log_enriched_bid_response_seat', 'raw_log_bid_request_imp']) AS table_name FROM runs)
LEFT JOIN lives USING (table_name) GROUP BY run_day, table_name
"""
