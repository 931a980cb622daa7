"""DuckDB SQL equivalents of the readiness checks, data quality checks and monitoring reports."""

from __future__ import annotations

from bidtally.plans.facts.sql import BID_REQUEST_FACT_LOAD_SQL
from bidtally.plans.sql import ATTRIBUTES, WITH_LOGS, revenue_sums

# All rows of the incremental inputs, with their buyer, day, the hour they are loaded by, event time and arrival time.
INPUT_ROWS = """(
    SELECT 'impression_requests' AS table_name, NULL AS source_id, impression_request_day AS event_day,
           impression_request_hour AS event_hour, impression_request_hour AS happened,
           etl_batch_tag::TIMESTAMP AS arrived
    FROM impression_requests
    UNION ALL SELECT 'raw_log_bid_request_imp', endpoint_source_id, bid_request_day, bid_request_hour, bid_request_hour,
                     etl_batch_tag::TIMESTAMP FROM raw_log_bid_request_imp
    UNION ALL SELECT 'raw_log_enriched_bid_response_seat', NULL, NULL, date_trunc('hour', event_timestamp),
                     event_timestamp,
                     etl_batch_tag::TIMESTAMP FROM raw_log_enriched_bid_response_seat
    UNION ALL SELECT 'bid_fact', source_id, event_day, event_hour, event_hour, etl_batch_tag::TIMESTAMP FROM bid_fact
    UNION ALL SELECT 'beacon_metric_fact', source_id, event_day, event_hour, event_hour, etl_batch_tag::TIMESTAMP
              FROM beacon_metric_fact
    UNION ALL SELECT 'adserver_ingest_initial', NULL, NULL, event_hour, event_timestamp, event_hour
              FROM adserver_ingest_initial
    UNION ALL SELECT 'beacon_ingest_initial', NULL, NULL, event_hour, event_timestamp, event_hour
              FROM beacon_ingest_initial
    UNION ALL SELECT 'bidrequest_ingest_initial', NULL, NULL, event_hour, event_timestamp, event_hour
              FROM bidrequest_ingest_initial)"""

DEAL_INPUTS = "'bid_fact', 'beacon_metric_fact', 'raw_log_bid_request_imp'"


def _complete_days_sql(condition: str, production_threshold: int) -> str:
    return f"""
    SELECT table_name, event_day, min_rows::BIGINT AS min_rows, '24' AS count_of_hours_with_enough_data
    FROM (SELECT table_name, event_day, list(size) AS sizes, unnest([{production_threshold}, 1000, 7, 1]) AS min_rows
          FROM (SELECT table_name, event_day, event_hour, count(*) AS size FROM {INPUT_ROWS} WHERE {condition}
                GROUP BY ALL)
          GROUP BY table_name, event_day)
    WHERE len([size FOR size IN sizes IF size >= min_rows]) = 24"""


_COMPLETE_REQUEST_DAYS = _complete_days_sql(
    "table_name = 'impression_requests' AND event_day IS NOT NULL", 2000000
)

IMPRESSION_REQUESTS_DAY_COMPLETE_SQL = (
    f"SELECT * EXCLUDE (table_name) FROM ({_COMPLETE_REQUEST_DAYS})"
)

CLOSED_DAY_COMPLETE_SQL = _complete_days_sql(
    f"table_name IN ({DEAL_INPUTS}) AND event_day <= '2024-04-02'", 150000
)

BID_REQUEST_FACT_DAY_COMPLETE_SQL = f"""
SELECT event_day, min_rows::BIGINT AS min_rows, '24' AS count_of_hours_with_enough_data
FROM (SELECT event_day, count(*) AS size, unnest([150000, 1000, 7, 1]) AS min_rows
      FROM ({BID_REQUEST_FACT_LOAD_SQL}) GROUP BY event_day, event_hour)
WHERE size >= min_rows AND event_day <= '2024-04-02' GROUP BY event_day, min_rows HAVING count(*) = 24
"""

HOURLY_INPUTS_READY_SQL = f"""
WITH grid AS (
    SELECT batch_hour, unnest(['impression_requests', 'raw_log_bid_request_imp', 'raw_log_enriched_bid_response_seat',
                               'adserver_ingest_initial', 'beacon_ingest_initial']) AS table_name
    FROM (SELECT unnest(generate_series(min(bid_request_hour), max(bid_request_hour), INTERVAL 1 HOUR)) AS batch_hour
          FROM raw_log_bid_request_imp)
)
SELECT batch_hour, table_name, count(arrived) AS row_count, row_count >= 7 AS is_ready,
       min(row_count) OVER (PARTITION BY batch_hour) >= 7 AS all_ready
FROM grid LEFT JOIN (SELECT *, event_hour AS batch_hour FROM {INPUT_ROWS}) USING (batch_hour, table_name)
GROUP BY batch_hour, table_name
"""

UNMATCHED_REFERENCES = """(
    FROM (SELECT 'dsp' AS check_name, endpoint_source_id AS missing_key, etl_batch_tag, bid_request_hour AS event_hour
          FROM raw_log_bid_request_imp
          UNION ALL SELECT 'adomain', unnest([bid.adomain FOR bid IN bids]), etl_batch_tag,
                           date_trunc('hour', event_timestamp)
                    FROM raw_log_enriched_bid_response_seat
          UNION ALL SELECT 'country', country_code, etl_batch_tag, impression_request_hour FROM impression_requests)
    WHERE missing_key IS NOT NULL
      AND NOT EXISTS (FROM dimension_members WHERE dimension_name = check_name AND member_key = missing_key)
    UNION ALL
    SELECT 'placement_domain', placement_domain_key, etl_batch_tag, impression_request_hour
    FROM impression_requests ANTI JOIN placement_domains USING (placement_domain_key)
    WHERE placement_domain_key IS NOT NULL)"""

MISSING_REFERENCES_SQL = f"""
SELECT check_name, missing_key, count(*) AS use_count, min(etl_batch_tag) AS first_batch_tag,
       max(etl_batch_tag) AS last_batch_tag
FROM {UNMATCHED_REFERENCES} GROUP BY ALL
"""

FEE_RULE_VIOLATIONS_SQL = """
WITH fact AS (SELECT *, abs(exchange_gross_revenue_usd - (publisher_earnings_usd + fees_usd)) AS gap
              FROM beacon_metric_fact)
SELECT event_hour, source_id, rule_name, count(*) AS violation_count,
       coalesce(sum(gap), 0)::DECIMAL(16,5) AS imbalance_usd
FROM (SELECT *, 'missing_amount' AS rule_name FROM fact
      WHERE exchange_gross_revenue_usd IS NULL OR publisher_earnings_usd IS NULL OR fees_usd IS NULL
      UNION ALL SELECT *, 'negative_fee' FROM fact WHERE fees_usd < 0
      UNION ALL SELECT *, 'unbalanced' FROM fact WHERE gap > 0)
GROUP BY ALL
"""

DUPLICATE_REQUEST_KEYS_SQL = f"""
SELECT adserver_request_id, count(*) AS row_count, count(DISTINCT [{ATTRIBUTES}]) AS variant_count,
       variant_count > 1 AS is_conflict, min(impression_request_hour) AS first_hour,
       max(impression_request_hour) AS last_hour
FROM impression_requests WHERE adserver_request_id IS NOT NULL GROUP BY adserver_request_id HAVING count(*) > 1
"""

FACT_LOG_RECONCILIATION_SQL = f"""{WITH_LOGS}, facts AS (
    SELECT 'bid_fact' AS fact_name, event_hour, sum(bid_count) AS in_fact FROM bid_fact GROUP BY ALL
    UNION ALL SELECT 'beacon_metric_fact', event_hour, sum(impression_rendered_count) FROM beacon_metric_fact
              GROUP BY ALL
), logs AS (
    SELECT 'bid_fact' AS fact_name, event_hour, count(*) AS in_log FROM logged_bids GROUP BY ALL
    UNION ALL SELECT 'beacon_metric_fact', event_hour, count(*) FROM beacons WHERE event_type = 'rendered' GROUP BY ALL
)
SELECT fact_name, event_hour, coalesce(in_fact, 0)::BIGINT AS fact_total, 10 * coalesce(in_log, 0) AS log_total,
       fact_total - log_total AS difference
FROM facts FULL JOIN logs USING (fact_name, event_hour)
WHERE event_hour IS NOT NULL AND 4 * abs(difference) > greatest(abs(fact_total), log_total)
"""


def _count_unmatched_keys(
    column: str, dimension_query: str, placeholder: str | None = None
) -> str:
    placeholder_filter = f"AND {column} <> '{placeholder}'" if placeholder else ""
    return f"count({column}) FILTER (({column} IN ({dimension_query})) IS NOT TRUE {placeholder_filter})"


def _dimension_keys_sql(dimension: str) -> str:
    return (
        f"SELECT member_key FROM dimension_members WHERE dimension_name = '{dimension}'"
    )


_DOMAIN_KEYS_SQL = "SELECT placement_domain_key FROM placement_domains"

QUALITY_GATE_REPORT_SQL = f"""
WITH fatal AS (
    SELECT event_hour, {_count_unmatched_keys("source_id", _dimension_keys_sql("dsp"))} AS dsp,
           {_count_unmatched_keys("adomain", _dimension_keys_sql("adomain"))} AS adomain,
           {_count_unmatched_keys("country_code", _dimension_keys_sql("country"), "unknown_country")} AS country,
           {_count_unmatched_keys("placement_domain_key", _DOMAIN_KEYS_SQL, "[unknown_placement_domain]")} AS domain
    FROM bid_fact GROUP BY event_hour
), warnings AS (
    SELECT event_hour,
           count(*) - count(*) FILTER (exchange_gross_revenue_usd = publisher_earnings_usd + fees_usd) AS fees,
           count(*) FILTER (impression_rendered_count > server_impression_count) AS impressions
    FROM beacon_metric_fact GROUP BY event_hour
), checks AS (
    SELECT event_hour, unnest(['dsp', 'adomain', 'country', 'placement_domain', 'fees', 'impressions']) AS check_name,
           unnest(['fatal', 'fatal', 'fatal', 'fatal', 'warning', 'warning']) AS severity,
           unnest([coalesce(found, 0) FOR found IN [dsp, adomain, country, domain, fees,
           impressions]]) AS violation_count,
           coalesce(dsp + adomain + country + domain, 0) = 0 AS may_load
    FROM fatal FULL JOIN warnings USING (event_hour)
)
SELECT event_hour, check_name, severity, violation_count, violation_count = 0 AS passed, may_load FROM checks
"""

MISSING_HOUR_RANGES_SQL = f"""
WITH seen AS (FROM {INPUT_ROWS} WHERE table_name IN ({DEAL_INPUTS})),
missing AS (
    SELECT *, event_hour - to_hours(row_number() OVER (PARTITION BY table_name, source_id
    ORDER BY event_hour)) AS island
    FROM (SELECT table_name, source_id,
                 unnest(generate_series(min(event_hour), max(event_hour), INTERVAL 1 HOUR)) AS event_hour
          FROM seen GROUP BY table_name, source_id)
    ANTI JOIN seen USING (table_name, source_id, event_hour)
)
SELECT table_name, source_id, min(event_hour) AS first_missing_hour, max(event_hour) AS last_missing_hour,
       count(*) AS missing_hours
FROM missing GROUP BY table_name, source_id, island
"""

HOURLY_VOLUME_ANOMALIES_SQL = f"""
WITH seen AS (FROM {INPUT_ROWS} WHERE table_name IN ('impression_requests', {DEAL_INPUTS})),
volumes AS (
    SELECT table_name, event_hour, count(arrived) AS row_count
    FROM (SELECT table_name, unnest(generate_series(min(event_hour), max(event_hour), INTERVAL 1 HOUR)) AS event_hour
          FROM seen GROUP BY table_name)
    LEFT JOIN seen USING (table_name, event_hour) GROUP BY ALL
), compared AS (
    SELECT own.*, median(other.row_count) AS usual_count
    FROM volumes AS own JOIN volumes AS other
      ON own.table_name = other.table_name AND hour(own.event_hour) = hour(other.event_hour)
      AND own.event_hour <> other.event_hour
    GROUP BY ALL
)
SELECT *, CASE WHEN row_count < usual_count THEN 'low' ELSE 'high' END AS direction
FROM compared WHERE row_count NOT BETWEEN usual_count / 2 AND usual_count * 1.5
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT table_name, delay_hours, count(*) AS row_count, cumulative_share
FROM (SELECT table_name, date_diff('hour', happened, arrived) AS delay_hours,
             cume_dist() OVER (PARTITION BY table_name ORDER BY delay_hours) AS cumulative_share
      FROM {INPUT_ROWS} WHERE happened IS NOT NULL)
GROUP BY ALL
"""

DAILY_CONTROL_TOTALS_SQL = f"""
SELECT event_day, {revenue_sums("exchange_gross_revenue_usd")}, count(*) AS row_count, min(event_hour) AS first_hour,
       max(event_hour) AS last_hour, count(DISTINCT event_hour) AS hour_count
FROM beacon_metric_fact GROUP BY ALL
"""

SPOT_CHECK_SLICE_SQL = f"""
SELECT event_hour, source_id, count(*) AS row_count, {revenue_sums("exchange_gross_revenue_usd")}
FROM beacon_metric_fact
WHERE event_day BETWEEN '2024-03-31' AND '2024-04-01'
   OR event_hour BETWEEN '2024-03-30 22:00:00' AND '2024-03-31 02:00:00'
   OR event_hour = (SELECT max(event_hour) FROM beacon_metric_fact)
GROUP BY ALL
"""

PREVIEW_DISTINCT_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, (row_number() OVER (ORDER BY column_value))::INT AS value_rank, column_value
        FROM (SELECT DISTINCT {name}::VARCHAR AS column_value FROM bid_fact WHERE {name} IS NOT NULL
              ORDER BY 1 LIMIT 10)"""
    for name in ("event_day", "source_id", "deal_id", *ATTRIBUTES.split(", "))
)
