"""DuckDB reference queries for the deal jobs."""

from __future__ import annotations

from bidtally.plans.sql import (
    ATTRIBUTES,
    BEACON_SUMS,
    BID_SUMS,
    COALESCED_ATTRIBUTES,
    TAG_FORMAT,
    WITH_LOGS,
    counts,
    revenue_sums,
)

DEAL_KEY = f"event_day, source_id, deal_id, {ATTRIBUTES}"

DAY_END = "date_trunc('day', h) + INTERVAL 23 HOUR"
FIRST_WINDOW = "greatest(h, (SELECT min(data_hour) FROM data_hours))"

# Two ways to reconcile a fact row whose event_hour falls outside its event_day.
EVENT_HOUR_CLAMPED_TO_DAY = (
    "least(greatest(event_hour, event_day), event_day + INTERVAL 23 HOUR) AS event_hour"
)
EVENT_DAY_FROM_HOUR = "event_hour::DATE AS event_day"


def build_windowed_deal_sql(
    window_end: str,
    lookback_hours: int = 0,
    tag_format: str = TAG_FORMAT,
    facts: str = EVENT_HOUR_CLAMPED_TO_DAY,
) -> str:
    """Build the deal aggregation query.

    ``window_end`` is a SQL expression that maps each hour ``h`` to the last hour of its batch window, or to null to
    exclude that hour.
    """
    return f"""{WITH_LOGS}, facts AS (
        SELECT * REPLACE ({facts}) FROM (FROM bid_fact UNION ALL BY NAME FROM beacon_metric_fact)
    ), data_hours AS (
        SELECT bid_request_hour AS data_hour, etl_batch_tag::DATE AS arrival_day FROM raw_log_bid_request_imp
        UNION SELECT event_hour, etl_batch_tag::DATE FROM facts
    ), sightings AS (
        SELECT *, unnest([impression_request_hour, impression_request_hour + INTERVAL {lookback_hours} HOUR]) AS h
        FROM impression_requests WHERE impression_request_hour IS NOT NULL
    ), windows AS (
        SELECT h, {window_end} AS window_end FROM (SELECT h FROM sightings UNION SELECT data_hour FROM data_hours)
    ), visible AS (
        SELECT adserver_request_id, window_end, {ATTRIBUTES} FROM sightings JOIN windows USING (h)
        WHERE h >= (SELECT date_trunc('day', min(data_hour)) FROM data_hours) OR {FIRST_WINDOW not in window_end}
    ), requests AS (
        SELECT DISTINCT window_end, bid_request_day AS event_day, source_id,
               coalesce(listed_id, '[no_deal_id]') AS deal_id, {COALESCED_ATTRIBUTES},
               (bid_request_hour, adserver_request_id) AS request, COLUMNS('^has_')
        FROM listings JOIN windows ON h = bid_request_hour LEFT JOIN visible USING (adserver_request_id, window_end)
    ), everything AS (
        FROM requests UNION ALL BY NAME FROM facts JOIN windows ON h = event_hour
    )
    SELECT strftime(max(window_end), {tag_format}) AS etl_batch_tag, {DEAL_KEY},
           10 * count(DISTINCT request) AS bid_request_count,
           10 * count(DISTINCT request) FILTER (has_native_bid_request) AS native_bid_request_count,
           10 * count(DISTINCT request) FILTER (has_video_bid_request) AS video_bid_request_count,
           10 * count(DISTINCT request) FILTER (has_banner_bid_request) AS banner_bid_request_count,
           {BID_SUMS}, {BEACON_SUMS}
    FROM everything WHERE window_end IS NOT NULL GROUP BY {DEAL_KEY}"""


def _rebuild_case_sql(run_hour: str, watermark_cutoff: str) -> str:
    watermark = f"(SELECT max(data_hour) FROM data_hours WHERE data_hour <= '{watermark_cutoff}')"
    is_rebuilt = f"h::DATE = '{run_hour}'::DATE AND greatest(h, TIMESTAMP '{run_hour}') <= {watermark}"
    return f"WHEN {is_rebuilt} THEN least({watermark}, {DAY_END})"


DEAL_PERFORMANCE_DAILY_SQL = build_windowed_deal_sql(
    DAY_END, lookback_hours=1, tag_format="'%Y-%m-%d'"
)

DEAL_PERFORMANCE_HOURLY_SQL = build_windowed_deal_sql(FIRST_WINDOW)

DEAL_PERFORMANCE_RERUN_SQL = build_windowed_deal_sql(
    f"""CASE {_rebuild_case_sql("2024-04-01 02:00:00", "2024-04-01 09:00:00")} {_rebuild_case_sql("2024-03-30 02:00:00", "infinity")}
        ELSE {FIRST_WINDOW} END"""
)

DEAL_PERFORMANCE_WINDOW_SQL = build_windowed_deal_sql(
    "CASE WHEN h BETWEEN '2024-03-28 02:00:00' AND '2024-04-03 21:00:00' THEN TIMESTAMP '2024-04-03 21:00:00' END",
    facts=EVENT_DAY_FROM_HOUR,
)

_STALE_DAYS = (
    "SELECT data_hour::DATE FROM data_hours WHERE arrival_day > data_hour::DATE"
)

DEAL_PERFORMANCE_LATE_REPAIR_SQL = build_windowed_deal_sql(
    f"CASE WHEN h::DATE IN ({_STALE_DAYS}) THEN {DAY_END} END"
)

# Invariants per day, buyer and deal that hold regardless of the order in which hours are loaded. Request counts are
# given as bounds because conflicting lookup rows are only counted in some batch windows.
DEAL_TOTAL_BOUNDS_SQL = f"""{WITH_LOGS}, variants AS (
    SELECT adserver_request_id, impression_request_hour::DATE AS bid_request_day, count(DISTINCT [{ATTRIBUTES}]) AS n
    FROM impression_requests GROUP BY ALL
), requests AS (
    SELECT DISTINCT bid_request_day AS event_day, source_id, coalesce(listed_id, '[no_deal_id]') AS deal_id,
           bid_request_hour, adserver_request_id, 10 AS fewest_requests, 10 * coalesce(n, 1) AS most_requests
    FROM listings LEFT JOIN variants USING (adserver_request_id, bid_request_day)
)
SELECT event_day, source_id, deal_id, {counts("fewest_requests", "most_requests")}, {BID_SUMS}, {BEACON_SUMS}
FROM (FROM requests UNION ALL BY NAME FROM bid_fact UNION ALL BY NAME FROM beacon_metric_fact) GROUP BY ALL
"""

MERGE_STRICT_NULL_KEYS_SQL = f"""
WITH marked AS (
    SELECT *, country_code IS NULL OR user_agent_device_category IS NULL OR user_agent_browser IS NULL AS has_null
    FROM bid_fact
)
SELECT strftime(event_hour, {TAG_FORMAT}) AS etl_batch_tag, {DEAL_KEY}, {BID_SUMS}
FROM marked WHERE has_null GROUP BY event_hour, {DEAL_KEY}
UNION ALL
SELECT strftime(max(event_hour), {TAG_FORMAT}), {DEAL_KEY}, {BID_SUMS} FROM marked WHERE NOT has_null GROUP BY {DEAL_KEY}
"""

BATCH_WINDOW_PLAN_SQL = f"""
WITH cases AS (
    SELECT run_hour, unnest(['empty', 'fixed', 'latest']) AS mark_case,
           unnest([run_hour, TIMESTAMP '2024-04-01 09:00:00',
                   (SELECT max(etl_batch_tag)::TIMESTAMP FROM raw_log_bid_request_imp)]) AS mark_hour
    FROM (SELECT DISTINCT bid_request_hour AS run_hour FROM raw_log_bid_request_imp)
), windows AS (
    SELECT *, 'forward' AS run_mode, run_hour AS start_hour, run_hour AS end_hour FROM cases WHERE run_hour > mark_hour
    UNION ALL
    SELECT *, 'rebuild', run_hour::DATE,
           CASE WHEN mark_hour::DATE = run_hour::DATE THEN mark_hour ELSE run_hour::DATE + INTERVAL 23 HOUR END
    FROM cases WHERE run_hour <= mark_hour
)
SELECT *, strftime(end_hour, {TAG_FORMAT}) AS etl_batch_tag,
       (SELECT count(*) FROM raw_log_bid_request_imp WHERE bid_request_hour BETWEEN start_hour
        AND end_hour) AS input_rows
FROM windows
"""


def _sample_rate_sql(hour: str) -> str:
    return f"CASE WHEN {hour} < '2024-03-30' THEN 10 WHEN {hour} < '2024-04-02 06:00:00' THEN 12.5 ELSE 20 END"


DATED_SAMPLE_RATE_COUNTS_SQL = f"""
WITH hourly AS (
    SELECT bid_request_hour, bid_request_day AS event_day, endpoint_source_id AS source_id,
           count(DISTINCT [adserver_request_id]) AS requests
    FROM raw_log_bid_request_imp GROUP BY ALL
)
SELECT event_day, source_id, sum(requests)::BIGINT AS sampled_count,
       sum(floor(requests * {_sample_rate_sql("bid_request_hour")} + 0.5))::BIGINT AS forward_count,
       floor(sampled_count * {_sample_rate_sql("event_day + INTERVAL 23 HOUR")} + 0.5)::BIGINT AS rebuilt_count
FROM hourly GROUP BY event_day, source_id
"""


def _lookup_match_count_sql(condition: str) -> str:
    join_condition = "impression_requests.adserver_request_id = log.adserver_request_id"
    return f"count(*) FILTER (EXISTS (FROM impression_requests WHERE {join_condition} AND {condition}))"


LOOKUP_WINDOW_COVERAGE_SQL = f"""
SELECT bid_request_day AS event_day, endpoint_source_id AS source_id, count(*) AS row_count,
       {_lookup_match_count_sql("impression_request_hour = bid_request_hour")} AS same_hour_count,
       {_lookup_match_count_sql("impression_request_hour::DATE = bid_request_day")} AS same_day_count,
       {_lookup_match_count_sql("date_diff('hour', bid_request_day, impression_request_hour) BETWEEN -1 AND 23")} AS padded_day_count,
       {_lookup_match_count_sql("true")} AS any_time_count
FROM raw_log_bid_request_imp AS log GROUP BY 1, 2
"""

DEAL_FUNNEL_RATES_SQL = f"""{WITH_LOGS}, requests AS (
    SELECT source_id, coalesce(listed_id, '[no_deal_id]') AS deal_id,
           10 * count(DISTINCT (bid_request_hour, adserver_request_id)) AS bid_request_count
    FROM listings GROUP BY ALL
), funnel AS (
    SELECT source_id, deal_id,
           {counts("bid_request_count", "bid_count", "server_impression_count", "impression_rendered_count")},
           {revenue_sums("exchange_gross_revenue_usd")}
    FROM requests
    FULL JOIN (SELECT source_id, deal_id, {BID_SUMS} FROM bid_fact GROUP BY ALL) USING (source_id, deal_id)
    FULL JOIN (SELECT source_id, deal_id, {BEACON_SUMS} FROM beacon_metric_fact GROUP BY ALL) USING (source_id, deal_id)
    GROUP BY ALL
)
SELECT *, bid_count / nullif(bid_request_count, 0) AS bid_rate,
       server_impression_count / nullif(bid_count, 0) AS win_rate,
       impression_rendered_count / nullif(server_impression_count, 0) AS render_rate,
       1000 * exchange_gross_revenue_usd::DOUBLE / nullif(impression_rendered_count, 0) AS ecpm_usd
FROM funnel
"""

TOP_DEALS_PER_DSP_SQL = f"""
SELECT event_day, source_id,
       (row_number() OVER (buyer ORDER BY exchange_gross_revenue_usd DESC, deal_id))::INT AS deal_rank,
       deal_id, exchange_gross_revenue_usd,
       exchange_gross_revenue_usd::DOUBLE / nullif(sum(exchange_gross_revenue_usd) OVER buyer, 0) AS revenue_share
FROM (SELECT event_day, source_id, deal_id, {revenue_sums("exchange_gross_revenue_usd")}
      FROM beacon_metric_fact WHERE deal_id <> '[no_deal_id]' GROUP BY ALL)
WINDOW buyer AS (PARTITION BY event_day, source_id)
QUALIFY deal_rank <= 5
"""

IDLE_DEALS_SQL = f"""{WITH_LOGS}, recent AS (SELECT max(bid_request_day) - 2 AS since FROM raw_log_bid_request_imp),
offered AS (
    SELECT source_id, listed_id AS deal_id,
           10 * count(DISTINCT (bid_request_hour, adserver_request_id)) AS recent_request_count
    FROM listings WHERE listed_id IS NOT NULL AND bid_request_day >= (FROM recent) GROUP BY ALL
)
SELECT source_id, deal_id, recent_request_count, max(event_day) FILTER (bid_count > 0) AS last_bid_day
FROM offered LEFT JOIN bid_fact USING (source_id, deal_id)
GROUP BY ALL HAVING coalesce(last_bid_day < (FROM recent), true)
"""

DEAL_BID_COMPLIANCE_SQL = f"""{WITH_LOGS}, judged AS (
    SELECT source_id, deal_id, (
        SELECT CASE WHEN count(*) = 0 THEN 'no_request'
                    WHEN count(*) FILTER (is_listed) = 0 THEN 'not_offered'
                    WHEN bid.price_cpm_usd IS NULL THEN 'no_price'
                    WHEN bid.price_cpm_usd < min(floor) FILTER (is_listed) THEN 'below_floor'
                    ELSE 'ok' END
        FROM (SELECT listed_id = bid.deal_id AS is_listed,
                     CASE WHEN json_type(deal, '$.bidfloor') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                          THEN (deal ->> '$.bidfloor')::DECIMAL(38,20) END AS floor
              FROM listings WHERE listings.adserver_request_id = bid.adserver_request_id
              AND listings.source_id = bid.source_id)
    ) AS outcome
    FROM logged_bids AS bid WHERE deal_id IS NOT NULL
)
SELECT *, count(*) AS bid_count FROM judged GROUP BY ALL
"""

_HOURLY_WINDOWS_SQL = build_windowed_deal_sql("h")

DEAL_LOAD_CUTOVER_CHECK_SQL = f"""
WITH sides AS (
    SELECT *, [bid_request_count, native_bid_request_count, video_bid_request_count, banner_bid_request_count] AS counts
    FROM (SELECT 'daily' AS side, * FROM ({DEAL_PERFORMANCE_DAILY_SQL})
          UNION ALL SELECT 'hourly', * FROM ({_HOURLY_WINDOWS_SQL}))
), paired AS (
    SELECT {DEAL_KEY}, any_value(counts) FILTER (side = 'daily') AS daily,
           any_value(counts) FILTER (side = 'hourly') AS hourly
    FROM sides GROUP BY ALL
)
SELECT {DEAL_KEY},
       IF(hourly IS NULL, 'daily_only', IF(daily IS NULL, 'hourly_only', 'changed')) AS difference,
       daily[1] AS daily_request_count, hourly[1] AS hourly_request_count
FROM paired WHERE daily IS DISTINCT FROM hourly
"""

SAMPLE_RATE_RESTATEMENT_SQL = f"""{WITH_LOGS}, sampled AS (
    SELECT bid_request_day AS event_day, bid_request_hour, source_id, coalesce(listed_id, '[no_deal_id]') AS deal_id,
           {COALESCED_ATTRIBUTES}, count(DISTINCT [listings.adserver_request_id]) AS n
    FROM listings LEFT JOIN impression_requests AS lookup
        ON lookup.adserver_request_id = listings.adserver_request_id AND impression_request_hour = bid_request_hour
    GROUP BY ALL
)
SELECT event_day, source_id, deal_id, sum(10 * n)::BIGINT AS old_request_count,
       sum(CASE WHEN bid_request_hour >= '2024-04-02 06:00:00' THEN 20 * n
                WHEN bid_request_hour >= '2024-03-30' THEN (25 * n + 1) // 2
                ELSE 10 * n END)::BIGINT AS new_request_count
FROM sampled GROUP BY ALL
"""
