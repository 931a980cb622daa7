"""DuckDB SQL equivalents of the buyer report jobs."""

from __future__ import annotations

ACTIVE_LINES_SUBQUERY = """(
    FROM (FROM dsp_report_lines QUALIFY row_number() OVER (PARTITION BY report_line_id ORDER BY revision DESC) = 1)
    WHERE NOT coalesce(is_withdrawn, false))"""

DSP_REPORT_CONFORM_SQL = r"""
WITH lines AS (
    SELECT DISTINCT *, trim(reported_spend, ' ') AS spend, regexp_full_match(spend, '-?[0-9]+(\.[0-9]+)?') AS is_number
    FROM dsp_report_lines
)
SELECT report_line_id, revision,
       CASE WHEN is_number THEN TRY_CAST(round(TRY_CAST(spend AS DECIMAL(38,18)), 5) AS DECIMAL(16,5)) END AS spend_usd,
       CASE WHEN report_day IS NULL THEN 'null_day' WHEN source_id IS NULL THEN 'null_source'
            WHEN reported_impressions IS NULL THEN 'null_impressions' WHEN reported_spend IS NULL THEN NULL
            WHEN NOT is_number THEN 'bad_spend' WHEN spend_usd IS NULL THEN 'spend_overflow' END AS reject_reason
FROM lines
"""

DSP_REPORT_UPSERT_SQL = f"SELECT * EXCLUDE (is_withdrawn, sent_at_local, time_zone) FROM {ACTIVE_LINES_SUBQUERY}"

# DuckDB resolves a DST-ambiguous local time to the later instant, so use the hour before if its local time matches.
DSP_REPORT_DELAY_UTC_SQL = """
WITH zoned AS (
    SELECT DISTINCT *, (SELECT any_value(name) FROM pg_timezone_names() WHERE name = time_zone) AS known_zone
    FROM dsp_report_lines WHERE report_day IS NOT NULL AND source_id IS NOT NULL
), lines AS (
    SELECT *, timezone('UTC', timezone(known_zone, sent_at_local)) AS later, later - INTERVAL 1 HOUR AS earlier,
           CASE WHEN timezone(known_zone, timezone('UTC', earlier)) = sent_at_local THEN earlier ELSE later END AS sent
    FROM zoned
)
SELECT report_day, source_id, count(*) AS line_count, count(*) - count(sent) AS unknown_time_count,
       min(sent) AS first_sent_utc, max(sent) AS last_sent_utc,
       floor((epoch(max(sent)) - epoch(report_day + 1)) / 3600)::BIGINT AS delay_hours
FROM lines GROUP BY report_day, source_id
"""

DSP_DISCREPANCY_ADJUSTMENT_SQL = f"""
SELECT *, coalesce(reported_impressions / nullif(measured_impressions, 0), 1) AS adjustment_factor
FROM (SELECT report_day AS event_day, source_id, sum(reported_impressions)::BIGINT AS reported_impressions
      FROM {ACTIVE_LINES_SUBQUERY} WHERE report_day IS NOT NULL AND source_id IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT event_day, source_id, sum(impression_rendered_count)::BIGINT AS measured_impressions
           FROM beacon_metric_fact GROUP BY ALL) USING (event_day, source_id)
"""

DISCREPANCY_ADJUSTED_REVENUE_SQL = f"""
SELECT event_day, publisher_id, coalesce(sum(exchange_gross_revenue_usd), 0)::DECIMAL(16,5) AS revenue_usd,
       coalesce(sum(exchange_gross_revenue_usd * adjustment_factor), 0) AS adjusted_revenue_usd
FROM beacon_metric_fact JOIN ({DSP_DISCREPANCY_ADJUSTMENT_SQL}) USING (event_day, source_id)
LEFT JOIN placement_domains USING (placement_domain_key) GROUP BY ALL
"""
