"""DuckDB reference queries for the experiment jobs.

Deduplication against the previous hour is applied hour by hour with a recursive CTE.
"""

from __future__ import annotations

from bidtally.plans.sql import TAG_FORMAT, WITH_LOGS

REQUEST_EXPERIMENT_KEY = "adserver_request_id, experiment_label"


def _sorted_distinct_list(expr: str) -> str:
    return f"list_sort(list_distinct(list({expr})))"


WITH_DEDUPLICATED_ASSIGNMENTS = f"""{WITH_LOGS}, sightings AS (
    SELECT {REQUEST_EXPERIMENT_KEY}, event_hour, event_hour - INTERVAL 1 HOUR AS hour_before, {_sorted_distinct_list("experiment_group")} AS groups
    FROM announced WHERE adserver_request_id IS NOT NULL AND experiment_label IS NOT NULL GROUP BY ALL
), decided AS (
    SELECT {REQUEST_EXPERIMENT_KEY}, event_hour, groups, groups AS groups_before, true AS is_stored
    FROM sightings ANTI JOIN (SELECT {REQUEST_EXPERIMENT_KEY}, event_hour AS hour_before FROM sightings) USING ({REQUEST_EXPERIMENT_KEY}, hour_before)
    UNION ALL
    SELECT {REQUEST_EXPERIMENT_KEY}, event_hour, groups, groups_before, NOT is_stored
    FROM sightings JOIN (SELECT {REQUEST_EXPERIMENT_KEY}, event_hour AS hour_before, groups AS groups_before, is_stored FROM decided)
    USING ({REQUEST_EXPERIMENT_KEY}, hour_before)
), assignments AS (
    SELECT DISTINCT *, date_trunc('hour', payload_time) AS experiment_assignment_hour
    FROM announced ANTI JOIN (FROM decided WHERE NOT is_stored) USING ({REQUEST_EXPERIMENT_KEY}, event_hour)
)"""

EXPERIMENT_ASSIGNMENT_LOAD_SQL = f"""{WITH_DEDUPLICATED_ASSIGNMENTS}
SELECT payload_time AS experiment_assignment_timestamp, experiment_assignment_hour,
       payload_time::DATE AS experiment_assignment_day, strftime(event_hour, {TAG_FORMAT}) AS etl_batch_tag,
       {REQUEST_EXPERIMENT_KEY}, experiment_group
FROM assignments
"""


def _group_labels_sql(condition: str) -> str:
    return f"""{WITH_DEDUPLICATED_ASSIGNMENTS}
    SELECT experiment_assignment_hour, adserver_request_id,
           {_sorted_distinct_list("experiment_group || ':' || experiment_label")} AS experiment_group_labels
    FROM assignments WHERE {condition} GROUP BY ALL"""


EXPERIMENT_GROUP_LABELS_LOAD_SQL = _group_labels_sql(
    "experiment_assignment_hour BETWEEN event_hour AND (SELECT max(event_hour) FROM adserver_ingest_initial)"
)

EXPERIMENT_GROUP_LABELS_RERUN_SQL = _group_labels_sql(
    """experiment_assignment_hour IN
       (SELECT experiment_assignment_hour FROM assignments WHERE event_hour > experiment_assignment_hour)"""
)

EXPERIMENT_DROPPED_DUPLICATES_SQL = f"""{WITH_DEDUPLICATED_ASSIGNMENTS}
SELECT strftime(event_hour, {TAG_FORMAT}) AS etl_batch_tag, {REQUEST_EXPERIMENT_KEY}, groups AS dropped_groups,
       groups_before AS stored_groups, NOT list_has_all(groups_before, groups) AS group_changed
FROM decided WHERE NOT is_stored
"""

WITH_GROUP_MEMBERSHIPS = f"""{WITH_LOGS}, members AS (
    SELECT *, count(*) OVER (PARTITION BY {REQUEST_EXPERIMENT_KEY}) = 1 AS is_sole FROM memberships
)"""

EXPERIMENT_LIFT_SQL = f"""{WITH_GROUP_MEMBERSHIPS}, requests AS (
    SELECT {REQUEST_EXPERIMENT_KEY}, experiment_group, coalesce(sum(gross_revenue_usd), 0) AS revenue
    FROM members LEFT JOIN beacons USING (adserver_request_id) WHERE is_sole GROUP BY ALL
), results AS (
    SELECT experiment_label, experiment_group, count(*) AS n, avg(revenue)::DOUBLE AS mean,
           var_samp(revenue) AS variance
    FROM requests GROUP BY ALL
)
SELECT g.experiment_label, g.experiment_group, g.n AS request_count, g.mean AS mean_revenue_usd,
       g.mean / nullif(c.mean, 0) - 1 AS lift,
       (g.mean - c.mean) / nullif(sqrt(g.variance / g.n + c.variance / c.n), 0) AS z_score
FROM results AS g
LEFT JOIN results AS c
       ON c.experiment_label = g.experiment_label AND c.experiment_group = 'control' AND g.experiment_group <> 'control'
"""

EXPERIMENT_SPLIT_CHECK_SQL = f"""{WITH_GROUP_MEMBERSHIPS}, sizes AS (
    SELECT experiment_label, count(*) FILTER (is_sole) AS size,
           avg(size) OVER (PARTITION BY experiment_label) AS expected
    FROM members GROUP BY experiment_label, experiment_group
)
SELECT experiment_label, count(DISTINCT experiment_group) AS group_count,
       count(DISTINCT adserver_request_id) AS request_count,
       count(DISTINCT adserver_request_id) FILTER (NOT is_sole) AS conflict_count,
       (SELECT sum((size - expected) ** 2 / nullif(expected, 0))
        FROM sizes WHERE sizes.experiment_label = members.experiment_label) AS chi_square
FROM members GROUP BY experiment_label
"""

EXPERIMENT_OVERLAP_SQL = f"""{WITH_LOGS}, shared AS (
    SELECT a.experiment_label AS label_a, a.experiment_group AS group_a,
           b.experiment_label AS label_b, b.experiment_group AS group_b, count(*) AS request_count
    FROM memberships AS a JOIN memberships AS b USING (adserver_request_id)
    WHERE a.experiment_label < b.experiment_label GROUP BY ALL
)
SELECT *, sum(request_count) OVER (PARTITION BY label_a, label_b, group_a)
          * sum(request_count) OVER (PARTITION BY label_a, label_b, group_b)
          / sum(request_count) OVER (PARTITION BY label_a, label_b) AS expected_count
FROM shared
"""
