"""Landing table reports: payload schema drift and batch volumes."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.functions.registration import register_sql_functions
from bidtally.hours import Hours
from bidtally.operators.aggregates import union_by_name, sum_measures
from bidtally.operators.json_paths import to_json_skeleton, extract_json_paths
from bidtally.plans.landing.retention import RETENTION_DAYS
from bidtally.session import checkpointed
from bidtally.sources.inputs import Inputs, Source, create_access_views
from bidtally.sources.schemas import ADSERVER_EVENTS, REQUEST_BODIES

BATCH_REPORT_QUERY = """
WITH batches AS (
    SELECT batch_hour(event_timestamp) AS batch_hour, event_type
    FROM IDENTIFIER(:events)
    WHERE event_timestamp IS NOT NULL
), volumes AS (
    SELECT batch_hour, event_type, count(*) AS row_count FROM batches GROUP BY ALL
), compared AS (
    SELECT *, IF(lag(batch_hour) OVER by_type = batch_hour - INTERVAL 1 HOUR, lag(row_count) OVER by_type, 0) AS before
    FROM volumes
    WINDOW by_type AS (PARTITION BY event_type ORDER BY batch_hour)
)
SELECT batch_hour,
       event_type,
       batch_tag(batch_hour) AS etl_batch_tag,
       tag_add_hours(batch_tag(batch_hour), -1) AS previous_batch_tag,
       date_add_days(date(batch_hour), 1 - :keep_days) AS cutoff_day,
       tag_add_days(date(batch_hour), 1 - :keep_days) AS cutoff_tag,
       row_count,
       before AS previous_row_count
FROM compared
"""


def batch_tag_sql_report(
    spark: SparkSession,
    folder: str,
    namespace: str | None = None,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Report the previous batch tag, retention cutoff and hour-over-hour row counts per batch and event type.

    This is the entry point for SQL users: plain SQL over an access view, with the batch tag logic registered as SQL
    functions. The view over the folder is created only if it does not already exist in the namespace. By default each
    folder gets its own sandbox namespace.
    """
    namespace = namespace or f"sandbox_{sha256(folder.encode()).hexdigest()[:12]}"
    register_sql_functions(spark)
    create_access_views(spark, folder, namespace, [ADSERVER_EVENTS])
    return spark.sql(
        BATCH_REPORT_QUERY,
        args={"events": f"{namespace}.{ADSERVER_EVENTS.name}", "keep_days": keep_days},
    )


def payload_schema_drift(
    spark: SparkSession, source: Source, hours: Hours | None = None
) -> DataFrame:
    """Report every JSON path and type in the landing tables, with its row count and the first and last hour seen."""
    inputs = Inputs.of(spark, source)
    payloads_df = union_by_name(
        inputs.read(table, hours)
        .filter("src IS NOT NULL")
        .select(
            F.lit(table.name).alias("table_name"), to_json_skeleton("src"), "event_hour"
        )
        for table in (ADSERVER_EVENTS, REQUEST_BODIES)
    )
    skeletons_df = checkpointed(
        payloads_df.groupBy("table_name", "skeleton").agg(
            F.count("*").alias("row_count"),
            F.min("event_hour").alias("first_hour"),
            F.max("event_hour").alias("last_hour"),
        )
    )
    hour_range_aggs = F.min("first_hour").alias("first_hour"), F.max("last_hour").alias(
        "last_hour"
    )
    paths_df = extract_json_paths(skeletons_df).join(skeletons_df, "skeleton")
    return sum_measures(
        paths_df,
        ["table_name", "json_path", "value_type"],
        ["row_count"],
        *hour_range_aggs,
    )
