"""SQL UDFs for batch tags, date arithmetic and sample rates."""

from __future__ import annotations

from pyspark.sql import SparkSession

from bidtally.functions.sampling import LOG_SAMPLE_RATE, Rate, SampleRates

SQL_FUNCTION_DEFINITIONS = (
    """batch_hour(moment TIMESTAMP_NTZ) RETURNS TIMESTAMP_NTZ
       RETURN timestampadd(HOUR, hour(moment), CAST(date(moment) AS TIMESTAMP_NTZ))""",
    """batch_tag(moment TIMESTAMP_NTZ) RETURNS STRING
       RETURN replace(string(batch_hour(moment)), ' ', 'T')""",
    """tag_add_hours(tag STRING, hour_count INT) RETURNS STRING
       RETURN batch_tag(timestampadd(HOUR, hour_count, CAST(tag AS TIMESTAMP_NTZ)))""",
    """date_add_days(batch_day DATE, day_count INT) RETURNS DATE
       RETURN date_add(batch_day, day_count)""",
    """tag_add_days(batch_day DATE, day_count INT) RETURNS STRING
       RETURN batch_tag(CAST(date_add(batch_day, day_count) AS TIMESTAMP_NTZ))""",
)


def register_sql_functions(spark: SparkSession, rate: Rate = LOG_SAMPLE_RATE) -> None:
    """Register the SQL UDFs as temporary functions in the session. Spark inlines them into each query.

    Registers ``batch_hour``, ``batch_tag``, ``tag_add_hours``, ``date_add_days``, ``tag_add_days`` and
    ``inverse_sample_rate``, which looks up the effective rate in ``rate``.
    """
    rate_sql = SampleRates.of(rate).sql("CAST(tag AS TIMESTAMP_NTZ)")
    for definition in (
        *SQL_FUNCTION_DEFINITIONS,
        f"inverse_sample_rate(tag STRING) RETURNS DECIMAL(18,6) RETURN {rate_sql}",
    ):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
