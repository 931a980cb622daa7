"""Spot-check queries on the fact tables, for validating a load manually."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.hours import Hours
from bidtally.operators.aggregates import preview_distinct, sum_measures
from bidtally.plans.deals.measures import DEAL_KEY
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import BEACON_FACT, BID_FACT

DEFAULT_DAYS = (date(2024, 3, 31), date(2024, 4, 1))
DEFAULT_HOURS = Hours.between("2024-03-30T22:00", "2024-03-31T02:00")


def daily_control_totals(
    spark: SparkSession, source: Source, hours: Hours | None = None
) -> DataFrame:
    """Return daily revenue, row count, and first and last hour with data, to validate a load or scope a rebuild."""
    return sum_measures(
        Inputs.of(spark, source).read(BEACON_FACT, hours),
        ["event_day"],
        ["exchange_gross_revenue_usd"],
        F.count("*").alias("row_count"),
        F.min("event_hour").alias("first_hour"),
        F.max("event_hour").alias("last_hour"),
        F.size(F.collect_set("event_hour")).cast("bigint").alias("hour_count"),
    )


def spot_check_slice(
    spark: SparkSession,
    source: Source,
    days: Sequence[date] = DEFAULT_DAYS,
    hours: Hours = DEFAULT_HOURS,
) -> DataFrame:
    """Return row count and revenue per hour and buyer for the given days, given hours and latest loaded hour."""
    fact = Inputs.of(spark, source).read(BEACON_FACT)
    is_latest = F.col("event_hour") == fact.agg(F.max("event_hour")).scalar()
    filtered = fact.filter(
        F.col("event_day").isin(list(days))
        | F.expr(hours.cover("event_hour"))
        | is_latest
    )
    return sum_measures(
        filtered.selectExpr("*", "1L AS row_count"),
        ["event_hour", "source_id"],
        ["row_count", "exchange_gross_revenue_usd"],
    )


def preview_distinct_values(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the first ``count`` distinct values of the day column and of each dimension in the bid fact."""
    return preview_distinct(Inputs.of(spark, source).read(BID_FACT), DEAL_KEY, count)
