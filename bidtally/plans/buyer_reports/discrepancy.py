"""Discrepancy adjustment factors: the ratio of buyer-reported to exchange-measured impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.functions.numbers import safe_divide
from bidtally.hours import Hours
from bidtally.operators.aggregates import union_by_name, sum_measures
from bidtally.operators.checks import key_violations
from bidtally.plans.buyer_reports.lines import get_active_lines
from bidtally.plans.load import DAILY, TableLoad
from bidtally.plans.logs import DOMAIN, filter_by_days
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import BEACON_FACT, PLACEMENT_DOMAINS, REPORT_LINES

BUYER_DAY_KEY = ["event_day", "source_id"]


def _compute_adjustment_factors(inputs: Inputs, hours: Hours | None) -> DataFrame:
    lines_df = inputs.read(REPORT_LINES).selectExpr(
        "report_line_id",
        "revision",
        "is_withdrawn",
        "report_day AS event_day",
        "source_id",
        "reported_impressions",
    )
    reported_df = filter_by_days(
        get_active_lines(lines_df).dropna(subset=BUYER_DAY_KEY), hours
    ).select(*BUYER_DAY_KEY, "reported_impressions")
    measured_df = inputs.read_by_day(BEACON_FACT, hours).select(
        *BUYER_DAY_KEY, "impression_rendered_count"
    )
    return (
        union_by_name([reported_df, measured_df])
        .groupBy(*BUYER_DAY_KEY)
        .agg(
            F.sum("reported_impressions").alias("reported_impressions"),
            F.sum("impression_rendered_count").alias("measured_impressions"),
        )
        .withColumn(
            "adjustment_factor",
            F.coalesce(
                safe_divide("reported_impressions", "measured_impressions"), F.lit(1.0)
            ),
        )
    )


def _find_factor_violations(factors: DataFrame) -> DataFrame:
    return union_by_name(
        [
            key_violations(factors, BUYER_DAY_KEY),
            factors.filter("(adjustment_factor > 0) IS NOT TRUE"),
        ]
    )


ADJUSTMENT_FACTORS = TableLoad(
    "dsp_discrepancy_adjustment",
    DAILY,
    _compute_adjustment_factors,
    violations=_find_factor_violations,
)


def dsp_discrepancy_adjustment(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours | None = None,
) -> DataFrame:
    """Load each buyer's daily ratio of reported to measured impressions, defaulting to 1 if either is missing.

    Only the latest revision of each report line is used, and withdrawn lines are excluded. Duplicate keys and
    non-positive factors are reported as warnings.
    """
    return ADJUSTMENT_FACTORS.run_from(spark, source, warehouse, hours)


def discrepancy_adjusted_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each publisher's daily gross revenue, before and after applying the buyers' adjustment factors."""
    inputs = Inputs.of(spark, source)
    fact_df = inputs.read(BEACON_FACT).withColumnRenamed(
        "exchange_gross_revenue_usd", "revenue_usd"
    )
    adjusted_df = (
        sum_measures(fact_df, [*BUYER_DAY_KEY, DOMAIN], ["revenue_usd"])
        .join(inputs.read(PLACEMENT_DOMAINS), DOMAIN, "left")
        .join(_compute_adjustment_factors(inputs, None), BUYER_DAY_KEY)
        .selectExpr("*", "revenue_usd * adjustment_factor AS adjusted_revenue_usd")
    )
    return sum_measures(
        adjusted_df,
        ["event_day", "publisher_id"],
        ["revenue_usd", "adjusted_revenue_usd"],
    )
