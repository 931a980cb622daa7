"""Reconcile the hourly deal load against the daily load before cutover."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.functions.sampling import LOG_SAMPLE_RATE, Rate
from bidtally.hours import Hours
from bidtally.operators.aggregates import align_facts, union_by_name
from bidtally.plans.deals.daily import DAILY_TABLE, deal_performance_daily
from bidtally.plans.deals.hourly import deal_hours, load_forward
from bidtally.plans.deals.measures import DEAL_KEY, MEASURES, get_deal_table
from bidtally.plans.logs import ATTRIBUTES
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.tables import Warehouse

log = logging.getLogger(__name__)


def deal_load_cutover_check(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours | None = None,
    rate: Rate = LOG_SAMPLE_RATE,
) -> DataFrame:
    """Run the hourly deal load in a sandbox and return the keys that differ from the stored daily aggregate.

    Each difference is ``daily_only``, ``hourly_only``, or ``changed`` in any of the nine measures. Some are expected,
    since the daily load looks up request attributes in a wider window. The sandbox is the warehouse's ``sandbox``
    subdirectory, where ``cutover_day_totals`` stores both tables' daily totals. The daily table is loaded if it does
    not exist, and is otherwise left unmodified.
    """
    inputs = Inputs.of(spark, source)
    production = Warehouse(spark, warehouse)
    sandbox = Warehouse(spark, f"{production.root}/sandbox")
    tables = {
        "daily": get_deal_table(production, DAILY_TABLE),
        "hourly": get_deal_table(sandbox),
    }
    days = None if hours is None else hours.days
    if not tables["daily"].latest().number:
        deal_performance_daily(spark, inputs, production.root, hours, rate)
    load_forward(
        inputs,
        tables["hourly"],
        deal_hours(inputs) if days is None else Hours.of_days(days),
        rate,
    )

    side_dfs = [
        table.read(days).selectExpr(
            *DEAL_KEY,
            f"1L AS {side}_rows",
            *(f"{name} AS {side}_{name}" for name in MEASURES),
        )
        for side, table in tables.items()
    ]
    day_totals = sandbox.table("cutover_day_totals", "event_day")
    written_days = day_totals.replace(
        align_facts((df.drop(*DEAL_KEY[1:]) for df in side_dfs), ["event_day"]), days
    )
    for totals in day_totals.read(written_days).orderBy("event_day").collect():
        log.info("totals of both deal loads: %s", totals.asDict())

    any_measure_differs = " OR ".join(
        f"daily_{name} <> hourly_{name}" for name in MEASURES
    )
    difference = f"""CASE WHEN hourly_rows = 0 THEN 'daily_only' WHEN daily_rows = 0 THEN 'hourly_only'
                          WHEN {any_measure_differs} THEN 'changed' END AS difference"""
    count_exprs = (
        f"IF({side}_rows = 0, NULL, {side}_bid_request_count) AS {side}_request_count"
        for side in tables
    )
    # Keys are unique per table, so partial aggregation gains nothing. Rows shuffled in stored order compress well.
    combined = union_by_name(side_dfs).repartition("event_day", *ATTRIBUTES)
    return (
        align_facts([combined], DEAL_KEY)
        .selectExpr(*DEAL_KEY, difference, *count_exprs)
        .filter(F.col("difference").isNotNull())
    )
