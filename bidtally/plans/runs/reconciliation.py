"""Reconcile warehouse tables with their sources at any time after loading, to identify what needs a reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.functions.sampling import LOG_SAMPLE_RATE, Rate
from bidtally.functions.times import batch_tag, timestamp_literal
from bidtally.hours import Hours
from bidtally.operators.aggregates import align_facts, union_by_name
from bidtally.operators.merges import get_high_water_mark
from bidtally.plans.deals.hourly import HourlyDealLoad, deal_hours
from bidtally.plans.deals.measures import BEACON_MEASURES, BID_MEASURES, get_deal_table
from bidtally.plans.history import FullHistoryInputs
from bidtally.plans.load import HOURLY, TableLoad
from bidtally.plans.quality.integrity import SAMPLED_MEASURES, fact_log_differences
from bidtally.plans.runs.daily import LOAD_DEPENDENCIES
from bidtally.plans.runs.hourly import AGGREGATE_LOADS, FACT_LOADS
from bidtally.session import run_in_parallel, create_metadata_df
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import BEACON_FACT, BID_FACT
from bidtally.sources.tables import Warehouse

RECONCILED_LOADS = tuple(
    load
    for load in (*FACT_LOADS, *AGGREGATE_LOADS, *LOAD_DEPENDENCIES)
    if load.source_totals
)


def post_load_warning_checks(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours | None = None,
    rate: Rate = LOG_SAMPLE_RATE,
) -> DataFrame:
    """Reconcile the fact and aggregate tables with their sources and return the periods and measures that differ.

    Warehouse tables must match exactly. A missing table is reported with the measure ``missing_table``; only a trial
    run loads the tables first. The two upstream fact tables are compared with their sampled logs, within a tolerance
    for sampling error.
    """
    inputs, target = Inputs.of(spark, source).sampled_at(rate), Warehouse(
        spark, warehouse
    )
    if hours is None:
        inputs = FullHistoryInputs(inputs)

    def reconcile_load(load: TableLoad) -> DataFrame:
        load_hours = load.whole_periods(hours)
        if target.is_trial:
            load.write(inputs, target, load_hours)
        elif not load.table(target).latest().number:
            return create_metadata_df(
                spark, [(load.name, "missing_table")], ["table_name", "measure"]
            )
        period = (
            batch_tag(HOURLY)
            if load.grain == HOURLY
            else F.col(load.grain).cast("string")
        )
        check = load.check(inputs, load.read(target, load_hours), load_hours)
        return check.violations.withColumns(
            {"table_name": F.lit(load.name), "period": period}
        )

    upstream_diff_df = (
        fact_log_differences(inputs, hours)
        .withColumns(
            {
                "table_name": F.col("fact_name"),
                "period": batch_tag(HOURLY),
                "measure": F.col("fact_name"),
            }
        )
        .replace(
            {fact.name: measure for fact, measure in SAMPLED_MEASURES.items()},
            subset="measure",
        )
    )
    diff_df = union_by_name(
        [upstream_diff_df, *run_in_parallel(spark, reconcile_load, RECONCILED_LOADS)]
    )
    return diff_df.select(
        "table_name", "period", "measure", "source_total", "output_total", "difference"
    )


def deal_aggregate_control_totals(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours | None = None,
) -> DataFrame:
    """Compare the hourly deal aggregate's daily bid, impression and revenue totals with the fact tables.

    Facts are counted up to the aggregate's high-water mark. An incremental run does not pick up skipped hours or late
    rows, so a day where ``is_consistent`` is false needs a rerun. If the aggregate is missing, every day in the fact
    tables is compared with zeros; only a trial run loads it first.
    """
    inputs = Inputs.of(spark, source)
    target = Warehouse(spark, warehouse)
    table, hours = get_deal_table(target), hours and Hours.of_days(hours.days)
    if target.is_trial:
        HourlyDealLoad(inputs, table).run(
            deal_hours(inputs) if hours is None else hours
        )
    version = table.latest()
    high_water_mark = get_high_water_mark(table, version)
    is_loaded = (
        F.col(HOURLY) <= timestamp_literal(high_water_mark)
        if high_water_mark
        else F.lit(True)
    )
    measures = (*BID_MEASURES, *BEACON_MEASURES)
    aggregate_df = table.read(hours and hours.days, version).select(
        "event_day", *measures
    )
    fact_dfs = [
        inputs.read_by_day(fact, hours)
        .filter(is_loaded)
        .selectExpr("event_day", *(f"{name} AS fact_{name}" for name in fact_measures))
        for fact, fact_measures in (
            (BID_FACT, BID_MEASURES),
            (BEACON_FACT, BEACON_MEASURES),
        )
    ]
    all_equal = " AND ".join(f"{name} = fact_{name}" for name in measures)
    return align_facts([aggregate_df, *fact_dfs], ["event_day"]).withColumn(
        "is_consistent", F.expr(all_equal)
    )
