"""Load the deal aggregate for whole days or a fixed range of hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.functions.sampling import LOG_SAMPLE_RATE, Rate
from bidtally.functions.times import day_start, timestamp_literal
from bidtally.hours import Hours
from bidtally.operators.merges import BATCH_TAG_COLUMN
from bidtally.plans.deals.measures import compute_deal_measures, get_deal_table
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import InputTable
from bidtally.sources.tables import Warehouse

# An auction that starts just before midnight sends its bid requests on the next day.
DAILY_LOOKBACK_HOURS = 1

DAILY_TABLE = "deal_performance_daily"

DEFAULT_WINDOW = Hours.between("2024-03-28T02:00", "2024-04-03T21:00")


def deal_performance_daily(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours | None = None,
    rate: Rate = LOG_SAMPLE_RATE,
) -> DataFrame:
    """Load whole days of the deal aggregate, each tagged with its date, and return the table.

    Every day that overlaps ``hours`` is loaded (see ``Hours.between_days``). Each day is scaled by the sample rate in
    effect at its start, and days without input are cleared. Date tags do not sort correctly against hourly batch
    tags, so this load writes to a separate table.
    """
    days = None if hours is None else hours.days
    inputs = Inputs.of(spark, source)
    measures = compute_deal_measures(
        inputs, hours and Hours.of_days(days), day_start, rate, DAILY_LOOKBACK_HOURS
    )
    table = get_deal_table(Warehouse(spark, warehouse), DAILY_TABLE)
    table.replace(
        measures.withColumn(BATCH_TAG_COLUMN, F.expr("string(event_day)")), days
    )
    return table.read()


def compute_window_measures(
    inputs: Inputs, hours: Hours, rate: Rate = LOG_SAMPLE_RATE
) -> DataFrame:
    """Compute deal measures over ``hours`` as one window tagged with its last hour, deriving each day from the hour."""

    def read_with_derived_day(table: InputTable) -> DataFrame:
        return inputs.read(table, hours).withColumn(table.day, F.to_date(table.time))

    return compute_deal_measures(
        Inputs(inputs.spark, read_with_derived_day),
        None,
        lambda _: timestamp_literal(hours.last),
        rate,
    )


def deal_performance_window(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours = DEFAULT_WINDOW,
    rate: Rate = LOG_SAMPLE_RATE,
) -> DataFrame:
    """Create or replace a typed staging table with the deal measures for a range of hours, for a merge or rebuild."""
    table = get_deal_table(Warehouse(spark, warehouse), "deal_performance_work")
    table.overwrite(compute_window_measures(Inputs.of(spark, source), hours, rate))
    return table.read()
