"""Chained loads that each read the stored output of an upstream load, so only the first one reads the logs::

joined -> fact -> lite
joined -> users -> targeting
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.functions.numbers import REVENUE_TYPE
from bidtally.hours import HOURS_PER_DAY, Hours
from bidtally.operators.aggregates import union_by_name, sum_measures
from bidtally.plans.load import DAILY, HOURLY, TableLoad
from bidtally.plans.logs import (
    ATTRIBUTES,
    BEACONS_BY_EVENT_TIME,
    DOMAIN,
    REQUEST_ID,
    beacon_measures,
    read_distinct_beacons,
    get_first_request_attributes,
)
from bidtally.plans.marts.users import USER_SAMPLE_RATE, is_sampled_user
from bidtally.session import run_in_parallel, scratch_space
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.tables import Table, Warehouse

CHAIN_BEACON_TYPES = ("served", "rendered", "click")
MEASURES = (
    *(f"{beacon_type}_count" for beacon_type in CHAIN_BEACON_TYPES),
    "gross_revenue_usd",
)
SEAT_HOUR_KEYS = (HOURLY, DAILY, "source_id", "seat_id")
HOURLY_TABLES = ("joined", "fact", "lite", "users")


def chain_table(warehouse: Warehouse, name: str) -> Table:
    """Return the chain table stored as ``beacon_chain_<name>``."""
    return warehouse.table(
        f"beacon_chain_{name}", HOURLY if name in HOURLY_TABLES else DAILY
    )


def _build_joined_beacons(inputs: Inputs, hours: Hours | None) -> DataFrame:
    beacons = (
        read_distinct_beacons(inputs, CHAIN_BEACON_TYPES, hours)
        .dropna(subset=HOURLY)
        .withColumn(DAILY, F.to_date(HOURLY))
    )
    per_request = beacons.groupBy(*SEAT_HOUR_KEYS, "deal_id", REQUEST_ID).agg(
        *beacon_measures(CHAIN_BEACON_TYPES)
    )
    return per_request.join(
        get_first_request_attributes(inputs, [*ATTRIBUTES, "uid"]), REQUEST_ID, "left"
    )


JOINED_BEACONS = TableLoad(
    "beacon_chain_joined",
    HOURLY,
    _build_joined_beacons,
    requests_from=BEACONS_BY_EVENT_TIME,
)


def beacon_chain_run(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours | None = None,
    threshold: int = 7,
) -> DataFrame:
    """Load the joined beacons, then two parallel branches: fact and lite fact, and user sample and daily targeting.

    A failed load blocks its downstream loads, but not the other branch. Returns each table's stored totals for the
    affected days and, for hourly tables, whether all 24 hours have at least ``threshold`` rows.
    """
    target = Warehouse(spark, warehouse)
    with scratch_space(spark):
        written_hours = Hours(
            JOINED_BEACONS.write(Inputs.of(spark, source), target, hours)
        )
    run_in_parallel(
        spark,
        lambda load_branch: load_branch(target, written_hours),
        [_load_facts, _load_users],
    )
    return _read_stored_totals(target, written_hours, threshold)


def _aggregate_and_overwrite(
    table: Table, df: DataFrame, keys: Sequence[str], hours: Hours
) -> DataFrame:
    """Sum the measures of ``df`` by ``keys``, overwrite the given hours of ``table``, and read those hours back."""
    table.replace(sum_measures(df, keys, MEASURES), hours)
    return table.read(hours)


def _load_facts(warehouse: Warehouse, hours: Hours) -> None:
    joined = JOINED_BEACONS.read(warehouse, hours)
    fact = _aggregate_and_overwrite(
        chain_table(warehouse, "fact"),
        joined,
        [*SEAT_HOUR_KEYS, "deal_id", *ATTRIBUTES],
        hours,
    )
    _aggregate_and_overwrite(
        chain_table(warehouse, "lite"),
        fact,
        [*SEAT_HOUR_KEYS, DOMAIN, "user_agent_device_category"],
        hours,
    )


def _load_users(warehouse: Warehouse, hours: Hours) -> None:
    users_table = chain_table(warehouse, "users")
    sampled = JOINED_BEACONS.read(warehouse, hours).filter(is_sampled_user())
    _aggregate_and_overwrite(
        users_table, sampled, [HOURLY, DAILY, "source_id", "uid"], hours
    )
    daily = sum_measures(
        users_table.read(Hours.of_days(hours.days)), [DAILY, "source_id"], MEASURES
    )
    scaled = daily.withColumns(
        {name: F.col(name) * USER_SAMPLE_RATE for name in MEASURES}
    )
    targeting = scaled.withColumn(
        "gross_revenue_usd", F.col("gross_revenue_usd").cast(REVENUE_TYPE)
    )
    chain_table(warehouse, "targeting").replace(targeting, hours.days)


def _read_stored_totals(
    warehouse: Warehouse, hours: Hours, threshold: int
) -> DataFrame:
    periods_by_table = dict.fromkeys(HOURLY_TABLES, Hours.of_days(hours.days)) | {
        "targeting": hours.days
    }
    rows = union_by_name(
        chain_table(warehouse, name)
        .read(periods)
        .selectExpr("*", f"'{name}' AS table_name", "1L AS row_count")
        for name, periods in periods_by_table.items()
    )
    measures = ["row_count", "rendered_count", "gross_revenue_usd"]
    all_hours_complete = f"count_if(row_count >= {threshold:d}) = {HOURS_PER_DAY}"
    is_ready = F.expr(
        f"IF(table_name = 'targeting', NULL, {all_hours_complete}) AS is_ready"
    )
    hourly = sum_measures(rows, ["table_name", DAILY, HOURLY], measures)
    return sum_measures(hourly, ["table_name", DAILY], measures, is_ready)
