"""Repair stored days of the deal aggregate after late-arriving data or retroactive sample rate changes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.functions.sampling import LOG_SAMPLE_RATE, Rate, SampleRates
from bidtally.functions.times import batch_tag, day_end, day_start
from bidtally.hours import Hours, midnight
from bidtally.operators.aggregates import align_facts, union_by_name
from bidtally.operators.conform import conform
from bidtally.operators.merges import BATCH_TAG_COLUMN
from bidtally.plans.deals.hourly import deal_hours, load_forward
from bidtally.plans.deals.measures import (
    DEAL_KEY,
    MEASURES,
    REQUEST_MEASURES,
    DEAL_SCHEMA,
    compute_deal_measures,
    get_deal_table,
    compute_request_counts_from_log,
    own_hour,
)
from bidtally.plans.deals.planning import DEFAULT_RATES
from bidtally.plans.facts.hourly import BID_REQUEST_FACT
from bidtally.plans.history import FullHistoryInputs, covers_most_requests
from bidtally.plans.logs import sum_by_attributes
from bidtally.plans.runs.hourly import released_and_held_back
from bidtally.session import scratch_space, small_tasks, create_metadata_df
from bidtally.sources.arrivals import LateArrivalLog
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import BEACON_FACT, BID_FACT, BID_REQUESTS
from bidtally.sources.tables import (
    Table,
    Warehouse,
    WriteConflictError,
    collect_slice_keys,
)

log = logging.getLogger(__name__)


def get_recomputable_days(
    inputs: Inputs, table: Table, days: Sequence[date], rate: Rate
) -> list[date]:
    """Return the days that can be recomputed, logging and skipping those whose bid requests were purged by retention.

    Retention is based on arrival day, so a purged day has at most its late-arriving rows left. At the given sample
    rate, these add up to fewer requests than the stored count.
    """
    if not table.latest().number:
        return list(days)
    requests = inputs.read_by_day(BID_REQUESTS, Hours.of_days(days))
    on_time_days = collect_slice_keys(
        requests.filter(f"date({BATCH_TAG_COLUMN}) <= bid_request_day"),
        "bid_request_day",
    )
    purged_days = []
    if days_to_check := [day for day in days if str(day) not in on_time_days]:
        stored = table.read(days_to_check).selectExpr(
            "event_day", "bid_request_count AS stored"
        )
        recomputed = compute_deal_measures(
            inputs, Hours.of_days(days_to_check), day_end, rate
        ).select("event_day", "bid_request_count")
        undercounted = align_facts([stored, recomputed], ["event_day"]).filter(
            "bid_request_count < stored"
        )
        with small_tasks(inputs.spark):
            purged_days = collect_slice_keys(undercounted, "event_day")
    if purged_days:
        log.warning(
            "these days stay as they are, because their bid requests are gone: %s",
            ", ".join(purged_days),
        )
    return [day for day in days if str(day) not in purged_days]


def rebuild_stale_days(
    inputs: Inputs, table: Table, days: Sequence[date], rate: Rate
) -> None:
    """Log the stale days and rebuild each from its full input, unless its bid requests have been purged."""
    log.info(
        "stale days of the deal aggregate: %s", ", ".join(map(str, days)) or "none"
    )
    days = days and get_recomputable_days(inputs, table, days, rate)
    while days:
        with suppress(WriteConflictError):
            table.replace(
                compute_deal_measures(inputs, Hours.of_days(days), day_end, rate),
                days,
                table.latest(),
            )
            return


def deal_performance_late_repair(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    rate: Rate = LOG_SAMPLE_RATE,
) -> DataFrame:
    """Rebuild the days of the deal aggregate that received rows after they ended, and return all such days' rows.

    A day is rebuilt only if it has late rows that no earlier repair processed and its bid requests are still retained.
    """
    inputs = Inputs.of(spark, source)
    target = Warehouse(spark, warehouse)
    arrival_log = LateArrivalLog(target, "deal_performance_late_arrivals")
    table = get_deal_table(target)
    late_rows = {
        input_table.name: inputs.read(input_table)
        .filter(f"date({BATCH_TAG_COLUMN}) > {input_table.day}")
        .withColumn("late_hour", day_start(input_table.day))
        for input_table in (BID_REQUESTS, BID_FACT, BEACON_FACT)
    }
    with arrival_log.new_hours(late_rows) as hours:
        rebuild_stale_days(inputs, table, hours.days, rate)
    return table.read(arrival_log.handled().days)


def sample_rate_restatement(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    dated_rates: Rate = DEFAULT_RATES,
    rate: Rate = LOG_SAMPLE_RATE,
) -> DataFrame:
    """Restate request counts at effective-dated sample rates and return old and new counts per day, buyer and deal.

    ``rate`` is the sample rate of the original load, which a trial run performs first. The deal aggregate and the
    bid-request fact are recounted from the log, each hour at its own rate, so reruns are idempotent. Days with
    unchanged rates or a purged log are skipped. Bids, impressions, revenue and batch tags are left unchanged.
    """
    inputs = Inputs.of(spark, source)
    target = Warehouse(spark, warehouse)
    table, dated_rates = get_deal_table(target), SampleRates.of(dated_rates)
    if target.is_trial:
        load_forward(inputs, table, deal_hours(inputs), rate)
        BID_REQUEST_FACT.write(inputs.sampled_at(rate), target)

    old_version = table.latest()
    rates_table = target.table(
        "restated_sample_rates", "day", "day string, rates string"
    )
    applied_rates = dict(rates_table.read().collect())
    stored_days = [
        date.fromisoformat(key)
        for key, writes in sorted(old_version.slices.items())
        if writes
    ]
    changed_days = [
        day
        for day in stored_days
        if applied_rates.get(str(day), _format_hourly_rates(rate, day))
        != _format_hourly_rates(dated_rates, day)
    ]
    if days := changed_days and get_recomputable_days(
        inputs, table, changed_days, rate
    ):
        _restate_fact(inputs.sampled_at(dated_rates), target, days)
        _restate_aggregate(inputs, target, days, dated_rates)
        new_rate_rows = [
            (str(day), _format_hourly_rates(dated_rates, day)) for day in days
        ]
        rates_table.replace(create_metadata_df(spark, new_rate_rows, ["day", "rates"]))

    keys = ["event_day", "source_id", "deal_id"]
    snapshots = (
        table.read(version=version)
        .filter("bid_request_count > 0")
        .selectExpr(*keys, f"bid_request_count AS {name}")
        for name, version in (
            ("old_request_count", old_version),
            ("new_request_count", table.latest()),
        )
    )
    return align_facts(snapshots, keys)


def _format_hourly_rates(rate: Rate, day: date) -> str:
    return ",".join(
        f"{SampleRates.of(rate).at(hour):f}" for hour in Hours.between_days(day)
    )


def _restate_fact(inputs: Inputs, warehouse: Warehouse, days: Sequence[date]) -> None:
    if loaded_hours := Hours(
        BID_REQUEST_FACT.table(warehouse).latest().slices
    ) & Hours.of_days(days):
        with scratch_space(inputs.spark):
            fact_inputs = (
                FullHistoryInputs(inputs)
                if covers_most_requests(inputs, loaded_hours)
                else inputs
            )
            BID_REQUEST_FACT.write(fact_inputs, warehouse, loaded_hours)


def _restate_aggregate(
    inputs: Inputs, warehouse: Warehouse, days: Sequence[date], rates: SampleRates
) -> None:
    """Recount requests for each day's loaded hours: those up to its latest batch tag that were not held back."""
    table = get_deal_table(warehouse)
    while True:
        version = table.latest()
        stored = table.read(days, version)
        high_water_marks = (
            stored.groupBy("event_day").agg(F.max(BATCH_TAG_COLUMN)).collect()
        )
        hours = Hours(
            hour
            for day, mark in high_water_marks
            for hour in Hours.between(midnight(day), mark)
        )
        hours = hours.without(released_and_held_back(warehouse, hours)[1])
        counts = compute_request_counts_from_log(inputs, hours, own_hour, rates)
        with suppress(WriteConflictError):
            table.replace(_replace_request_counts(stored, counts), days, version)
            return


def _replace_request_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace the stored request counts, dropping keys that had only requests and no longer have any."""
    without_counts = stored.withColumn(
        "had_requests", F.col("bid_request_count") > 0
    ).drop(*REQUEST_MEASURES)
    tag = F.coalesce(F.max(BATCH_TAG_COLUMN), batch_tag(F.max("window_hour"))).alias(
        BATCH_TAG_COLUMN
    )
    had_requests = F.bool_or("had_requests").alias("had_requests")
    totals = sum_by_attributes(
        union_by_name([without_counts, counts]), DEAL_KEY, MEASURES, tag, had_requests
    )
    all_measures_zero = " AND ".join(f"{name} = 0" for name in MEASURES)
    return conform(
        totals.filter(f"NOT (had_requests IS TRUE AND {all_measures_zero})"),
        DEAL_SCHEMA,
    )
