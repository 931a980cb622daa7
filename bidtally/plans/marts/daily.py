"""Daily aggregates: seat earnings, publisher and seat retention, QR-code scans, and deal performance by audience."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.functions.numbers import safe_divide
from bidtally.functions.sampling import LOG_SAMPLE_RATE, Rate, round_weighted_count
from bidtally.hours import HOURS_PER_DAY, Hours
from bidtally.operators.aggregates import align_facts, union_by_name, sum_measures
from bidtally.operators.checks import FATAL, key_violations
from bidtally.operators.cohorts import compute_entity_retention, with_retention_status
from bidtally.plans.deals.measures import BEACON_MEASURES, BID_MEASURES
from bidtally.plans.deals.reports import compute_deal_totals
from bidtally.plans.load import DAILY, TableLoad
from bidtally.plans.logs import (
    DOMAIN,
    NO_DEAL_ID,
    read_distinct_beacons,
    filter_by_days,
)
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import BEACON_FACT, DEAL_AUDIENCES, PLACEMENT_DOMAINS
from bidtally.sources.tables import Warehouse

REVENUE = "exchange_gross_revenue_usd"
EARNINGS = "publisher_earnings_usd"
SEAT_KEYS = ["source_id", "seat_id"]
DEAL_DAY_KEYS = ["event_day", "source_id", "deal_id"]


def _build_seat_earnings(inputs: Inputs, hours: Hours | None) -> DataFrame:
    return sum_measures(
        inputs.read_by_day(BEACON_FACT, hours),
        ["event_day", *SEAT_KEYS],
        [EARNINGS, REVENUE],
    )


def _get_earnings_totals(inputs: Inputs, hours: Hours | None) -> DataFrame:
    return inputs.read_by_day(BEACON_FACT, hours).select("event_day", EARNINGS, REVENUE)


SEAT_EARNINGS = TableLoad(
    "dsp_seat_daily_earnings",
    DAILY,
    _build_seat_earnings,
    _get_earnings_totals,
    severity=FATAL,
)


def dsp_seat_daily_earnings(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours | None = None,
) -> DataFrame:
    """Load daily publisher earnings and gross revenue per buyer and seat.

    The load fails if its totals do not reconcile with the beacon fact.
    """
    return SEAT_EARNINGS.run_from(spark, source, warehouse, hours)


def _include_previous_day(hours: Hours | None) -> Hours | None:
    return hours and hours.padded(before=HOURS_PER_DAY)


def _filter_to_load_days(
    retention: DataFrame, inputs: Inputs, hours: Hours | None
) -> DataFrame:
    """Filter retention rows to the days being loaded.

    Days after the latest day in the beacon fact are excluded, so data that has not arrived is not reported as churn.
    """
    last_day = inputs.read(BEACON_FACT).agg(F.max("event_day")).scalar()
    return filter_by_days(retention, hours).filter(F.col("event_day") <= last_day)


def _build_publisher_retention(inputs: Inputs, hours: Hours | None) -> DataFrame:
    domain_earnings = sum_measures(
        inputs.read_by_day(BEACON_FACT, _include_previous_day(hours)),
        ["event_day", DOMAIN],
        [EARNINGS],
    )
    publisher_earnings = domain_earnings.join(
        inputs.read(PLACEMENT_DOMAINS).dropna(subset="publisher_id"), DOMAIN
    )
    retention = compute_entity_retention(
        publisher_earnings.withColumnRenamed(EARNINGS, "earnings_usd"),
        ["publisher_id"],
        "event_day",
        "earnings_usd",
    )
    return _filter_to_load_days(retention, inputs, hours).drop(
        "is_active", "was_active"
    )


PUBLISHER_RETENTION = TableLoad(
    "primary_publisher_retention",
    DAILY,
    _build_publisher_retention,
    violations=partial(key_violations, keys=["event_day", "publisher_id"]),
    severity=FATAL,
)


def primary_publisher_retention(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours | None = None,
) -> DataFrame:
    """Load day-over-day earnings per publisher, to track growth, decline and churn.

    A publisher has a row for each day on which one of its domains appears in the beacon fact, and for the following
    day. The load fails on duplicate or null keys.
    """
    return PUBLISHER_RETENTION.run_from(spark, source, warehouse, hours)


def compute_seat_activity(fact: DataFrame) -> DataFrame:
    """Return each seat's current and previous-day revenue, with an activity flag for each of the two days."""
    seat_revenue = fact.dropna(subset="seat_id").withColumnRenamed(
        REVENUE, "revenue_usd"
    )
    return compute_entity_retention(seat_revenue, SEAT_KEYS, "event_day", "revenue_usd")


def _build_seat_retention(inputs: Inputs, hours: Hours | None) -> DataFrame:
    return _filter_to_load_days(
        compute_seat_activity(
            inputs.read_by_day(BEACON_FACT, _include_previous_day(hours))
        ),
        inputs,
        hours,
    )


SEAT_RETENTION = TableLoad(
    "trader_seat_retention",
    DAILY,
    _build_seat_retention,
    violations=partial(key_violations, keys=["event_day", *SEAT_KEYS]),
    severity=FATAL,
)


def trader_seat_retention(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours | None = None,
) -> DataFrame:
    """Load day-over-day gross revenue per buyer seat.

    A seat is keyed by ``source_id`` and ``seat_id``, and has a row for each active day and for the following day. The
    load fails on duplicate or null keys.
    """
    return SEAT_RETENTION.run_from(spark, source, warehouse, hours).drop(
        "is_active", "was_active"
    )


def _build_seat_status(inputs: Inputs, hours: Hours | None) -> DataFrame:
    return with_retention_status(
        _build_seat_retention(inputs, hours),
        SEAT_KEYS,
        "event_day",
        history=inputs.read(BEACON_FACT),
    )


SEAT_STATUS = TableLoad("trader_seat_retention_status", DAILY, _build_seat_status)


def trader_seat_retention_status(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours | None = None,
) -> DataFrame:
    """Load and validate seat retention, then load each seat's daily status (new, retained, churned or returned).

    An inactive period of any length produces a single churned row, on its first day.
    """
    inputs = Inputs.of(spark, source)
    target = Warehouse(spark, warehouse)
    SEAT_RETENTION.run(inputs, target, hours)
    return SEAT_STATUS.run(inputs, target, hours)


def _union_scans_and_renders(inputs: Inputs, hours: Hours | None) -> DataFrame:
    scans = (
        read_distinct_beacons(inputs, ["qr_scan"], hours)
        .dropna(subset="event_timestamp")
        .fillna({"deal_id": NO_DEAL_ID})
    )
    weight = inputs.rates.weight("event_hour")
    weighted_scans = scans.selectExpr(
        "date(event_timestamp) AS event_day",
        "source_id",
        "deal_id",
        f"{weight} AS scan_count",
    )
    return union_by_name(
        [
            weighted_scans,
            inputs.read_by_day(BEACON_FACT, hours).select(
                *DEAL_DAY_KEYS, "impression_rendered_count", REVENUE
            ),
        ]
    )


def _build_qrcode_metrics(inputs: Inputs, hours: Hours | None) -> DataFrame:
    metrics = align_facts([_union_scans_and_renders(inputs, hours)], DEAL_DAY_KEYS)
    metrics = metrics.withColumn("scan_count", round_weighted_count("scan_count"))
    return metrics.withColumn(
        "scan_rate", safe_divide("scan_count", "impression_rendered_count")
    )


def _get_qrcode_totals(inputs: Inputs, hours: Hours | None) -> DataFrame:
    return _union_scans_and_renders(inputs, hours).drop("source_id", "deal_id")


QRCODE_METRICS = TableLoad(
    "daily_qrcode_metrics",
    DAILY,
    _build_qrcode_metrics,
    _get_qrcode_totals,
    is_scaled=True,
)


def daily_qrcode_metrics(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours | None = None,
    rate: Rate = LOG_SAMPLE_RATE,
) -> DataFrame:
    """Load daily QR-code scans (scaled up from the sampled log), impressions and revenue per buyer and deal."""
    return QRCODE_METRICS.run_from(spark, source, warehouse, hours, rate)


def _build_audience_performance(inputs: Inputs, hours: Hours | None) -> DataFrame:
    audiences = inputs.read(DEAL_AUDIENCES).dropna().distinct()
    deals = (
        compute_deal_totals(inputs, DEAL_DAY_KEYS, None, hours)
        .join(audiences, "deal_id")
        .selectExpr("*", "1L AS deal_count")
    )
    measures = ["deal_count", "bid_request_count", *BID_MEASURES, *BEACON_MEASURES]
    return sum_measures(deals, ["event_day", "audience_id", "source_id"], measures)


AUDIENCE_PERFORMANCE = TableLoad(
    "audience_deal_bid_performance", DAILY, _build_audience_performance
)


def audience_deal_bid_performance(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours | None = None,
    rate: Rate = LOG_SAMPLE_RATE,
) -> DataFrame:
    """Load daily deal performance by audience. A deal is counted in full for each audience it targets."""
    return AUDIENCE_PERFORMANCE.run_from(spark, source, warehouse, hours, rate)
