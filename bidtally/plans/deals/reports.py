"""Deal performance reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.functions.numbers import safe_divide
from bidtally.functions.payloads import variant_to_decimal, parse_json_payload
from bidtally.functions.sampling import (
    LOG_SAMPLE_RATE,
    Rate,
    SampleRates,
    round_weighted_count,
)
from bidtally.hours import Hours
from bidtally.operators.aggregates import align_facts, sum_measures, top_n_per_group
from bidtally.plans.deals.measures import (
    BEACON_MEASURES,
    BID_MEASURES,
    OFFER_KEY,
    explode_deal_offers,
)
from bidtally.plans.logs import (
    NO_DEAL_ID,
    REQUEST_ID,
    explode_bids,
    read_distinct_responses,
)
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import BEACON_FACT, BID_FACT, BID_REQUESTS

REVENUE = "exchange_gross_revenue_usd"
BUYER_DEAL_KEY = ["source_id", "deal_id"]


def get_offered_requests(
    bid_requests: DataFrame, default_deal_id: str | None, rates: SampleRates
) -> DataFrame:
    """Return the distinct requests per hour, buyer and deal, with their sampling weight as ``bid_request_count``.

    Requests without a deal are assigned ``default_deal_id``, or dropped if it is ``None``.
    """
    offers = (
        explode_deal_offers(bid_requests, default_deal_id)
        .dropna(subset="deal_id")
        .select(*OFFER_KEY)
        .distinct()
    )
    return offers.selectExpr("*", f"{rates.weight('event_hour')} AS bid_request_count")


def compute_deal_totals(
    inputs: Inputs,
    keys: Sequence[str],
    default_deal_id: str | None,
    hours: Hours | None = None,
) -> DataFrame:
    """Sum requests, bids, impressions and revenue by day, buyer or deal. These keys need no attribute lookup join."""
    requests = get_offered_requests(
        inputs.read_by_day(BID_REQUESTS, hours), default_deal_id, inputs.rates
    )
    bids = inputs.read_by_day(BID_FACT, hours).select(*keys, *BID_MEASURES)
    impressions = inputs.read_by_day(BEACON_FACT, hours).select(*keys, *BEACON_MEASURES)
    totals = align_facts(
        [requests.select(*keys, "bid_request_count"), bids, impressions], keys
    )
    return totals.withColumn(
        "bid_request_count", round_weighted_count("bid_request_count")
    )


def deal_funnel_rates(
    spark: SparkSession, source: Source, rate: Rate = LOG_SAMPLE_RATE
) -> DataFrame:
    """Compute bid rate, win rate, render rate and eCPM (revenue per thousand impressions) per buyer and deal."""
    return compute_deal_totals(
        Inputs.of(spark, source).sampled_at(rate), BUYER_DEAL_KEY, NO_DEAL_ID
    ).select(
        *BUYER_DEAL_KEY,
        "bid_request_count",
        "bid_count",
        "server_impression_count",
        "impression_rendered_count",
        REVENUE,
        safe_divide("bid_count", "bid_request_count").alias("bid_rate"),
        safe_divide("server_impression_count", "bid_count").alias("win_rate"),
        safe_divide("impression_rendered_count", "server_impression_count").alias(
            "render_rate"
        ),
        safe_divide(f"1000 * {REVENUE}", "impression_rendered_count").alias("ecpm_usd"),
    )


def top_deals_per_dsp(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Return each buyer's top deals by revenue per day, with their share of the buyer's deal revenue for that day."""
    buyer_day_key = ["event_day", "source_id"]
    fact = (
        Inputs.of(spark, source)
        .read(BEACON_FACT)
        .filter(F.col("deal_id") != NO_DEAL_ID)
        .dropna(subset=buyer_day_key)
    )
    deal_revenue = sum_measures(fact, [*buyer_day_key, "deal_id"], [REVENUE])
    buyer_revenue = deal_revenue.groupBy(*buyer_day_key).agg(
        F.sum(REVENUE).alias("buyer_revenue")
    )
    return (
        top_n_per_group(
            deal_revenue,
            buyer_day_key,
            [F.desc(REVENUE), "deal_id"],
            count,
            "deal_rank",
        )
        .join(buyer_revenue, buyer_day_key)
        .select(
            *buyer_day_key,
            "deal_rank",
            "deal_id",
            REVENUE,
            safe_divide(REVENUE, "buyer_revenue").alias("revenue_share"),
        )
    )


def idle_deals(
    spark: SparkSession,
    source: Source,
    recent_days: int = 3,
    rate: Rate = LOG_SAMPLE_RATE,
) -> DataFrame:
    """Return deals offered to a buyer in the log's last ``recent_days`` days with no bids from it in that period."""
    inputs = Inputs.of(spark, source).sampled_at(rate)
    cutoff_day = F.lit(
        inputs.read(BID_REQUESTS)
        .agg(F.date_sub(F.max("bid_request_day"), recent_days - 1))
        .first()[0]
    )
    recent_requests = inputs.read(BID_REQUESTS).filter(
        F.col("bid_request_day") >= cutoff_day
    )
    offered_deals = (
        get_offered_requests(recent_requests, None, inputs.rates)
        .groupBy(*BUYER_DEAL_KEY)
        .agg(
            round_weighted_count("sum(bid_request_count)").alias("recent_request_count")
        )
    )
    last_bids = (
        inputs.read(BID_FACT)
        .filter("bid_count > 0")
        .groupBy(*BUYER_DEAL_KEY)
        .agg(F.max("event_day").alias("last_bid_day"))
    )
    is_idle = F.col("last_bid_day").isNull() | (F.col("last_bid_day") < cutoff_day)
    return offered_deals.join(last_bids, BUYER_DEAL_KEY, "left").filter(is_idle)


def deal_bid_compliance(spark: SparkSession, source: Source) -> DataFrame:
    """Count each buyer's deal bids by whether the deal was offered in that request and its floor was met.

    A bid's outcome is the first match among ``no_request``, ``not_offered``, ``no_price``, ``below_floor`` and
    ``ok``. If a deal was offered with several floors, the lowest is used.
    """
    inputs = Inputs.of(spark, source)
    request_key = [REQUEST_ID, "source_id"]
    offer_key = [REQUEST_ID, *BUYER_DEAL_KEY]
    requests = inputs.read(BID_REQUESTS).withColumnRenamed(
        "endpoint_source_id", "source_id"
    )
    deals = parse_json_payload(
        "imp_pmp_json", "struct<deals: array<struct<id: string, bidfloor: variant>>>"
    )["deals"]
    floors = (
        requests.select(*request_key, F.inline(deals).alias("deal_id", "bidfloor"))
        .groupBy(*offer_key)
        .agg(
            F.min(variant_to_decimal(F.col("bidfloor"))).alias("floor"),
            F.lit(True).alias("is_offered"),
        )
    )
    distinct_requests = requests.select(
        *request_key, F.lit(True).alias("is_asked")
    ).distinct()
    bids = explode_bids(read_distinct_responses(inputs)).dropna(subset="deal_id")
    bids_by_price = bids.groupBy(*offer_key, "price_cpm_usd").agg(
        F.count("*").alias("bid_count")
    )
    outcome_expr = F.expr(
        """CASE WHEN is_offered IS NULL THEN 'not_offered' WHEN price_cpm_usd IS NULL THEN 'no_price'
                WHEN price_cpm_usd < floor THEN 'below_floor' ELSE 'ok' END"""
    )
    classified_bids = bids_by_price.join(floors, offer_key, "left").withColumn(
        "outcome", outcome_expr
    )
    outcomes = sum_measures(
        classified_bids, [*offer_key, "outcome"], ["bid_count"]
    ).join(distinct_requests, request_key, "left")
    outcomes = outcomes.withColumn(
        "outcome", F.expr("IF(is_asked, outcome, 'no_request')")
    )
    return sum_measures(outcomes, [*BUYER_DEAL_KEY, "outcome"], ["bid_count"])
