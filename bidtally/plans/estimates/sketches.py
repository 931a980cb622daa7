"""Deal reach, price quantiles and heavy-hitter deals, computed from mergeable sketches and partial aggregates."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.hours import Hours
from bidtally.plans.deals.measures import explode_deal_offers
from bidtally.plans.load import DAILY, TableLoad
from bidtally.plans.logs import (
    OPTED_OUT_UID,
    REQUEST_ID,
    explode_bids,
    read_distinct_responses,
    extract_deal_ids,
)
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import BID_REQUESTS, IMPRESSION_REQUESTS
from bidtally.sources.tables import Warehouse

# 2^14 HyperLogLog registers, for a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _build_reach_sketches(inputs: Inputs, hours: Hours | None) -> DataFrame:
    """Build a HyperLogLog sketch of users per deal and day.

    Users are sketched per request before the join, so a hot request id cannot fan out into users x deals rows.
    """
    impression_requests = inputs.read(IMPRESSION_REQUESTS).filter(
        F.col("uid") != OPTED_OUT_UID
    )
    # Hash the uid so that empty strings are counted; the sketch would otherwise skip them.
    request_sketches = impression_requests.groupBy(REQUEST_ID).agg(
        F.hll_sketch_agg(F.xxhash64("uid"), REGISTER_BITS).alias("users")
    )
    offers = (
        explode_deal_offers(inputs.read(BID_REQUESTS, hours), None)
        .select("deal_id", "event_day", REQUEST_ID)
        .dropna()
        .distinct()
    )
    return (
        offers.join(request_sketches, REQUEST_ID)
        .groupBy("deal_id", "event_day")
        .agg(F.hll_union_agg("users").alias("users"))
    )


REACH_SKETCHES = TableLoad(
    "deal_reach_sketches", DAILY, _build_reach_sketches, requests_from=BID_REQUESTS
)


def deal_reach(warehouse: Warehouse, days: Iterable[date] | None = None) -> DataFrame:
    """Estimate distinct users per deal over the given days, using only the stored sketches."""
    sketches = REACH_SKETCHES.table(warehouse).read(days)
    return sketches.groupBy("deal_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("user_count")
    )


def approx_deal_reach(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours | None = None,
) -> DataFrame:
    """Store a daily sketch of the users each deal was offered for, and estimate the distinct user counts.

    The result has one row per deal and day, plus a rollup row per deal with a null day that covers all those days.
    """
    target_warehouse = Warehouse(spark, warehouse)
    sketches = REACH_SKETCHES.run(Inputs.of(spark, source), target_warehouse, hours)
    daily_reach = sketches.select(
        "deal_id", "event_day", F.hll_sketch_estimate("users").alias("user_count")
    )
    return daily_reach.unionByName(
        deal_reach(target_warehouse, REACH_SKETCHES.slices(hours)),
        allowMissingColumns=True,
    )


def approx_bid_price_quantiles(
    spark: SparkSession, source: Source, hours: Hours | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of positive bid prices per buyer and day."""
    responses = read_distinct_responses(Inputs.of(spark, source), hours).dropna(
        subset="event_timestamp"
    )
    return (
        explode_bids(responses)
        .filter("price_cpm_usd > 0")
        .groupBy(F.to_date("event_timestamp").alias("event_day"), "source_id")
        .agg(
            F.count("*").alias("bid_count"),
            F.percentile_approx(
                "price_cpm_usd", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("prices"),
        )
        .selectExpr(
            "event_day",
            "source_id",
            "bid_count",
            "prices[0] AS p50",
            "prices[1] AS p90",
            "prices[2] AS p99",
        )
    )


def approx_heavy_deals(
    spark: SparkSession,
    source: Source,
    hours: Hours | None = None,
    min_share: float = 0.005,
) -> DataFrame:
    """Return the deals that account for at least ``min_share`` of a day's deal listings in bid requests.

    The counts are exact. Map-side aggregation per deal keeps the shuffle about as small as a frequent-items sketch
    would and, unlike a sketch, avoids merging a whole day in a single task.
    """
    requests = Inputs.of(spark, source).read(BID_REQUESTS, hours)
    listings = requests.select(
        F.col("bid_request_day").alias("event_day"),
        F.explode(F.array_distinct(extract_deal_ids())).alias("deal_id"),
    )
    deal_counts = (
        listings.dropna()
        .groupBy("event_day", "deal_id")
        .agg(F.count("*").alias("listing_count"))
    )
    daily_totals = deal_counts.groupBy("event_day").agg(
        F.sum("listing_count").alias("day_listing_count")
    )
    return deal_counts.join(daily_totals, "event_day").filter(
        f"listing_count >= {min_share:f} * day_listing_count"
    )
