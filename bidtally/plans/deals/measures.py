"""Compute the measures of the deal aggregate for any grouping of hours into windows.

A *window* is a range of hours computed together: one new hour, a day to date, or a whole day. It affects the result
because a bid request gets its attributes only from impression requests in the same window. All windows of a run are
processed in one query plan, with the window as an additional join key.

For each key, every distinct (hour, request id) pair counts as one sampled request, and once for each format offered
by any of its rows. The other measures are summed from the bid and beacon fact tables. Measures are zero-filled for
keys missing from any of the three sources.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtally.functions.sampling import LOG_SAMPLE_RATE, Rate, SampleRates
from bidtally.functions.times import add_hours, batch_tag
from bidtally.hours import Hours
from bidtally.operators.aggregates import union_by_name
from bidtally.operators.conform import conform
from bidtally.operators.joins import salted_join
from bidtally.operators.merges import BATCH_TAG_COLUMN
from bidtally.plans.logs import (
    ATTRIBUTES,
    NO_DEAL_ID,
    REQUEST_ID,
    UNKNOWN_PLACEHOLDERS,
    extract_deal_ids,
    sum_by_attributes,
)
from bidtally.sources.inputs import Inputs
from bidtally.sources.schemas import (
    BEACON_FACT,
    BID_FACT,
    BID_REQUESTS,
    IMPRESSION_REQUESTS,
)
from bidtally.sources.tables import Table, Warehouse

DEAL_KEY = ("event_day", "source_id", "deal_id", *ATTRIBUTES)

FORMAT_COUNTS = {
    "has_native_bid_request": "native_bid_request_count",
    "has_video_bid_request": "video_bid_request_count",
    "has_banner_bid_request": "banner_bid_request_count",
}
REQUEST_MEASURES = ("bid_request_count", *FORMAT_COUNTS.values())
BID_MEASURES = ("bid_count", "bid_amount_usd")
BEACON_MEASURES = (
    "impression_rendered_count",
    "server_impression_count",
    "exchange_gross_revenue_usd",
)
MEASURES = (*REQUEST_MEASURES, *BID_MEASURES, *BEACON_MEASURES)

DEAL_SCHEMA = """
    etl_batch_tag string NOT NULL,
    event_day date NOT NULL,
    source_id string NOT NULL,
    deal_id string NOT NULL,
    placement_domain_key string NOT NULL,
    country_code string,
    user_agent_device_category string,
    user_agent_browser string,
    bid_request_count bigint NOT NULL,
    native_bid_request_count bigint NOT NULL,
    video_bid_request_count bigint NOT NULL,
    banner_bid_request_count bigint NOT NULL,
    bid_count bigint NOT NULL,
    bid_amount_usd decimal(20,10) NOT NULL,
    impression_rendered_count bigint NOT NULL,
    server_impression_count bigint NOT NULL,
    exchange_gross_revenue_usd decimal(16,5) NOT NULL
"""

OFFER_KEY = ("event_hour", "event_day", REQUEST_ID, "source_id", "deal_id")

# Maps an hour to the hour that identifies its window, which determines the window's batch tag and sample rate.
WindowAssigner = Callable[[Column], Column]


def get_deal_table(warehouse: Warehouse, name: str = "deal_performance") -> Table:
    """Return a table with the deal aggregate's schema, partitioned by day and sorted for better shuffle compression."""
    return warehouse.table(
        name, "event_day", DEAL_SCHEMA, ATTRIBUTES, rebalance=False, is_fine=True
    )


def explode_deal_offers(
    bid_requests: DataFrame, default_deal_id: str | None = NO_DEAL_ID
) -> DataFrame:
    """Explode bid requests into one row per listed deal, keeping the format flags.

    Requests without deals (open auction) and listed deals without an id get ``default_deal_id``.
    """
    exploded = bid_requests.withColumn("listed_id", F.explode_outer(extract_deal_ids()))
    return exploded.withColumn(
        "deal_id", F.coalesce("listed_id", F.lit(default_deal_id))
    ).selectExpr(
        "bid_request_hour AS event_hour",
        "bid_request_day AS event_day",
        REQUEST_ID,
        "endpoint_source_id AS source_id",
        "deal_id",
        *FORMAT_COUNTS,
    )


def own_hour(hour: Column) -> Column:
    """Assign each hour to its own window, as forward runs do."""
    return hour


def compute_deal_measures(
    inputs: Inputs,
    hours: Hours | None,
    assign_window: WindowAssigner,
    rate: Rate = LOG_SAMPLE_RATE,
    lookback_hours: int = 0,
) -> DataFrame:
    """Compute the deal aggregate for ``hours``, tagging each row with the last window in which it has data.

    ``lookback_hours`` extends the impression request lookup by that many hours before each window. Evaluating the
    result fails if any row violates the schema.
    """
    return combine_with_facts(
        compute_request_counts_from_log(
            inputs, hours, assign_window, rate, lookback_hours
        ),
        inputs,
        hours,
        assign_window,
    )


def compute_request_counts_from_log(
    inputs: Inputs,
    hours: Hours | None,
    assign_window: WindowAssigner,
    rate: Rate,
    lookback_hours: int = 0,
) -> DataFrame:
    """Run ``compute_request_counts`` on the given hours of the bid-request log."""
    bid_requests = inputs.read_by_day(BID_REQUESTS, hours)
    request_keys = bid_requests.selectExpr(REQUEST_ID, "bid_request_hour AS event_hour")
    return compute_request_counts(
        explode_deal_offers(bid_requests),
        inputs,
        hours,
        assign_window,
        rate,
        lookback_hours,
        request_keys,
    )


def compute_request_counts(
    offers: DataFrame,
    inputs: Inputs,
    hours: Hours | None,
    assign_window: WindowAssigner,
    rate: Rate,
    lookback_hours: int = 0,
    request_keys: DataFrame | None = None,
) -> DataFrame:
    """Compute request measures from the output of ``explode_deal_offers``, to be summed by key or ``window_hour``.

    ``request_keys`` holds the request ids and hours of the source log rows, to detect hot keys without parsing deals.
    """
    window = assign_window(F.col("event_hour"))
    # Aggregating before the join reduces a hot request id to one row per window, buyer and deal.
    enriched = salted_join(
        offers.withColumn("window_hour", window),
        _get_attributes_by_window(inputs, hours, assign_window, lookback_hours),
        [REQUEST_ID, "window_hour"],
        "left",
        hot_in=(offers if request_keys is None else request_keys).withColumn(
            "window_hour", window
        ),
        spread_by=["source_id", "deal_id"],
        combine=_count_sampled_offers,
    )
    return _scale_sampled_counts(
        enriched.fillna(UNKNOWN_PLACEHOLDERS), SampleRates.of(rate)
    )


def combine_with_facts(
    counts: DataFrame,
    inputs: Inputs,
    hours: Hours | None,
    assign_window: WindowAssigner,
) -> DataFrame:
    """Build the deal aggregate from the output of ``compute_request_counts`` and the bid and beacon facts."""
    window = assign_window(F.col("event_hour"))
    facts = [
        inputs.read_by_day(table, hours)
        .withColumn("window_hour", window)
        .selectExpr(*DEAL_KEY, "window_hour", *measures)
        for table, measures in (
            (BID_FACT, BID_MEASURES),
            (BEACON_FACT, BEACON_MEASURES),
        )
    ]
    totals = sum_by_attributes(
        union_by_name([counts, *facts]),
        DEAL_KEY,
        MEASURES,
        F.expr("max(window_hour) AS window_hour"),
    )
    return conform(
        totals.withColumn(BATCH_TAG_COLUMN, batch_tag("window_hour")), DEAL_SCHEMA
    )


def _count_sampled_offers(offers: DataFrame) -> DataFrame:
    """Count the distinct hours with an offer per window, day, request id, buyer and deal, overall and by format.

    A day's hours are encoded as a bitmask, so a single aggregation both deduplicates and counts them.
    """
    conditions = ("true", *FORMAT_COUNTS)
    count_exprs = (
        F.expr(f"bigint(bit_count(bit_or(IF({is_offered}, hour_bit, 0)))) AS {name}")
        for is_offered, name in zip(conditions, REQUEST_MEASURES)
    )
    with_hour_bit = offers.withColumn(
        "hour_bit", F.expr("shiftleft(1, hour(event_hour))")
    )
    return with_hour_bit.groupBy(
        "window_hour", "event_day", REQUEST_ID, "source_id", "deal_id", "salt"
    ).agg(*count_exprs)


def _get_attributes_by_window(
    inputs: Inputs,
    hours: Hours | None,
    assign_window: WindowAssigner,
    lookback_hours: int,
) -> DataFrame:
    """Return each request's distinct attributes for every window that covers it. Conflicting rows are all kept."""
    hour = F.col("impression_request_hour")
    windows = F.array(
        assign_window(hour),
        *(
            assign_window(add_hours(hour, offset + 1))
            for offset in range(lookback_hours)
        ),
    )
    return (
        inputs.read(IMPRESSION_REQUESTS, hours and hours.padded(before=lookback_hours))
        .dropna(subset=[REQUEST_ID, "impression_request_hour"])
        .select(
            REQUEST_ID,
            F.explode(F.array_distinct(windows)).alias("window_hour"),
            *ATTRIBUTES,
        )
        .fillna(UNKNOWN_PLACEHOLDERS)
        .distinct()
    )


def _scale_sampled_counts(requests: DataFrame, rates: SampleRates) -> DataFrame:
    """Scale sampled request counts up to total traffic using each window's sample rate."""
    counts = requests.select(*DEAL_KEY, "window_hour", *REQUEST_MEASURES)
    if not rates.are_whole:
        # Fractional rates require rounding once per key and window, which needs a shuffle that integer rates can skip.
        counts = sum_by_attributes(counts, [*DEAL_KEY, "window_hour"], REQUEST_MEASURES)
    return counts.withColumns(
        {name: rates.scale(name, "window_hour") for name in REQUEST_MEASURES}
    )
