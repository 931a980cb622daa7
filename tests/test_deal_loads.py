from __future__ import annotations

import logging
from datetime import date
from random import Random

import pytest

from bidtally import Hours, Inputs
from bidtally.plans.deals.cutover import deal_load_cutover_check
from bidtally.plans.deals.daily import deal_performance_daily
from bidtally.plans.deals.measures import REQUEST_MEASURES
from bidtally.sources.schemas import (
    BEACON_FACT,
    BID_FACT,
    BID_REQUESTS,
    IMPRESSION_REQUESTS,
)
from tests.building import at, bid_request, fact_row, impression_request
from tests.comparing import assert_same_rows
from tests.stopping import stopped_in_write_to

APRIL_1 = Hours.between_days(date(2024, 4, 1))


@pytest.fixture
def morning(deliver) -> str:
    """Three hours of input data.

    The bid requests for ``r2`` and ``r4`` occur an hour after their impression requests; ``r3`` has no impression request.
    """
    return deliver(
        {
            IMPRESSION_REQUESTS: [
                impression_request("r1", at("01:00")),
                impression_request("r2", at("01:00")),
                impression_request("r4", at("03-31 23:00")),
            ],
            BID_REQUESTS: [
                bid_request("r4", at("00:00"), ["d1"], "native"),
                bid_request("r1", at("01:00"), ["d1", "d1"], "native"),
                bid_request("r1", at("01:00"), ["d1", "d2"], "video"),
                bid_request("r2", at("02:00"), ["d1"], "banner"),
                bid_request(
                    "r3", at("02:00"), [], "banner", has_native_bid_request=None
                ),
            ],
            BID_FACT: [
                fact_row(at("01:00"), "d1", bid_count=2),
                fact_row(at("02:00"), "d9", bid_count=1),
            ],
        }
    )


def summary(df) -> dict:
    """Map (deal ID, whether attributes are known) to the batch tag's HH:MM, the four request counts and the bid count."""
    return {
        (row.deal_id, row.country_code == "US"): (
            row[0][11:16],
            *(row[name] for name in REQUEST_MEASURES),
            row.bid_count,
        )
        for row in df.filter("event_day = DATE '2024-04-01'").collect()
    }


EXPECTED_INCREMENTAL = {
    ("d1", True): ("01:00", 10, 10, 10, 0, 2),
    ("d1", False): ("02:00", 20, 10, 0, 10, 0),
    ("d2", True): ("01:00", 10, 0, 10, 0, 0),
    ("[no_deal_id]", False): ("02:00", 10, 0, 0, 10, 0),
    ("d9", True): ("02:00", 0, 0, 0, 0, 1),
}
EXPECTED_REBUILD = EXPECTED_INCREMENTAL | {
    ("d1", True): ("02:00", 20, 10, 10, 10, 2),
    ("d1", False): ("02:00", 10, 10, 0, 0, 0),
    ("d2", True): ("02:00", 10, 0, 10, 0, 0),
}


def test_daily_load_lookback_includes_previous_day(spark, morning):
    assert summary(deal_performance_daily(spark, morning, hours=APRIL_1)) == {
        ("d1", True): ("", 30, 20, 10, 10, 2),
        ("d2", True): ("", 10, 0, 10, 0, 0),
        ("[no_deal_id]", False): ("", 10, 0, 0, 10, 0),
        ("d9", True): ("", 0, 0, 0, 0, 1),
    }


def test_daily_load_atomically_overwrites_only_target_day(
    spark, morning, deliver, warehouse
):
    deliver({BID_FACT: [fact_row(at("04-02 01:00"), bid_count=1)]})
    loaded_rows = deal_performance_daily(spark, morning, warehouse.root).collect()
    empty_inputs = Inputs.from_folder(spark, morning).within(Hours())
    with stopped_in_write_to("deal_performance_daily"):
        deal_performance_daily(spark, morning, warehouse.root, APRIL_1, rate=99)
    assert_same_rows(warehouse.read("deal_performance_daily"), loaded_rows)
    remaining_df = deal_performance_daily(spark, empty_inputs, warehouse.root, APRIL_1)
    assert [row.etl_batch_tag for row in remaining_df.collect()] == ["2024-04-02"]


def test_cutover_check_reports_differences_from_narrower_lookup_window(
    spark, morning, warehouse
):
    deal_performance_daily(spark, morning, warehouse.root)
    diff_df = deal_load_cutover_check(spark, morning, warehouse.root)
    actual_df = diff_df.select("deal_id", "country_code", *diff_df.columns[-3:])
    assert_same_rows(
        actual_df,
        [
            ("d1", "US", "changed", 30, 10),
            ("d1", "unknown_country", "hourly_only", None, 20),
        ],
    )
    assert warehouse.existing("deal_performance_daily").latest().number == 1
    totals = warehouse.read("sandbox/cutover_day_totals").first()
    assert (totals.daily_bid_request_count, totals.hourly_bid_request_count) == (50, 50)
