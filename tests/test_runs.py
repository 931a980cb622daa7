from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from bidtally import Hours, Inputs
from bidtally.plans.load import TableLoad
from bidtally.plans.marts.daily import SEAT_EARNINGS
from bidtally.plans.runs.daily import daily_aggregates_run
from bidtally.sources import schemas
from tests.building import (
    at,
    beacon,
    bid_request,
    experiment_event,
    fact_row,
    impression_request,
    response,
)
from tests.comparing import assert_same_rows
from tests.stopping import get_table_versions

DIMENSIONS = {
    schemas.DIMENSION_MEMBERS: [
        {"dimension_name": "dsp", "member_key": "s1"},
        {"dimension_name": "country", "member_key": "US"},
    ],
    schemas.PLACEMENT_DOMAINS: [{"placement_domain_key": "pd-1", "publisher_id": 1}],
}


def make_traffic(hours: Hours) -> dict:
    """Build one sampled auction per hour, plus fact rows for the ten bids and impressions it represents."""
    amounts = {
        "exchange_gross_revenue_usd": "3",
        "publisher_earnings_usd": "2",
        "fees_usd": "1",
    }
    row_factories = {
        schemas.IMPRESSION_REQUESTS: impression_request,
        schemas.BID_REQUESTS: bid_request,
        schemas.RESPONSES: lambda request_id, hour: response(request_id, hour, ["1.5"]),
        schemas.ADSERVER_EVENTS: lambda request_id, hour: experiment_event(
            request_id, hour, a="control"
        ),
        schemas.BEACONS: lambda request_id, hour: beacon("rendered", request_id, hour),
        schemas.BID_FACT: lambda _, hour: fact_row(hour, bid_count=10),
        schemas.BEACON_FACT: lambda _, hour: fact_row(
            hour, impression_rendered_count=10, **amounts
        ),
    }
    return {
        table: [make_row(f"r{hour:%d%H}", hour) for hour in hours]
        for table, make_row in row_factories.items()
    }


def test_full_load_preserves_days_no_longer_in_input(spark, deliver, warehouse):
    inputs = Inputs.from_folder(
        spark, deliver(make_traffic(Hours([at("01:00"), at("04-02 01:00")])))
    )
    SEAT_EARNINGS.run(inputs, warehouse)
    assert (
        SEAT_EARNINGS.run(inputs.within(Hours([at("04-02 01:00")])), warehouse).count()
        == 1
    )
    assert SEAT_EARNINGS.read(warehouse).count() == 2


def test_daily_run_waits_for_complete_days_and_is_idempotent(spark, deliver, warehouse):
    input_dir = deliver(
        make_traffic(Hours.between(at("00:00"), at("04-02 22:00"))) | DIMENSIONS
    )
    report = daily_aggregates_run(spark, input_dir, warehouse.root).collect()
    assert {row.status for row in report if row.run_day == date(2024, 4, 1)} == {
        "loaded"
    }
    started_tasks = [
        row.task_name
        for row in report
        if row.run_day == date(2024, 4, 2) and row.status != "waiting"
    ]
    assert started_tasks == ["dsp_discrepancy_adjustment"]
    assert list(SEAT_EARNINGS.table(warehouse).latest().slices) == ["2024-04-01"]

    before = get_table_versions(warehouse)
    assert_same_rows(daily_aggregates_run(spark, input_dir, warehouse.root), report)
    assert {
        name
        for name, version in get_table_versions(warehouse).items()
        if version != before[name]
    } <= {"daily_run_tasks"}


def test_failed_check_blocks_downstream_seat_loads_for_that_day_only(
    spark, deliver, warehouse, monkeypatch
):
    input_dir = deliver(
        make_traffic(Hours.between(at("00:00"), at("04-02 23:00"))) | DIMENSIONS
    )
    original_read = TableLoad.read

    def read_with_missing_day(load, *args):
        return original_read(load, *args).filter(
            F.lit(load is not SEAT_EARNINGS) | (F.day("event_day") != 1)
        )

    with monkeypatch.context() as patch:
        patch.setattr(TableLoad, "read", read_with_missing_day)
        report = daily_aggregates_run(spark, input_dir, warehouse.root)
    assert_same_rows(
        report.filter("status <> 'loaded'"),
        [
            (date(2024, 4, 1), "dsp_seat_daily_earnings", "failed", 0),
            (date(2024, 4, 1), "trader_seat_retention", "blocked", 0),
            (date(2024, 4, 1), "trader_seat_retention_status", "blocked", 0),
        ],
    )
    assert (
        daily_aggregates_run(spark, input_dir, warehouse.root)
        .filter("status <> 'loaded'")
        .isEmpty()
    )
