"""Tests for request lookups in the landing tables' history. All events are synthetic test data."""

from __future__ import annotations

from bidtally import Hours, Inputs
from bidtally.plans.history import RequestScopedInputs, refresh_request_index
from bidtally.sources.schemas import ADSERVER_EVENTS, BID_REQUESTS, REQUEST_BODIES
from tests.building import adserver_event, at, bid_request
from tests.comparing import assert_same_rows

LONG_AGO = at("02-01 05:00")
YESTERDAY = at("03-31 07:00")
NOW = at("02:00")
REQUEST_INDEX_TABLE = "adserver_ingest_initial_requests"


def fraud_lookup_event(request_id, time, **overrides):
    return adserver_event("fraud-lookup", request_id, time) | overrides


def test_index_rewrites_only_changed_hours_and_finds_late_rows(
    spark, deliver, warehouse
):
    def deliver_and_look_up(*events) -> tuple[list, dict]:
        inputs = Inputs.from_folder(spark, deliver({ADSERVER_EVENTS: events}))
        events_df = RequestScopedInputs(
            inputs, Hours([NOW]), [BID_REQUESTS], warehouse
        ).read(ADSERVER_EVENTS)
        hours = [row.event_hour for row in events_df.orderBy("event_hour").collect()]
        return hours, warehouse.existing(REQUEST_INDEX_TABLE).latest().slices

    deliver({BID_REQUESTS: [bid_request("r1", NOW)]})
    hours, old_partitions = deliver_and_look_up(
        fraud_lookup_event("r1", LONG_AGO),
        fraud_lookup_event("r2", YESTERDAY),
        fraud_lookup_event("r1", NOW, event_hour=None),
    )
    assert hours == [None, LONG_AGO]
    assert deliver_and_look_up() == (hours, old_partitions)

    hours, new_partitions = deliver_and_look_up(fraud_lookup_event("r1", YESTERDAY))
    assert hours == [None, LONG_AGO, YESTERDAY]
    assert [
        hour for hour in new_partitions if new_partitions[hour] != old_partitions[hour]
    ] == [YESTERDAY.isoformat()]


def test_index_drops_trimmed_hours_and_detects_replaced_rows(spark, deliver, warehouse):
    late_event = fraud_lookup_event("r3", YESTERDAY, event_timestamp=at("03-31 07:30"))
    folder = deliver(
        {
            ADSERVER_EVENTS: [
                fraud_lookup_event("r1", LONG_AGO),
                fraud_lookup_event("r2", YESTERDAY),
                late_event,
            ]
        }
    )
    inputs = Inputs.from_folder(spark, folder)
    for id_pattern in ("r1|r2", "r3"):
        events_df = inputs.read(ADSERVER_EVENTS).filter(f"src RLIKE '{id_pattern}'")
        refresh_request_index(
            inputs.with_table(ADSERVER_EVENTS, events_df), warehouse, ADSERVER_EVENTS
        )
    assert_same_rows(
        warehouse.read(REQUEST_INDEX_TABLE).drop("time_hash"), [(YESTERDAY, "r3", 1)]
    )


def test_indexed_lookup_matches_full_scan(spark, odd_tables, warehouse):
    inputs = Inputs.from_folder(spark, odd_tables)
    hours = Hours.between(at("03-29 00:00"), at("03-31 12:00"))
    log_tables = [ADSERVER_EVENTS, REQUEST_BODIES]
    indexed, full_scan = (
        RequestScopedInputs(inputs, hours, log_tables, target)
        for target in (warehouse, None)
    )
    for table in log_tables:
        assert not full_scan.read(table).isEmpty()
        assert_same_rows(indexed.read(table), full_scan.read(table))
