from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidtally import Hours, SampleRates
from bidtally.functions import times
from bidtally.functions.payloads import (
    variant_to_decimal,
    variant_to_nonblank_string,
    parse_json_payload,
)
from bidtally.functions.registration import register_sql_functions
from tests.building import at


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on a list of strings, exposed as the ``value`` column."""

    def evaluate(column_fn, values: list[str | None]) -> list:
        df = spark.range(1).select(F.explode(F.lit(values)).alias("value"))
        return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_hours_are_sorted_distinct_and_in_utc():
    hours = Hours(["2024-04-01T04:30+02:00", at("02:59"), at("00:00")])
    assert hours == (at("00:00"), at("02:00"))
    assert hours.padded(before=1) == Hours.between(at("03-31 23:00"), at("02:00"))
    assert hours.since_midnight() == Hours.between(at("00:00"), at("02:00"))
    assert len(Hours.between_days(date(2024, 3, 31))) == 24
    assert not Hours.between(at("02:00"), at("01:00"))
    assert len(Hours([datetime.min, datetime.max]).padded(1, 1)) == 4


@given(st.sets(st.integers(0, 100)), st.integers(0, 100))
def test_hours_split_at_any_hour(offsets, split_offset):
    hours = Hours(at("00:00") + timedelta(hours=n) for n in offsets)
    hour = at("00:00") + timedelta(hours=split_offset)
    assert (*hours.through(hour), *hours.after(hour)) == hours


def test_hours_predicate_matches_non_contiguous_ranges_exactly(apply):
    hours = Hours([at("03-31 02:00"), at("03-31 04:00")])
    timestamps = [
        f"2024-03-31 {time}"
        for time in ("01:59:59.9", "02:00", "02:59:59.9", "03:00", "04:30", "05:00")
    ]
    matches = apply(
        lambda _: F.expr(hours.cover("CAST(value AS timestamp_ntz)")), timestamps
    )
    assert matches == [False, True, True, False, True, False]


def test_batch_tags_and_hours_ignore_dst_in_session_time_zone(apply):
    timestamps = [
        "2024-03-31 01:59:59",
        "2024-03-31 02:30:00",
        "2024-03-31 03:00:00",
        None,
    ]
    start = times.timestamp_literal(at("03-31 00:59"))
    tags = apply(lambda col: times.batch_tag(times.batch_tag_to_hour(col)), timestamps)
    assert tags == [
        "2024-03-31T01:00:00",
        "2024-03-31T02:00:00",
        "2024-03-31T03:00:00",
        None,
    ]
    assert apply(
        lambda col: times.hours_between(start, times.batch_tag_to_hour(col)), timestamps
    ) == [1, 2, 3, None]


def test_try_timestamp_parses_only_iso_format_and_ignores_offset(apply):
    values = [
        "2024-04-01T10:05:00.250Z",
        "2024-04-01T10:05:00+05:30",
        "2024-02-30T00:00:00",
        "2024",
        "171196",
        "",
    ]
    assert apply(times.try_timestamp, values) == [
        at("10:05:00.250"),
        at("10:05"),
        None,
        None,
        None,
        None,
    ]
    values = [
        "2024-04-01T10:05Z",
        "2024-04-01T10:05+02:00",
        "2024-04-01T1:2:3",
        "2024-04-01T10:00:00 PST",
    ]
    assert apply(times.try_timestamp, values) == [at("10:05"), at("10:05"), None, None]


def test_to_utc_uses_offset_before_dst_transition(spark):
    local_times_df = spark.sql(
        """VALUES (TIMESTAMP_NTZ '2024-03-10 02:30', 'America/New_York'),
                  (TIMESTAMP_NTZ '2024-11-03 01:30', 'America/New_York'),
                  (TIMESTAMP_NTZ '2024-04-01 00:00', 'local'), (TIMESTAMP_NTZ '2024-04-01 00:00', NULL)"""
    )
    utc_times = [
        time
        for (time,) in local_times_df.select(times.to_utc("col1", "col2")).collect()
    ]
    assert utc_times == [
        datetime(2024, 3, 10, 7, 30),
        datetime(2024, 11, 3, 5, 30),
        None,
        None,
    ]


def test_payload_must_be_single_complete_json_value(apply):
    # Synthetic JSON, intentionally malformed.
    payloads = [
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1},{"a":2}',
        '{"a":1,"a":2}',
        '[{"a":1}]',
        "",
        None,
    ]
    payloads += [
        '{"a":1},"x":1',
        '{"a":1}}] junk',
        '{"a":1},{"y":1',
        '{"a":1}]} junk',
        '{"a":1}],"x":[1',
    ]
    assert apply(lambda col: parse_json_payload(col, "struct<a: int>"), payloads) == [
        None
    ] * len(payloads)


def test_type_mismatch_in_array_element_does_not_affect_other_elements(apply):
    payload = ' {"deals": [5, null, {"id": 7}, {"ID": "x"}, {"id": "d\\u00e9"}]} '
    ids = apply(
        lambda col: parse_json_payload(col, "struct<deals: array<struct<id: string>>>")[
            "deals"
        ]["id"],
        [payload],
    )
    assert ids == [[None, None, "7", None, "dé"]]


def test_variant_string_and_decimal_conversions_respect_json_type(apply):
    values = ['" a"', '"  "', '"1.5"', "1.50000000000000001", "-1e30", "true", "null"]
    assert apply(lambda col: variant_to_nonblank_string(F.parse_json(col)), values) == [
        " a",
        None,
        "1.5",
        None,
        None,
        None,
        None,
    ]
    numbers = apply(lambda col: variant_to_decimal(F.parse_json(col)), values)
    assert numbers == [
        None,
        None,
        None,
        Decimal("1.50000000000000001"),
        -(10**17),
        None,
        None,
    ]


def test_sample_rate_applies_from_its_effective_hour():
    rates = SampleRates(10, {at("06:00"): 20, at("02:00"): 12.5})
    assert [rates.at(at(time)) for time in ("01:00", "02:00", "05:00", "06:00")] == [
        10,
        12.5,
        12.5,
        20,
    ]
    with pytest.raises(ValueError):
        SampleRates(0)


def test_registered_functions_are_callable_from_sql(spark):
    register_sql_functions(spark, SampleRates(10, {at("02:00"): 12.5}))
    row = spark.sql(
        """SELECT batch_hour(TIMESTAMP_NTZ '2024-03-31 02:30'), batch_tag(TIMESTAMP_NTZ '2024-03-31 02:30'),
                  tag_add_hours('2024-04-01T00:00:00', -1), date_add_days(DATE '2024-03-01', -1),
                  tag_add_days(DATE '2024-03-01', -1),
                  inverse_sample_rate('2024-04-01T01:00:00'), inverse_sample_rate('2024-04-01T02:00:00')"""
    ).first()
    tags = (
        "2024-03-31T02:00:00",
        "2024-03-31T23:00:00",
        date(2024, 2, 29),
        "2024-02-29T00:00:00",
    )
    assert tuple(row) == (at("03-31 02:00"), *tags, 10, 12.5)


@given(st.sets(st.integers(-60, 60)), st.sets(st.integers(-60, 60)))
def test_hours_support_set_operations(left_offsets, right_offsets):
    left, right = (
        {at("00:00") + timedelta(hours=offset) for offset in offsets}
        for offsets in (left_offsets, right_offsets)
    )
    assert list(Hours(left) | Hours(right)) == sorted(left | right)
    assert list(Hours(left) & Hours(right)) == sorted(left & right)
    assert list(Hours(left).without(right)) == sorted(left - right)
    assert Hours(left).days == sorted({hour.date() for hour in left})


def test_very_large_hour_range_stays_compact():
    hours = Hours.between(datetime.min, at("05:00")).without([at("02:00")])
    assert len(hours) > 17_000_000 and at("01:00") in hours and at("02:00") not in hours
    assert len(hours.padded(1, 1).cover("event_hour")) < 200
