from __future__ import annotations

import json
from datetime import date

import pytest

from bidtally import Hours
from bidtally.operators.checks import CheckFailed
from bidtally.plans.quality.gate import EXAMPLES_PER_CHECK, pass_quality_gate
from bidtally.sources.schemas import (
    BEACON_FACT,
    BID_FACT,
    BID_REQUESTS,
    IMPRESSION_REQUESTS,
)
from tests.building import at, bid_request, fact_row, impression_request
from tests.comparing import assert_same_rows

DAY = date(2024, 4, 1)
TWO_REQUESTS_PER_HOUR = [
    impression_request("r1", hour) for hour in Hours.between_days(DAY)
] * 2
REQUESTS_WITHOUT_HOUR = [
    impression_request("r1", at("00:00"), impression_request_hour=None)
] * 2


def test_quality_gate_writes_report_before_raising_on_fatal_check(
    spark, deliver, warehouse
):
    placeholders = {
        "country_code": "unknown_country",
        "placement_domain_key": "[unknown_placement_domain]",
    }
    input_dir = deliver({BID_FACT: [fact_row(at("01:00"), **placeholders)] * 9})
    with pytest.raises(CheckFailed):
        pass_quality_gate(spark, input_dir, warehouse.root, Hours([at("01:00")]))
    failed_checks = warehouse.read("quality_gate_report").filter("NOT passed")
    assert_same_rows(failed_checks, [(at("01:00"), "dsp", "fatal", 9, False, False)])
    examples = warehouse.read("quality_gate_examples").collect()
    assert [json.loads(example.fact_row)["source_id"] for example in examples] == [
        "s1"
    ] * EXAMPLES_PER_CHECK


def test_warnings_do_not_fail_quality_gate(spark, deliver, warehouse):
    input_dir = deliver(
        {BEACON_FACT: [fact_row(at("01:00"))], BID_FACT: [fact_row(at("02:00"))]}
    )
    (warning,) = pass_quality_gate(
        spark, input_dir, warehouse.root, Hours([at("01:00")])
    )
    assert json.loads(warning.example)["check_name"] == "fees"
