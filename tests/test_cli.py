from __future__ import annotations

import shlex

import pytest

from bidtally.cli import EXIT_CHECK_FAILED, EXIT_NOT_READY, build_parser, main
from bidtally.sources.inputs import create_access_views
from bidtally.sources.schemas import BID_FACT, BID_REQUESTS, IMPRESSION_REQUESTS
from tests.building import at, bid_request, fact_row, impression_request
from tests.comparing import assert_same_rows


@pytest.fixture
def folder(deliver) -> str:
    return deliver(
        {
            IMPRESSION_REQUESTS: [impression_request("r1", at("01:00"))],
            BID_REQUESTS: [
                bid_request("r1", at("02:00")),
                bid_request("r1", at("05:00")),
            ],
            BID_FACT: [fact_row(at("02:00"))],
        }
    )


@pytest.fixture
def run(spark):
    return lambda command: main(shlex.split(command), spark)


def test_load_applies_hours_and_rate_options(run, folder, warehouse):
    options = "--hours 2024-04-01T02..2024-04-01T05 --rate 10,2024-04-01T05=12.5"
    assert (
        run(
            f"deal_performance_hourly --folder {folder} --warehouse {warehouse.root} {options}"
        )
        == 0
    )
    assert (
        warehouse.read("deal_performance").groupBy().sum("bid_request_count").first()[0]
        == 23
    )


def test_single_hour_load_joins_weeks_old_impression_request(
    run, folder, deliver, warehouse
):
    deliver({BID_REQUESTS: [bid_request("r1", at("05-20 05:00"))]})
    run(
        f"bid_request_fact_load --folder {folder} --warehouse {warehouse.root} --hours 2024-05-20T05"
    )
    countries_df = warehouse.read("bid_request_fact").select(
        "event_hour", "country_code"
    )
    assert_same_rows(countries_df, [(at("05-20 05:00"), "US")])


def test_work_table_overwrite_requires_explicit_hours():
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            shlex.split("deal_performance_window --folder anywhere --warehouse w")
        )


def test_report_reads_namespace_and_writes_parquet(spark, run, folder, tmp_path):
    create_access_views(spark, folder, "production", [BID_FACT])
    assert (
        run(
            f"preview_distinct_values --namespace production --count 1 --output {tmp_path}/preview"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 7


def test_stream_runs_until_all_files_are_consumed(run, folder, warehouse):
    assert (
        run(
            f"stream_hourly_counts --folder {folder} --warehouse {warehouse.root} --files-per-delivery 1"
        )
        == 0
    )
    assert_same_rows(
        warehouse.read("hourly_request_counts"), [(at("01:00"), at("02:00"), 1)]
    )


def test_exit_codes_distinguish_not_ready_from_check_failed(run, folder, warehouse):
    assert (
        run(
            f"is_day_ready --folder {folder} --table bid_fact --day 2024-04-01 --threshold 1"
        )
        == EXIT_NOT_READY
    )
    sensor_command = f"is_loaded_day_ready --warehouse {warehouse.root} --day 2024-04-01 --threshold 1"
    assert run(f"{sensor_command} --table-name bid_request_fact") == EXIT_NOT_READY
    assert (
        run(
            f"pass_quality_gate --folder {folder} --warehouse {warehouse.root} --hours 2024-04-01"
        )
        == EXIT_CHECK_FAILED
    )


@pytest.mark.parametrize(
    ("hour", "code"), [("02", EXIT_CHECK_FAILED), ("03", EXIT_NOT_READY)]
)
def test_run_with_blocked_hour_exits_nonzero(run, folder, warehouse, hour, code):
    command = f"hourly_aggregates_run --folder {folder} --warehouse {warehouse.root} --hours 2024-04-01T{hour}"
    assert run(command) == code


@pytest.mark.parametrize(
    "options",
    ["", "--warehouse w --rate ten", "--warehouse w --hours 2024-04-02..2024-04-01"],
)
def test_rejects_missing_or_invalid_options(options):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            shlex.split(f"deal_performance_hourly --folder anywhere {options}")
        )
