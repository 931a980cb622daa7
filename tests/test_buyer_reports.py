from __future__ import annotations

from datetime import date

from bidtally.plans.buyer_reports.lines import (
    get_current_line_table,
    dsp_report_conform,
    dsp_report_upsert,
)
from bidtally.plans.buyer_reports.sql import (
    DSP_REPORT_CONFORM_SQL,
    DSP_REPORT_UPSERT_SQL,
)
from bidtally.sources.schemas import REPORT_LINES
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import stopped_in_write_to


def make_report_line(line_id: int, revision: int, day: int = 1, **overrides) -> dict:
    return {
        "report_line_id": line_id,
        "revision": revision,
        "report_day": date(2024, 4, day),
        **overrides,
    }


def test_upsert_updates_withdraws_or_restores_only_on_higher_revision(
    spark, deliver, warehouse
):
    first_batch = [
        make_report_line(1, 2),
        make_report_line(2, 2, is_withdrawn=True),
        make_report_line(3, 2, is_withdrawn=True),
        make_report_line(4, 1),
        make_report_line(5, 1, day=9),
    ]
    dsp_report_upsert(spark, deliver({REPORT_LINES: first_batch}), warehouse.root)
    unchanged_partition = (
        get_current_line_table(warehouse).latest().slices["2024-04-09"]
    )

    second_batch = [
        make_report_line(1, 3, day=2),
        make_report_line(2, 1, day=3),
        make_report_line(3, 3),
        make_report_line(4, 2, is_withdrawn=True),
    ]
    active_df = dsp_report_upsert(
        spark, deliver({REPORT_LINES: second_batch}), warehouse.root
    )
    assert_same_rows(
        active_df.selectExpr("report_line_id", "revision", "day(report_day)"),
        [(1, 3, 2), (3, 3, 1), (5, 1, 9)],
    )
    assert (
        get_current_line_table(warehouse).latest().slices["2024-04-09"]
        == unchanged_partition
    )


def test_upsert_resumes_after_failure_and_is_idempotent(spark, odd_tables, warehouse):
    with stopped_in_write_to("dsp_report_current", after=2):
        dsp_report_upsert(spark, odd_tables, warehouse.root)
    assert_matches_sql(
        dsp_report_upsert(spark, odd_tables, warehouse.root),
        odd_tables,
        DSP_REPORT_UPSERT_SQL,
    )
    final_version = get_current_line_table(warehouse).latest()
    dsp_report_upsert(spark, odd_tables, warehouse.root)
    assert get_current_line_table(warehouse).latest() == final_version


def test_conform_retry_after_failure_appends_no_duplicates(
    spark, odd_tables, warehouse
):
    with stopped_in_write_to("dsp_report_rejected"):
        dsp_report_conform(spark, odd_tables, warehouse.root)
    assert_matches_sql(
        dsp_report_conform(spark, odd_tables, warehouse.root),
        odd_tables,
        DSP_REPORT_CONFORM_SQL,
    )
    quarantined_df = warehouse.read("dsp_report_rejected").filter(
        "reject_reason = 'bad_spend'"
    )
    assert "1,204.50" in {row.reported_spend for row in quarantined_df.collect()}
