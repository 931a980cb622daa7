"""Tests that reports with a SQL equivalent match that query over the full tables."""

from __future__ import annotations

import pytest

from bidtally.llm.queries import contamination_report, repeated_substring_report
from bidtally.llm.sql import CONTAMINATION_REPORT_SQL, REPEATED_SUBSTRING_REPORT_SQL
from tests.comparing import assert_matches_sql

SQL_BY_REPORT = {
    contamination_report: CONTAMINATION_REPORT_SQL,
    repeated_substring_report: REPEATED_SUBSTRING_REPORT_SQL,
}


@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_report_matches_reference_sql(spark, sample_tables, report):
    assert_matches_sql(
        report(spark, sample_tables), sample_tables, SQL_BY_REPORT[report]
    )
