"""Data-quality checks. A check is a query for violations, and passes when it returns no rows."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtally.operators.aggregates import union_by_name

FATAL = "fatal"
WARNING = "warning"

# Holds any count or amount, and leaves a digit so that differences stay exact.
TOTAL_TYPE = "decimal(37,10)"

log = logging.getLogger(__name__)


class CheckFailed(Exception):
    """A fatal check found violations."""


@dataclass(frozen=True)
class Check:
    """A named query for violations. Those of a fatal check stop what follows; warnings are only reported."""

    name: str
    severity: str
    violations: DataFrame


@dataclass(frozen=True)
class CheckResult:
    """The violations of one check in one hour or day, with one of them as JSON."""

    check: str
    severity: str
    period: date | None
    count: int
    example: str

    def __str__(self) -> str:
        return f"{self.check} has {self.count} violation(s) in {self.period}, such as {self.example}"


def run_checks(checks: Iterable[Check], period: str) -> list[CheckResult]:
    """Evaluate checks in one action, log what they find per hour or day in the column ``period``, and return it."""
    summaries = union_by_name(
        check.violations.groupBy(period)
        .agg(
            F.count("*").alias("count"),
            F.min(F.to_json(F.struct("*"))).alias("example"),
        )
        .select(
            F.lit(check.name).alias("check"),
            F.lit(check.severity).alias("severity"),
            period,
            "count",
            "example",
        )
        for check in checks
    )
    findings = [CheckResult(*summary) for summary in summaries.collect()]
    for finding in findings:
        log.log(
            logging.ERROR if finding.severity == FATAL else logging.WARNING,
            "%s",
            finding,
        )
    return findings


def enforce_checks(checks: Iterable[Check], period: str) -> list[CheckResult]:
    """Run checks, fail if a fatal one has violations, and otherwise return the warnings."""
    findings = run_checks(checks, period)
    if fatal := [finding for finding in findings if finding.severity == FATAL]:
        raise CheckFailed("; ".join(map(str, fatal)))
    return findings


def key_violations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that occur more than once or hold a null."""
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(f"row_count > 1 OR {has_null}")
    )


def find_rule_violations(
    rows: DataFrame, faults: Mapping[str, str], name: str = "rule_name"
) -> DataFrame:
    """Each row once per rule that it breaks. ``faults`` maps a rule to the SQL condition that breaks it."""
    broken = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in faults.items()
    )
    breaks_any = " OR ".join(f"({condition})" for condition in faults.values())
    return (
        rows.filter(breaks_any)
        .selectExpr("*", f"explode(array({broken})) AS {name}")
        .dropna(subset=name)
    )


def reconcile_totals(
    source: DataFrame,
    output: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    tolerance: float = 0,
) -> DataFrame:
    """The keys and measures whose totals differ between a source and an output; a side without the key has 0.

    A difference counts if it is more than ``tolerance`` times the larger of the two totals in magnitude.
    """
    sides = {"source": source, "output": output}
    rows = union_by_name(
        frame.selectExpr(*keys, *(f"{name} AS {side}_{name}" for name in measures))
        for side, frame in sides.items()
    )

    def total(side: str, name: str) -> str:
        return f"CAST(coalesce(sum({side}_{name}), 0) AS {TOTAL_TYPE}) AS {side}_total"

    pairs = ", ".join(
        f"struct('{name}' AS measure, {total('source', name)}, {total('output', name)})"
        for name in measures
    )
    allowed = (
        f"{tolerance} * greatest(abs(source_total), abs(output_total))"
        if tolerance
        else "0"
    )
    return (
        rows.groupBy(*keys)
        .agg(F.expr(f"array({pairs}) AS totals"))
        .selectExpr(*keys, "inline(totals)")
        .selectExpr("*", "output_total - source_total AS difference")
        .filter(f"abs(difference) > {allowed}")
    )
