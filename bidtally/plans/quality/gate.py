"""Data quality gate that validates the upstream fact tables before downstream loads read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidtally.hours import Hours
from bidtally.operators.aggregates import union_by_name, sum_measures, top_n_per_group
from bidtally.operators.checks import (
    FATAL,
    WARNING,
    Check,
    CheckResult,
    enforce_checks,
    find_rule_violations,
)
from bidtally.plans.load import HOURLY, TableLoad
from bidtally.plans.logs import DOMAIN, UNKNOWN_PLACEHOLDERS
from bidtally.plans.quality.integrity import CHECKED_KEY, IMBALANCE, known_keys
from bidtally.session import run_in_parallel
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import BEACON_FACT, BID_FACT
from bidtally.sources.tables import Warehouse

# Fatal checks: check name -> foreign key in the bid fact that must exist in its dimension.
FATAL_KEY_CHECKS = {
    "dsp": "source_id",
    "adomain": "adomain",
    "country": f"nullif(country_code, '{UNKNOWN_PLACEHOLDERS['country_code']}')",
    "placement_domain": f"nullif({DOMAIN}, '{UNKNOWN_PLACEHOLDERS[DOMAIN]}')",
}
# Warning checks: check name -> predicate that matches violating rows in the beacon fact.
WARNING_CHECKS = {
    "fees": f"({IMBALANCE} = 0) IS NOT TRUE",
    "impressions": "impression_rendered_count > server_impression_count",
}

EXAMPLES_PER_CHECK = 5

HOUR_CHECK_KEYS = ["event_hour", "check_name"]


def _explode_checked_keys(bids: DataFrame) -> DataFrame:
    """Explode each bid fact row into one row per non-null foreign key covered by a fatal check."""
    stack_args = ", ".join(
        f"'{check_name}', {key_expr}"
        for check_name, key_expr in FATAL_KEY_CHECKS.items()
    )
    exploded = bids.selectExpr(
        "*",
        f"stack({len(FATAL_KEY_CHECKS)}, {stack_args}) AS ({', '.join(CHECKED_KEY)})",
    )
    return exploded.dropna(subset="missing_key")


def _find_unknown_keys(inputs: Inputs, hours: Hours | None) -> DataFrame:
    foreign_keys = _explode_checked_keys(inputs.read(BID_FACT, hours))
    counts = foreign_keys.groupBy("event_hour", *CHECKED_KEY).agg(
        F.count("*").alias("violation_count")
    )
    return counts.join(known_keys(inputs), CHECKED_KEY, "left_anti")


def _build_gate_report(inputs: Inputs, hours: Hours | None) -> DataFrame:
    fact_hours = union_by_name(
        inputs.read(fact, hours).select("event_hour")
        for fact in (BID_FACT, BEACON_FACT)
    ).distinct()
    check_grid = fact_hours.withColumn(
        "check_name", F.explode(F.lit([*FATAL_KEY_CHECKS, *WARNING_CHECKS]))
    )
    rule_violations = find_rule_violations(
        inputs.read(BEACON_FACT, hours), WARNING_CHECKS, "check_name"
    )
    counts = union_by_name(
        [
            check_grid,
            _find_unknown_keys(inputs, hours),
            rule_violations.selectExpr(*HOUR_CHECK_KEYS, "1L AS violation_count"),
        ]
    )
    severity = (
        F.when(F.col("check_name").isin(*FATAL_KEY_CHECKS), FATAL)
        .otherwise(WARNING)
        .alias("severity")
    )
    all_fatal_passed = F.bool_and(F.col("passed") | (F.col("severity") != FATAL)).over(
        Window.partitionBy("event_hour")
    )
    return (
        sum_measures(counts, HOUR_CHECK_KEYS, ["violation_count"])
        .select(
            *HOUR_CHECK_KEYS,
            severity,
            "violation_count",
            F.expr("violation_count = 0 AS passed"),
        )
        .withColumn("may_load", all_fatal_passed)
    )


def _build_violation_examples(inputs: Inputs, hours: Hours | None) -> DataFrame:
    bids = inputs.read(BID_FACT, hours)
    impressions = inputs.read(BEACON_FACT, hours)
    example_keys = top_n_per_group(
        _find_unknown_keys(inputs, hours),
        HOUR_CHECK_KEYS,
        ["missing_key"],
        EXAMPLES_PER_CHECK,
        "place",
    )
    key_violations = _explode_checked_keys(bids).join(
        example_keys, ["event_hour", *CHECKED_KEY], "left_semi"
    )
    rule_violations = find_rule_violations(impressions, WARNING_CHECKS, "check_name")
    violations = union_by_name(
        df.select(
            *HOUR_CHECK_KEYS, F.to_json(F.struct(*fact.columns)).alias("fact_row")
        )
        for df, fact in ((key_violations, bids), (rule_violations, impressions))
    )
    return top_n_per_group(
        violations, HOUR_CHECK_KEYS, ["fact_row"], EXAMPLES_PER_CHECK, "example_number"
    )


GATE_REPORT = TableLoad("quality_gate_report", HOURLY, _build_gate_report)
GATE_EXAMPLES = TableLoad("quality_gate_examples", HOURLY, _build_violation_examples)


def quality_gate_report(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours | None = None,
) -> DataFrame:
    """Write hourly fatal and warning check results for the fact tables, flagging whether downstream loads may run.

    A few violating rows for each failed check are written to ``quality_gate_examples``.
    """
    inputs = Inputs.of(spark, source)
    target = Warehouse(spark, warehouse)
    run_in_parallel(
        spark,
        lambda load: load.write(inputs, target, hours),
        [GATE_REPORT, GATE_EXAMPLES],
    )
    return GATE_REPORT.read(target, hours)


def pass_quality_gate(
    spark: SparkSession, source: Source, warehouse: str, hours: Hours
) -> list[CheckResult]:
    """Write the report for the given hours, then raise if a fatal check failed; otherwise return the warnings."""
    failed = quality_gate_report(spark, source, warehouse, hours).filter("NOT passed")
    checks = [
        Check("quality_gate", severity, failed.filter(F.col("severity") == severity))
        for severity in (FATAL, WARNING)
    ]
    return enforce_checks(checks, HOURLY)
