"""Ingest buyer report lines: validate and cast them, upsert the latest revision, and measure reporting delay."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidtally.functions.numbers import REVENUE_TYPE
from bidtally.functions.times import day_start, hours_between, to_utc
from bidtally.operators.conform import conform
from bidtally.operators.joins import exclude_existing_keys
from bidtally.operators.merges import get_latest_revisions
from bidtally.session import run_in_parallel
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import REPORT_LINES
from bidtally.sources.tables import Table, Warehouse, slice_key

LINE_ID = "report_line_id"
REVISION_KEY = [LINE_ID, "revision"]

PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

ACCEPTED_SCHEMA = f"""report_line_id bigint NOT NULL, revision int NOT NULL, report_day date NOT NULL,
    source_id string NOT NULL, seat_id string, deal_id string, reported_impressions bigint NOT NULL,
    spend_usd {REVENUE_TYPE}, is_withdrawn boolean, sent_at_local timestamp_ntz, time_zone string"""
REJECTED_SCHEMA = (
    f"{REPORT_LINES.schema}, spend_usd {REVENUE_TYPE}, reject_reason string NOT NULL"
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``spend_usd``, rounded half away from zero, and ``reject_reason``, which is null for valid lines."""
    spend = F.trim("reported_spend")
    is_number = spend.rlike(PLAIN_NUMBER_PATTERN)
    reject_reason = (
        F.when(F.isnull("report_day"), "null_day")
        .when(F.isnull("source_id"), "null_source")
        .when(F.isnull("reported_impressions"), "null_impressions")
        .when(~is_number, "bad_spend")
        .when(is_number & F.isnull("spend_usd"), "spend_overflow")
    )
    return lines.withColumn(
        "spend_usd", F.when(is_number, spend.try_cast(REVENUE_TYPE))
    ).withColumn("reject_reason", reject_reason)


def dsp_report_conform(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Append valid report lines to a typed table, quarantine invalid ones, and return the validation results.

    A line is rejected if its day, buyer or impression count is null, or if its spend is not a plain number or
    overflows. Quarantined lines keep their raw values. Revisions already stored are skipped, so reruns are idempotent.
    """
    target = Warehouse(spark, warehouse)
    accepted_table = target.table("dsp_report_accepted", "report_day", ACCEPTED_SCHEMA)
    rejected_table = target.table("dsp_report_rejected", "report_day", REJECTED_SCHEMA)
    validated = validate_lines(Inputs.of(spark, source).read(REPORT_LINES).distinct())

    def append_new_lines(table: Table) -> None:
        lines = validated.filter(F.isnull("reject_reason") == (table is accepted_table))
        table.append(
            conform(
                exclude_existing_keys(lines, table.read(), REVISION_KEY), table.schema
            )
        )

    run_in_parallel(spark, append_new_lines, [accepted_table, rejected_table])
    stored = accepted_table.read().unionByName(
        rejected_table.read(), allowMissingColumns=True
    )
    return stored.select(*REVISION_KEY, "spend_usd", "reject_reason")


def get_active_lines(lines: DataFrame) -> DataFrame:
    """Return the latest revision of each line, excluding lines whose latest revision is a withdrawal."""
    return get_latest_revisions(lines, [LINE_ID], "revision").filter(
        "is_withdrawn IS NOT TRUE"
    )


def get_current_line_table(warehouse: Warehouse) -> Table:
    """Return the table of latest revisions. Withdrawals are kept as tombstones so older revisions cannot undo them."""
    return warehouse.table("dsp_report_current", "report_day", REPORT_LINES.schema)


def get_pending_lines(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each line's latest revision per ``sent_day``, if it is newer than the stored revision.

    A revision may move its line to another report day, so ``affected_days`` lists every day that may contain the line.
    """
    incoming = get_latest_revisions(
        lines.withColumn("sent_day", F.to_date("sent_at_local")),
        [LINE_ID, "sent_day"],
        "revision",
    )
    current = stored.selectExpr(
        LINE_ID, "revision AS stored_revision", "array(report_day) AS stored_day"
    )
    pending_days = F.flatten(
        F.collect_set(F.array("report_day")).over(Window.partitionBy(LINE_ID))
    )
    return (
        incoming.join(current, LINE_ID, "left")
        .filter("(revision <= stored_revision) IS NOT TRUE")
        .withColumn(
            "affected_days", F.concat(pending_days, F.coalesce("stored_day", F.array()))
        )
        .drop("stored_revision", "stored_day")
    )


def upsert_delivery(
    table: Table, delivery: DataFrame, days: Sequence[date | None]
) -> None:
    """Apply a delivery's inserts, updates and withdrawals, rewriting only the affected report-day partitions."""
    version = table.latest()
    stored = table.read(days, version)
    table.replace(
        get_latest_revisions(
            stored.union(delivery.select(stored.columns)), [LINE_ID], "revision"
        ),
        days,
        version,
    )


def dsp_report_upsert(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Upsert report lines into the table of current lines, one delivery per sent date, and return the active lines.

    Only revisions newer than the stored ones are pending, so a restart resumes at the interrupted delivery.
    """
    table = get_current_line_table(Warehouse(spark, warehouse))
    staging_table = Warehouse(spark).table("pending_report_lines", "sent_day")
    delivery_keys = staging_table.append(
        get_pending_lines(Inputs.of(spark, source).read(REPORT_LINES), table.read())
    )
    affected_days = (
        staging_table.read()
        .selectExpr("sent_day", "explode(affected_days)")
        .distinct()
        .collect()
    )
    for delivery_key in delivery_keys:
        days = [
            day
            for sent_day, day in affected_days
            if slice_key(sent_day) == delivery_key
        ]
        upsert_delivery(table, staging_table.read([delivery_key]), days)
    return (
        table.read()
        .filter("is_withdrawn IS NOT TRUE")
        .drop("is_withdrawn", "sent_at_local", "time_zone")
    )


def dsp_report_delay_utc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the hours from the end of each UTC report day to each buyer's last send time, converted to UTC."""
    keys = ["report_day", "source_id"]
    lines = Inputs.of(spark, source).read(REPORT_LINES).dropna(subset=keys)
    return (
        lines.select(
            *REVISION_KEY, *keys, to_utc("sent_at_local", "time_zone").alias("sent_utc")
        )
        .distinct()
        .groupBy(*keys)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.isnull("sent_utc")).alias("unknown_time_count"),
            F.min("sent_utc").alias("first_sent_utc"),
            F.max("sent_utc").alias("last_sent_utc"),
        )
        .withColumn(
            "delay_hours",
            hours_between(day_start(F.date_add("report_day", 1)), "last_sent_utc"),
        )
    )
