"""Daily cycle for a persistent warehouse: land new data, load the bid-request fact, and expire old raw rows."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.functions.sampling import LOG_SAMPLE_RATE, Rate
from bidtally.hours import DAY, Hours
from bidtally.operators.aggregates import union_by_name
from bidtally.operators.merges import BATCH_TAG_COLUMN
from bidtally.plans.facts.hourly import BID_REQUEST_FACT
from bidtally.plans.landing.retention import (
    EXPIRY_DAY,
    RETENTION_DAYS,
    RETENTION_POLICIES,
    RetentionPolicy,
    RetentionWindow,
    report_orphaned_folders,
)
from bidtally.session import run_in_parallel, scratch_space
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import BID_REQUESTS
from bidtally.sources.tables import Warehouse, collect_slice_keys

RUN_LOG_SCHEMA = """run_day date, table_name string, appended_count bigint, deleted_count bigint, kept_count bigint,
    loaded_request_count bigint"""

log = logging.getLogger(__name__)


class DailyLandingCycle:
    """Manages the ``landed_<table>`` tables and their run log. Every step of a run is idempotent."""

    def __init__(self, inputs: Inputs, warehouse: Warehouse):
        self.inputs, self.warehouse = inputs, warehouse
        self.tables = {
            policy.table: warehouse.table(
                f"landed_{policy.table.name}", EXPIRY_DAY, rebalance=False
            )
            for policy in RETENTION_POLICIES
        }
        self.record = warehouse.table("daily_cycle_runs", "run_day", RUN_LOG_SCHEMA)

    def arrival_days(self) -> list[date]:
        """Return the days on which any of the logs received rows."""
        days_df = union_by_name(
            self._arrivals(policy).select("arrival_day")
            for policy in RETENTION_POLICIES
        ).dropna()
        return list(map(date.fromisoformat, collect_slice_keys(days_df, "arrival_day")))

    def run(self, retention: RetentionWindow) -> None:
        """Run or resume one day's cycle. Once its counts are in the run log, a retry only applies retention."""
        if str(retention.run_day) not in self.record.latest().slices:
            run_in_parallel(
                self.inputs.spark,
                lambda policy: self._land(policy, retention.run_day),
                RETENTION_POLICIES,
            )
            self._load_fact(retention)
            self.record.replace(self._counts(retention), [retention.run_day])
        for table in self.tables.values():
            retention.trim(table)

    def _arrivals(self, policy: RetentionPolicy) -> DataFrame:
        df = policy.rows_to_copy(self.inputs)
        return df.withColumn(
            "arrival_day",
            F.to_date(
                BATCH_TAG_COLUMN if BATCH_TAG_COLUMN in df.columns else "event_hour"
            ),
        )

    def _land(self, policy: RetentionPolicy, day: date) -> None:
        table = self.tables[policy.table]
        if (table.latest().last_delivery or 0) > day.toordinal():
            raise ValueError(
                f"{day} was passed over, and days must run in ascending order"
            )
        table.append(
            self._arrivals(policy).filter(F.col("arrival_day") == day),
            delivery=day.toordinal(),
        )

    def _load_fact(self, retention: RetentionWindow) -> None:
        """Load the hours that received rows on the run day, skipping those that earlier runs may have partly expired."""
        landed_df = self.tables[BID_REQUESTS].read()
        hourly_counts = (
            landed_df.filter(F.col("arrival_day") == retention.run_day)
            .groupBy("bid_request_hour")
            .count()
            .collect()
        )
        hours = Hours(
            hour for hour, _ in hourly_counts if hour.date() >= retention.cutoff
        )
        if late_count := sum(
            count for hour, count in hourly_counts if hour not in hours
        ):
            log.warning(
                "%d bid requests of %s are for hours before the cutoff",
                late_count,
                retention.run_day,
            )
        with scratch_space(self.inputs.spark):
            BID_REQUEST_FACT.write(
                self.inputs.with_table(BID_REQUESTS, landed_df), self.warehouse, hours
            )

    def _counts(self, retention: RetentionWindow) -> DataFrame:
        run_day_sql = f"DATE '{retention.run_day}'"
        counts_df = union_by_name(
            table.read().selectExpr(
                f"{run_day_sql} AS run_day",
                f"'{source.name}' AS table_name",
                f"count_if(arrival_day = {run_day_sql}) AS appended_count",
                f"count_if({retention.is_expired}) AS deleted_count",
                f"count_if(NOT {retention.is_expired}) AS kept_count",
            )
            for source, table in self.tables.items()
        )
        loaded_count = (
            BID_REQUEST_FACT.read(self.warehouse)
            .selectExpr("nvl(sum(bid_request_count), 0)")
            .scalar()
        )
        return counts_df.withColumn(
            "loaded_request_count",
            F.when(F.col("table_name") == BID_REQUESTS.name, loaded_count),
        )


def land_load_trim_cycle(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours | None = None,
    keep_days: int = RETENTION_DAYS,
    today: date | None = None,
    rate: Rate = LOG_SAMPLE_RATE,
) -> DataFrame:
    """Land new rows, load the bid-request fact and apply retention for each day that overlaps ``hours``.

    Returns the appended, deleted and retained row counts per run and table, plus the fact's total after each run,
    which retention never reduces. Late-arriving bid requests for hours before the cutoff are logged and not loaded.
    If ``today`` is omitted, each run is treated as executing on the day after its run day.
    """
    cycle = DailyLandingCycle(
        Inputs.of(spark, source).sampled_at(rate), Warehouse(spark, warehouse)
    )
    days = cycle.arrival_days() if hours is None else hours.days
    for day in days:
        cycle.run(RetentionWindow(day, keep_days, today or day + DAY))
    for table in cycle.tables.values():
        report_orphaned_folders(table)
    return cycle.record.read(days)
