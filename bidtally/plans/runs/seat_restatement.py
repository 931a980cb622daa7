"""Propagate late-arriving fact rows that missed the daily run through the tables behind the seat metrics::

beacon fact -> lite fact -> seat earnings -> seat retention -> seat status
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.hours import HOURS_PER_DAY, Hours
from bidtally.operators.aggregates import union_by_name
from bidtally.operators.checks import enforce_checks
from bidtally.operators.cohorts import with_retention_status
from bidtally.operators.merges import BATCH_TAG_COLUMN
from bidtally.plans.load import DAILY, HOURLY, TableLoad
from bidtally.plans.logs import filter_by_days
from bidtally.plans.marts.daily import (
    SEAT_KEYS,
    SEAT_EARNINGS,
    SEAT_RETENTION,
    SEAT_STATUS,
    compute_seat_activity,
)
from bidtally.plans.marts.funnels import LITE_FACT
from bidtally.session import staged
from bidtally.sources.arrivals import LateArrivalLog
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import BEACON_FACT
from bidtally.sources.tables import Slice, Warehouse, collect_slice_keys

# The daily run starts at 02:00 and only reads batches from before that cutoff.
MISSED_DAILY_RUN = (
    f"{BATCH_TAG_COLUMN} >= string(date_add(date({HOURLY}), 1)) || 'T02:00:00'"
)

REPORTED_COLUMNS = {
    SEAT_RETENTION: ("revenue_usd", "previous_revenue_usd"),
    SEAT_STATUS: ("status",),
}


def seat_revenue_restatement(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Restate the lite fact and seat earnings, retention and status for late rows, and return the changes.

    Only unprocessed late rows trigger a restatement, and only hours and days whose rows differ are overwritten.
    A failed check stops the downstream loads, and the next call resumes the work. A trial run first writes the tables
    from the rows that were available to the daily runs.
    """
    inputs = Inputs.of(spark, source)
    target = Warehouse(spark, warehouse)
    fact_df = inputs.read(BEACON_FACT)
    arrival_log = LateArrivalLog(target, "seat_revenue_late_arrivals")
    last_day = fact_df.agg(F.to_date(F.max(HOURLY))).first()[0] or date.min
    if target.is_trial:
        on_time_inputs = inputs.with_table(
            BEACON_FACT, fact_df.filter(f"NOT ({MISSED_DAILY_RUN})")
        )
        _propagate_restatement(
            on_time_inputs, target, inputs.busy_span(BEACON_FACT), last_day
        )

    baseline_df = _read_reported_values(target, "old")
    late_df = fact_df.filter(MISSED_DAILY_RUN).withColumn("late_hour", F.col(HOURLY))
    with arrival_log.new_hours({BEACON_FACT.name: late_df}) as hours:
        if hours:
            baseline_df = _get_or_create_baseline(arrival_log, baseline_df)
            _propagate_restatement(inputs, target, hours, last_day)
    return _diff_snapshots(baseline_df, _read_reported_values(target, "new"))


def _read_reported_values(warehouse: Warehouse, prefix: str) -> DataFrame:
    """Read the current values of the reported columns, adding ``prefix`` to their names."""
    return union_by_name(
        load.table(warehouse)
        .read()
        .selectExpr(
            DAILY, *SEAT_KEYS, *(f"{name} AS {prefix}_{name}" for name in columns)
        )
        for load, columns in REPORTED_COLUMNS.items()
    )


def _get_or_create_baseline(arrival_log: LateArrivalLog, df: DataFrame) -> DataFrame:
    """Return the snapshot from before this restatement's first attempt, stored so that a retry reports all changes."""
    folder = arrival_log.table.folder
    baseline_path = f"started_from/{arrival_log.table.latest().number}"
    if not folder.exists(baseline_path):
        staging_path = f"started_from/_{uuid.uuid4().hex}"
        df.write.parquet(f"{folder.path}/{staging_path}")
        folder.rename(staging_path, baseline_path)
    return df.sparkSession.read.schema(df.schema).parquet(
        f"{folder.path}/{baseline_path}"
    )


def _propagate_restatement(
    inputs: Inputs, warehouse: Warehouse, hours: Hours, last_day: date
) -> None:
    """Reload the lite fact for the given hours and update the downstream seat tables.

    A day's earnings affect retention for that day and the next, and can affect the status of any later day.
    """
    LITE_FACT.write(inputs, warehouse, hours)
    whole_days = Hours.of_days(hours.days)
    SEAT_EARNINGS.run(
        inputs.with_table(BEACON_FACT, LITE_FACT.read(warehouse, whole_days)),
        warehouse,
        whole_days,
    )

    affected_hours = whole_days.padded(after=HOURS_PER_DAY) & Hours.between_days(
        date.min, last_day
    )
    earnings_df = SEAT_EARNINGS.read(
        warehouse, affected_hours.padded(before=HOURS_PER_DAY)
    )
    _overwrite_changed_days(
        SEAT_RETENTION,
        warehouse,
        filter_by_days(compute_seat_activity(earnings_df), affected_hours),
        affected_hours.days,
    )
    enforce_checks(
        [SEAT_RETENTION.check(inputs, SEAT_RETENTION.read(warehouse, affected_hours))],
        DAILY,
    )

    retention_table = SEAT_RETENTION.table(warehouse)
    status_days = [
        day
        for day in retention_table.latest().slices
        if hours and day >= str(hours.first.date())
    ]
    status_df = with_retention_status(
        retention_table.read(status_days),
        SEAT_KEYS,
        DAILY,
        history=retention_table.read(),
    )
    _overwrite_changed_days(SEAT_STATUS, warehouse, status_df, status_days)


def _overwrite_changed_days(
    load: TableLoad, warehouse: Warehouse, df: DataFrame, days: Iterable[Slice]
) -> None:
    """Overwrite the days whose stored rows differ from ``df``, which must contain all rows for ``days``."""
    table = load.table(warehouse)
    if not table.latest().number:
        table.replace(df, days)
        return
    with staged(df) as new_df:
        old_df = table.read(days).select(*new_df.columns)
        if changed_days := collect_slice_keys(
            new_df.exceptAll(old_df).union(old_df.exceptAll(new_df)), DAILY
        ):
            table.replace(
                new_df.filter(
                    F.col(DAILY).isin(*map(date.fromisoformat, changed_days))
                ),
                changed_days,
            )


def _diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    keys = [DAILY, *SEAT_KEYS]
    names = [name for names in REPORTED_COLUMNS.values() for name in names]
    columns = [f"{prefix}_{name}" for name in names for prefix in ("old", "new")]
    combined_df = (
        union_by_name([old_df, new_df])
        .groupBy(*keys)
        .agg(*(F.max(column).alias(column) for column in columns))
    )
    return combined_df.filter(
        " OR ".join(f"old_{name} IS DISTINCT FROM new_{name}" for name in names)
    )
