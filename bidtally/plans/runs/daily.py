"""Daily pipeline run. Each task processes a range of days in a single Spark job rather than one job per day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.functions.sampling import LOG_SAMPLE_RATE, Rate
from bidtally.hours import Hours
from bidtally.operators.aggregates import align_facts
from bidtally.plans.buyer_reports.discrepancy import ADJUSTMENT_FACTORS
from bidtally.plans.load import TableLoad
from bidtally.plans.marts.daily import (
    AUDIENCE_PERFORMANCE,
    PUBLISHER_RETENTION,
    QRCODE_METRICS,
    SEAT_EARNINGS,
    SEAT_RETENTION,
    SEAT_STATUS,
)
from bidtally.plans.marts.field_health import HEALTH_BY_SITE
from bidtally.plans.quality.readiness import MinRows, hour_readiness
from bidtally.plans.runs.tasks import BLOCKED, LOADED, WAITING, TaskRecord
from bidtally.session import run_in_parallel, create_metadata_df
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import (
    BEACON_FACT,
    BID_FACT,
    BID_REQUESTS,
    IMPRESSION_REQUESTS,
)
from bidtally.sources.tables import Warehouse

# Upstream tables that must be complete for a day before each load can run.
LOAD_DEPENDENCIES = {
    SEAT_EARNINGS: (BEACON_FACT,),
    SEAT_RETENTION: (BEACON_FACT,),
    SEAT_STATUS: (BEACON_FACT,),
    PUBLISHER_RETENTION: (BEACON_FACT,),
    QRCODE_METRICS: (BEACON_FACT,),
    HEALTH_BY_SITE: (IMPRESSION_REQUESTS,),
    AUDIENCE_PERFORMANCE: (BID_REQUESTS, BID_FACT, BEACON_FACT),
    ADJUSTMENT_FACTORS: (),
}

# These run in order, each only for the days on which the previous load passed its check. Other loads are independent.
SEAT_LOADS = (SEAT_EARNINGS, SEAT_RETENTION, SEAT_STATUS)


def daily_aggregates_run(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    hours: Hours | None = None,
    min_rows: MinRows = 1,
    reload: bool = False,
    rate: Rate = LOG_SAMPLE_RATE,
) -> DataFrame:
    """Run the readiness checks, the eight daily loads and their quality checks for the days that overlap ``hours``.

    A table is complete for a day when each of its 24 hours has at least ``min_rows`` rows. Returns the stored row
    count and status per task and day: ``loaded``, ``waiting`` for input, ``failed`` on a fatal check, or ``blocked``
    by an upstream failure. Days do not block each other.
    """
    inputs = Inputs.of(spark, source).sampled_at(rate)
    target = Warehouse(spark, warehouse)
    days = (inputs.span(BEACON_FACT) if hours is None else hours).days
    task_record = TaskRecord(target, "daily_run_tasks", days, reload)
    incomplete_table_days = _find_incomplete_tables(inputs, days, min_rows)

    def run_chain(chain: Sequence[TableLoad]) -> None:
        unblocked_days = set(days)
        for load in chain:
            pending_days = set(task_record.unfinished(load.name, days))
            waiting_days = {
                day
                for day in pending_days
                if any(
                    (table.name, day) in incomplete_table_days
                    for table in LOAD_DEPENDENCIES[load]
                )
            }
            task_record.note(load.name, pending_days - unblocked_days, BLOCKED)
            task_record.note(load.name, waiting_days, WAITING)
            task_record.run_load(load, inputs, sorted(unblocked_days - waiting_days))
            unblocked_days = set(task_record.finished(load.name, days))

    with task_record.stage():
        run_in_parallel(
            spark,
            run_chain,
            [
                SEAT_LOADS,
                *((load,) for load in LOAD_DEPENDENCIES if load not in SEAT_LOADS),
            ],
        )
    return _build_task_report(task_record, days)


def _find_incomplete_tables(
    inputs: Inputs, days: Sequence[date], min_rows: MinRows
) -> set[tuple[str, date]]:
    tables = list(
        dict.fromkeys(
            table
            for dependencies in LOAD_DEPENDENCIES.values()
            for table in dependencies
        )
    )
    not_ready_df = hour_readiness(inputs, tables, Hours.of_days(days), min_rows).filter(
        "NOT is_ready"
    )
    return set(
        map(
            tuple,
            not_ready_df.select("table_name", F.to_date("batch_hour"))
            .distinct()
            .collect(),
        )
    )


def _build_task_report(task_record: TaskRecord, days: Sequence[date]) -> DataFrame:
    keys = ["run_day", "task_name", "status"]
    loaded_days = {
        load: task_record.finished(load.name, days) for load in LOAD_DEPENDENCIES
    }
    statuses = [
        (
            str(day),
            load.name,
            LOADED if day in loaded_days[load] else task_record.outcome(load.name, day),
        )
        for load in LOAD_DEPENDENCIES
        for day in days
    ]
    tasks_df = create_metadata_df(
        task_record.warehouse.spark, statuses, keys
    ).selectExpr("date(run_day)", "task_name", "status", "0L")
    written_dfs = [
        load.table(task_record.warehouse)
        .read(loaded_days[load])
        .selectExpr("event_day", f"'{load.name}'", f"'{LOADED}'", "1L")
        for load in LOAD_DEPENDENCIES
        if loaded_days[load]
    ]
    return align_facts(
        (df.toDF(*keys, "rows_written") for df in (tasks_df, *written_dfs)), keys
    )
