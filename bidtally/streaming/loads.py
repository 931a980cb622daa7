"""Streaming versions of the deal and experiment loads.

Each micro-batch is parsed once and appended to a table. The affected results are then recomputed from that table
rather than incremented, so a request or hour that spans several micro-batches is not double-counted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.functions.sampling import LOG_SAMPLE_RATE, Rate
from bidtally.hours import HOUR, Hours
from bidtally.operators.aggregates import deduplicate_with_flags, union_by_name
from bidtally.operators.merges import BATCH_TAG_COLUMN
from bidtally.plans.deals.measures import (
    FORMAT_COUNTS,
    DEAL_KEY,
    OFFER_KEY,
    REQUEST_MEASURES,
    explode_deal_offers,
    get_deal_table,
    own_hour,
    compute_request_counts,
    combine_with_facts,
)
from bidtally.plans.deals.repairs import rebuild_stale_days
from bidtally.plans.experiments.assignments import (
    announced_assignments,
    assignment_table,
    store_assignments,
)
from bidtally.plans.logs import ATTRIBUTES, REQUEST_ID, sum_by_attributes
from bidtally.sources.inputs import Inputs
from bidtally.sources.schemas import (
    ADSERVER_EVENTS,
    BEACON_FACT,
    BID_FACT,
    BID_REQUESTS,
)
from bidtally.sources.tables import Warehouse
from bidtally.streaming.deliveries import Pace


def stream_deal_performance(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    pace: Pace = Pace(),
    rate: Rate = LOG_SAMPLE_RATE,
) -> DataFrame:
    """Maintain the deal aggregate from a stream of bid requests.

    Each micro-batch recomputes the request counts for the affected hours, then re-aggregates their days from the
    stored hourly counts and the fact tables.
    """
    target = Warehouse(spark, warehouse)
    offers_table = target.table(
        "streamed_deal_offers",
        "event_hour",
        sort_by=[REQUEST_ID],
        rebalance=False,
        is_fine=True,
    )
    counts_table = target.table(
        "streamed_request_counts",
        "window_hour",
        sort_by=ATTRIBUTES,
        rebalance=False,
        is_fine=True,
    )
    aggregate_table = get_deal_table(target, "streamed_deal_performance")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        inputs = Inputs.from_folder(spark, folder)
        hours = Hours(
            offers_table.append(
                deduplicate_with_flags(
                    explode_deal_offers(batch_df), OFFER_KEY, FORMAT_COUNTS
                ),
                batch_id,
            )
        )
        request_counts_df = compute_request_counts(
            offers_table.read(hours), inputs, hours, own_hour, rate
        )
        counts_table.replace(
            sum_by_attributes(
                request_counts_df, [*DEAL_KEY, "window_hour"], REQUEST_MEASURES
            ),
            hours,
        )
        full_day_hours = Hours.of_days(hours.days)
        aggregate_table.replace(
            combine_with_facts(
                counts_table.read(full_day_hours), inputs, full_day_hours, own_hour
            ),
            hours.days,
        )

    return pace.consume(
        pace.read(spark, folder, BID_REQUESTS), aggregate_table, process_batch
    ).drop(BATCH_TAG_COLUMN)


def stream_late_repair(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    pace: Pace = Pace(),
    rate: Rate = LOG_SAMPLE_RATE,
) -> DataFrame:
    """Rebuild the deal aggregate for days with late-arriving rows in either fact table, and return those days' rows.

    A row is late if it arrives after its day has ended. Once a day is marked stale, any further row for it triggers a
    rebuild, so micro-batch order does not matter. A day whose bid requests are past retention is reported and left
    unchanged.
    """
    target = Warehouse(spark, warehouse)
    aggregate_table = get_deal_table(target)
    stale_days_table = target.table(
        "streamed_stale_days", "event_day", "event_day date"
    )
    facts_df = union_by_name(
        pace.read(spark, folder, fact_table).selectExpr(
            "event_day", f"date({BATCH_TAG_COLUMN}) > event_day AS is_late"
        )
        for fact_table in (BID_FACT, BEACON_FACT)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        was_stale = F.col("event_day").isin(
            *map(date.fromisoformat, stale_days_table.latest().slices)
        )
        days = stale_days_table.replace(
            batch_df.filter(F.col("is_late") | was_stale).select("event_day").distinct()
        )
        rebuild_stale_days(
            Inputs.from_folder(spark, folder),
            aggregate_table,
            list(map(date.fromisoformat, days)),
            rate,
        )

    pace.consume(facts_df, stale_days_table, process_batch)
    return aggregate_table.read(stale_days_table.latest().slices)


def get_affected_batches(updated_hours: Hours, stored_hours: Hours) -> Hours:
    """Return the batch hours that new rows can affect: the updated hours and the consecutive stored hours after them."""
    affected_hours = set(updated_hours)
    for hour in stored_hours:
        if hour - HOUR in affected_hours:
            affected_hours.add(hour)
    return Hours(affected_hours)


def stream_experiment_assignments(
    spark: SparkSession, folder: str, warehouse: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the experiment assignments table from the stream of ad-server events.

    Changes can cascade: a late row can make the next hour's row a duplicate, which in turn makes the row in the hour
    after that a valid assignment again.
    """
    target = Warehouse(spark, warehouse)
    events_table = target.table("streamed_experiment_events", "event_hour")
    output_table = assignment_table(target, "streamed_experiment_assignments")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_hours = Hours(
            events_table.append(announced_assignments(batch_df), batch_id)
        )
        hours = get_affected_batches(updated_hours, Hours(events_table.latest().slices))
        store_assignments(events_table.read(hours), output_table, hours)

    return pace.consume(
        pace.read(spark, folder, ADSERVER_EVENTS), output_table, process_batch
    )
