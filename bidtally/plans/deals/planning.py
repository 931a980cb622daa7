"""Dry-run reports that explain the behavior of the deal loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidtally.functions.sampling import Rate, SampleRates
from bidtally.functions.times import (
    add_hours,
    batch_tag,
    day_end,
    day_start,
    batch_tag_to_hour,
    timestamp_literal,
)
from bidtally.operators.aggregates import sum_measures
from bidtally.operators.batches import with_batch_window
from bidtally.operators.completeness import hourly_counts
from bidtally.operators.merges import BATCH_TAG_COLUMN
from bidtally.plans.deals.daily import DAILY_LOOKBACK_HOURS
from bidtally.plans.logs import REQUEST_ID
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import BID_REQUESTS, IMPRESSION_REQUESTS

DEFAULT_HIGH_WATER_MARK = datetime(2024, 4, 1, 9)
DEFAULT_RATES = SampleRates(10, {"2024-03-30T00:00": 12.5, "2024-04-02T06:00": 20})

REQUEST_COLUMNS = (
    "bid_request_hour",
    "bid_request_day AS event_day",
    "endpoint_source_id AS source_id",
    REQUEST_ID,
)


def batch_window_plan(
    spark: SparkSession, source: Source, mark: datetime = DEFAULT_HIGH_WATER_MARK
) -> DataFrame:
    """Return the load mode, input hour range and bid request count per run hour, under three high-water marks.

    The cases are ``empty`` (an empty table), ``fixed`` (the given ``mark``) and ``latest`` (the log's latest batch).
    """
    requests = Inputs.of(spark, source).read(BID_REQUESTS)
    counts = hourly_counts(
        requests.selectExpr("bid_request_hour AS run_hour"), "run_hour"
    )
    day_counts = F.collect_list(F.struct("run_hour", "row_count")).over(
        Window.partitionBy(F.to_date("run_hour"))
    )
    high_water_marks = {
        "empty": F.col("run_hour"),
        "fixed": timestamp_literal(mark),
        "latest": batch_tag_to_hour(requests.agg(F.max(BATCH_TAG_COLUMN)).scalar()),
    }
    cases = counts.withColumns({"day_counts": day_counts, **high_water_marks}).unpivot(
        ["run_hour", "day_counts"], list(high_water_marks), "mark_case", "mark_hour"
    )
    rows_in_window = (
        "IF(counted.run_hour BETWEEN start_hour AND end_hour, counted.row_count, 0)"
    )
    return (
        with_batch_window(cases, "run_hour", "mark_hour")
        .withColumn(BATCH_TAG_COLUMN, batch_tag("end_hour"))
        .withColumn(
            "input_rows",
            F.expr(
                f"aggregate(day_counts, 0L, (so_far, counted) -> so_far + {rows_in_window})"
            ),
        )
        .drop("day_counts")
    )


def dated_sample_rate_counts(
    spark: SparkSession, source: Source, rate: Rate = DEFAULT_RATES
) -> DataFrame:
    """Compare each buyer's daily bid request count, scaled hour by hour, with the count from a rebuild at 23:00.

    The two differ because a run scales all of its input by the sample rate in effect at the run hour.
    """
    rates = SampleRates.of(rate)
    requests = (
        Inputs.of(spark, source)
        .read(BID_REQUESTS)
        .selectExpr(*REQUEST_COLUMNS)
        .distinct()
    )
    hourly = requests.groupBy("bid_request_hour", "event_day", "source_id").agg(
        F.count("*").alias("sampled_count")
    )
    scaled = hourly.withColumn(
        "forward_count", rates.scale("sampled_count", "bid_request_hour")
    )
    return (
        sum_measures(
            scaled, ["event_day", "source_id"], ["sampled_count", "forward_count"]
        )
        .withColumn("last_run", day_end("event_day"))
        .withColumn("rebuilt_count", rates.scale("sampled_count", "last_run"))
        .drop("last_run")
    )


def lookup_window_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count bid requests with a matching impression request in the same hour, day, day plus lookback, or at any time.

    The first three are the lookup windows of a forward run, a rebuild and the daily load, so the counts explain why
    the share of unknown attributes depends on how a day was loaded.
    """
    inputs = Inputs.of(spark, source)
    requests = inputs.read(BID_REQUESTS).selectExpr(*REQUEST_COLUMNS)
    counts = hourly_counts(requests, *requests.columns)
    # Aggregate to one row per request id to avoid join fan-out. Each set is bounded by the number of distinct hours.
    impression_hours = (
        inputs.read(IMPRESSION_REQUESTS)
        .groupBy(REQUEST_ID)
        .agg(F.collect_set("impression_request_hour").alias("seen"))
    )
    start = day_start("event_day")
    end = day_end("event_day")
    match_conditions = {
        "same_hour_count": F.array_contains("seen", F.col("bid_request_hour")),
        "same_day_count": F.exists("seen", lambda hour: hour.between(start, end)),
        "padded_day_count": F.exists(
            "seen",
            lambda hour: hour.between(add_hours(start, -DAILY_LOOKBACK_HOURS), end),
        ),
        "any_time_count": F.col("seen").isNotNull(),
    }
    matched = counts.join(impression_hours, REQUEST_ID, "left").withColumns(
        {
            name: F.when(condition, F.col("row_count"))
            for name, condition in match_conditions.items()
        }
    )
    return sum_measures(
        matched, ["event_day", "source_id"], ["row_count", *match_conditions]
    )
