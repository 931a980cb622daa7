"""Hourly bid request volume forecast per buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.functions.times import add_hours, day_start
from bidtally.hours import HOURS_PER_DAY
from bidtally.operators.aggregates import sum_measures
from bidtally.operators.completeness import hourly_counts
from bidtally.plans.estimates.evaluation import (
    mean_absolute_error,
    new_model_folder,
    report_model_error,
)
from bidtally.session import checkpointed
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import BID_REQUESTS
from bidtally.sources.tables import Warehouse

# An hour is treated as an outage if its volume is below this fraction of the median for that hour of day.
OUTAGE_THRESHOLD_RATIO = 0.4


def compute_baseline_volumes(history_df: DataFrame, day_count: int) -> DataFrame:
    """Return the mean exchange-wide volume for each ``hour_of_day``, excluding outage hours."""
    padded_volumes_sql = f"sort_array(concat(collect_list(row_count), array_repeat(0L, int({day_count} - count(*)))))"
    return (
        sum_measures(history_df, ["day", "hour_of_day"], ["row_count"])
        .groupBy("hour_of_day")
        .agg(F.expr(padded_volumes_sql).alias("volumes"))
        .withColumn(
            "usual",
            F.expr(
                f"filter(volumes, volume -> volume >= {OUTAGE_THRESHOLD_RATIO} * volumes[{day_count // 2}])"
            ),
        )
        .selectExpr(
            "hour_of_day",
            "aggregate(usual, 0L, (sum, volume) -> sum + volume) / size(usual) AS usual_volume",
        )
    )


def hourly_volume_forecast(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Forecast the log's last day from the preceding days, so that readiness thresholds can vary by hour of day.

    A buyer's forecast is its share of historical requests times the exchange's baseline volume for that hour. The
    error of the hourly totals is reported against that of a constant forecast.
    """
    requests = (
        Inputs.of(spark, source)
        .read(BID_REQUESTS)
        .selectExpr(
            "endpoint_source_id AS source_id",
            "bid_request_day AS day",
            "hour(bid_request_hour) AS hour_of_day",
        )
    )
    counts_df = checkpointed(hourly_counts(requests, *requests.columns))
    rows_per_day = dict(sum_measures(counts_df, ["day"], ["row_count"]).collect())
    last_day = max(rows_per_day, default=None)
    prior_day_counts = [
        row_count for day, row_count in rows_per_day.items() if day != last_day
    ]
    forecast_day = F.lit(last_day).cast("date")
    history_df = counts_df.filter(F.col("day") < forecast_day)
    actual_df = counts_df.filter(F.col("day") == forecast_day)
    forecast_df = (
        history_df.groupBy("source_id")
        .agg(
            F.try_divide(F.sum("row_count"), F.lit(sum(prior_day_counts))).alias(
                "share"
            )
        )
        .withColumn("hour_of_day", F.expr(f"explode(sequence(0, {HOURS_PER_DAY - 1}))"))
        .join(
            compute_baseline_volumes(history_df, len(prior_day_counts)),
            "hour_of_day",
            "left",
        )
        .join(actual_df, ["source_id", "hour_of_day"], "left")
        .select(
            "source_id",
            add_hours(day_start(forecast_day), F.col("hour_of_day")).alias(
                "event_hour"
            ),
            F.expr("coalesce(row_count, 0) AS actual_count"),
            F.expr("coalesce(share * usual_volume, 0) AS forecast_count"),
        )
    )
    totals_df = sum_measures(
        forecast_df, ["event_hour"], ["actual_count", "forecast_count"]
    )
    mean_hourly_volume = (
        sum(prior_day_counts) / HOURS_PER_DAY / max(len(prior_day_counts), 1)
    )
    folder = new_model_folder(Warehouse(spark, warehouse), "hourly_volume_forecast")
    report_model_error(
        folder,
        totals_df.toDF("event_hour", "label", "prediction"),
        mean_absolute_error,
        mean_hourly_volume,
    )
    return forecast_df
