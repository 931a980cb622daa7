"""Metrics and reporting for evaluating models on holdout data."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtally.sources.files import Folder
from bidtally.sources.tables import Warehouse

# Maps a prediction column to an aggregate expression for its error against the ``label`` column.
Metric = Callable[[Column], Column]

log = logging.getLogger(__name__)


def log_loss(probability: Column) -> Column:
    """Return the log loss of predicted probabilities against a binary (0 or 1) label."""
    return -F.avg(
        F.ln(F.when(F.col("label") == 1, probability).otherwise(1 - probability))
    )


def root_mean_squared_error(prediction: Column) -> Column:
    """Return the root mean squared error (RMSE), which penalizes large errors more heavily."""
    return F.sqrt(F.avg((prediction - F.col("label")) ** 2))


def mean_absolute_error(prediction: Column) -> Column:
    """Return the mean absolute error (MAE), which weights all errors equally."""
    return F.avg(F.abs(prediction - F.col("label")))


def new_model_folder(warehouse: Warehouse, name: str) -> Folder:
    """Return a unique folder for a training run, so that previously saved models remain usable."""
    return Folder(warehouse.spark, f"{warehouse.root}/{name}/{uuid.uuid4().hex}")


def report_model_error(
    folder: Folder, scored_df: DataFrame, metric: Metric, baseline: float
) -> None:
    """Log the errors of the ``prediction`` column and a constant baseline, and save both to ``evaluation.json``."""
    metrics_df = scored_df.agg(
        F.count("*").alias("rows"),
        metric(F.col("prediction")).alias("model_error"),
        metric(F.lit(baseline)).alias("baseline_error"),
    )
    report = {"metric": metric.__name__, **metrics_df.first().asDict()}
    folder.create("evaluation.json", json.dumps(report))
    log.info("%s: %s", folder.path, report)
