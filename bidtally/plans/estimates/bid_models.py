"""Bid propensity and bid price models, using only features available before the bid request is sent.

Both are linear models over hashed categorical features, so model size is independent of the number of deals and
domains, and they can score unseen buyers and attribute values.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.plans.estimates.evaluation import (
    Metric,
    log_loss,
    new_model_folder,
    report_model_error,
    root_mean_squared_error,
)
from bidtally.plans.logs import (
    ATTRIBUTES,
    REQUEST_ID,
    bid_count,
    explode_bids,
    get_first_request_attributes,
    extract_deal_ids,
)
from bidtally.session import checkpointed
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import BID_REQUESTS, RESPONSES
from bidtally.sources.tables import Warehouse

DEFAULT_FIRST_SCORED_DAY = date(2024, 4, 2)

EXAMPLE_KEY = [REQUEST_ID, "source_id"]
OFFER_FEATURES = {
    "has_native": "bool_or(has_native_bid_request)",
    "has_video": "bool_or(has_video_bid_request)",
    "has_banner": "bool_or(has_banner_bid_request)",
    "deal_count": "string(size(collect_set(deal_id)))",
}
FEATURES = ["source_id", *OFFER_FEATURES, *ATTRIBUTES]
FEATURE_BUCKETS = 2**15
# Training stops when the loss converges. A warning is logged if it reaches this limit first.
MAX_ITERATIONS = 300

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BidModel:
    """Specification for training, scoring and evaluating a model that predicts the ``label`` column.

    The L2 ``penalty`` is divided by the number of examples, so it shrinks the coefficients of rare feature values
    with little effect on common ones. ``output`` extracts the model's prediction, which is clipped to ``bounds``.
    """

    name: str
    learner: Callable[..., Estimator]
    penalty: float
    output: Callable[[], Column]
    bounds: tuple[float, float]
    metric: Metric

    def train(self, examples: DataFrame, path: str) -> float | None:
        """Fit and save a model. Return the mean label, or ``None`` if there are no examples."""
        example_count, mean_label = examples.agg(F.count("*"), F.avg("label")).first()
        if example_count:
            hashing_tf = HashingTF(
                inputCol="traits", outputCol="features", numFeatures=FEATURE_BUCKETS
            )
            estimator = self.learner(
                regParam=self.penalty / example_count,
                standardization=False,
                maxIter=MAX_ITERATIONS,
                tol=1e-4,
            )
            model = Pipeline(stages=[hashing_tf, estimator]).fit(examples)
            model.save(path)
            iterations = model.stages[-1].summary.totalIterations
            if iterations < MAX_ITERATIONS:
                log.info("%s converged after %d iterations", self.name, iterations)
            else:
                log.warning(
                    "%s has not converged after %d iterations", self.name, iterations
                )
        return mean_label

    def score(self, examples: DataFrame, path: str) -> DataFrame:
        """Load a saved model and add its ``prediction`` column to the featurized examples."""
        lower_bound, upper_bound = map(F.lit, self.bounds)
        prediction = F.least(F.greatest(self.output(), lower_bound), upper_bound).alias(
            "prediction"
        )
        return (
            PipelineModel.load(path)
            .transform(examples)
            .select(*examples.columns, prediction)
        )

    def backtest(
        self, examples: DataFrame, warehouse: Warehouse, first_scored_day: date
    ) -> DataFrame:
        """Train on examples before ``first_scored_day``, score the rest, and compare with a mean-label baseline.

        If the training set is empty, every prediction is the midpoint of ``bounds``.
        """
        folder = new_model_folder(warehouse, self.name)
        examples = checkpointed(examples)
        holdout_df = examples.filter(F.col("day") >= first_scored_day)
        baseline = self.train(
            examples.filter(F.col("day") < first_scored_day), f"{folder.path}/model"
        )
        if baseline is None:
            baseline = sum(self.bounds) / 2
            scored_df = holdout_df.withColumn("prediction", F.lit(baseline))
        else:
            scored_df = self.score(holdout_df, f"{folder.path}/model")
        report_model_error(folder, scored_df, self.metric, baseline)
        return scored_df


PROPENSITY_MODEL = BidModel(
    "bid_propensity_model",
    LogisticRegression,
    penalty=4,
    output=lambda: F.get(vector_to_array(F.col("probability")), 1),
    bounds=(1e-6, 1 - 1e-6),
    metric=log_loss,
)
LOG_PRICE_MODEL = BidModel(
    "bid_price_model",
    LinearRegression,
    penalty=8,
    output=lambda: F.col("prediction"),
    bounds=(math.log(1e-8), math.log(1e8)),
    metric=root_mean_squared_error,
)


def build_offer_features(inputs: Inputs) -> DataFrame:
    """Return one row per request and buyer, with its earliest ``day``, offered deals and offer features."""
    requests = inputs.read(BID_REQUESTS).withColumnRenamed(
        "endpoint_source_id", "source_id"
    )
    requests = requests.dropna(subset=EXAMPLE_KEY).withColumn(
        "deal_id", F.explode_outer(extract_deal_ids())
    )
    feature_aggs = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in OFFER_FEATURES.items()
    )
    first_day = F.min("bid_request_day").alias("day")
    deal_ids = F.collect_set("deal_id").alias("deals")
    return requests.groupBy(*EXAMPLE_KEY).agg(first_day, deal_ids, *feature_aggs)


def with_request_features(inputs: Inputs, offers: DataFrame) -> DataFrame:
    """Join request attributes and add ``traits``, an array of ``name=value`` tokens for each feature and deal."""
    tokens_sql = ", ".join(f"'{name}=' || string({name})" for name in FEATURES)
    traits_sql = f"array_compact(array({tokens_sql})) || transform(coalesce(deals, array()), deal -> 'deal=' || deal)"
    return offers.join(
        get_first_request_attributes(inputs, ATTRIBUTES), REQUEST_ID, "left"
    ).withColumn("traits", F.expr(traits_sql))


def bid_propensity_model(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    first_scored_day: date = DEFAULT_FIRST_SCORED_DAY,
) -> DataFrame:
    """Train and save a bid probability model on days before ``first_scored_day``, then score the remaining requests.

    The scores can be used to throttle requests that are unlikely to receive a bid.
    """
    inputs = Inputs.of(spark, source)
    positives_df = (
        inputs.read(RESPONSES)
        .filter(bid_count() > 0)
        .selectExpr(*EXAMPLE_KEY, "1.0D AS label")
        .distinct()
    )
    labelled_df = (
        build_offer_features(inputs)
        .join(positives_df, EXAMPLE_KEY, "left")
        .fillna({"label": 0.0})
    )
    scored_df = PROPENSITY_MODEL.backtest(
        with_request_features(inputs, labelled_df),
        Warehouse(spark, warehouse),
        first_scored_day,
    )
    return scored_df.selectExpr(
        *EXAMPLE_KEY, "label = 1 AS did_bid", "prediction AS bid_probability"
    )


def bid_price_model(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    first_scored_day: date = DEFAULT_FIRST_SCORED_DAY,
) -> DataFrame:
    """Train and save a log-price model of each buyer's top bid on days before ``first_scored_day``, then score the rest.

    The predictions can be used to set deal floors.
    """
    inputs = Inputs.of(spark, source)
    labelled_df = (
        explode_bids(
            inputs.read(RESPONSES).dropna(subset=[*EXAMPLE_KEY, "event_timestamp"])
        )
        .filter("price_cpm_usd > 0")
        .groupBy(*EXAMPLE_KEY)
        .agg(
            F.expr("max(price_cpm_usd) AS top_price_cpm_usd"),
            F.expr("date(min(event_timestamp)) AS day"),
        )
        .withColumn("label", F.ln("top_price_cpm_usd"))
        .join(build_offer_features(inputs).drop("day"), EXAMPLE_KEY, "left")
    )
    scored_df = LOG_PRICE_MODEL.backtest(
        with_request_features(inputs, labelled_df),
        Warehouse(spark, warehouse),
        first_scored_day,
    )
    return scored_df.selectExpr(
        *EXAMPLE_KEY, "top_price_cpm_usd", "exp(prediction) AS predicted_cpm_usd"
    )
