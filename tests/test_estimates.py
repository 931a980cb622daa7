"""Tests that compare estimates with exact values, and models with baselines on held-out days."""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from pathlib import Path
from statistics import fmean

import pytest

from bidtally import Hours
from bidtally.plans.estimates import sql
from bidtally.plans.estimates.bid_models import (
    DEFAULT_FIRST_SCORED_DAY,
    bid_price_model,
    bid_propensity_model,
)
from bidtally.plans.estimates.forecast import hourly_volume_forecast
from bidtally.plans.estimates.sketches import (
    approx_bid_price_quantiles,
    approx_deal_reach,
    deal_reach,
)
from bidtally.sources.schemas import BID_REQUESTS, IMPRESSION_REQUESTS, RESPONSES
from tests.building import at, bid_request, impression_request, response
from tests.comparing import assert_same_rows, fetch_sql_rows


@pytest.fixture(params=["sample_tables", "odd_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_evaluation_report(warehouse) -> dict:
    (report_path,) = Path(warehouse.root).glob("*/*/evaluation.json")
    return json.loads(report_path.read_text())


def train_test_split_examples(folder: str, query: str) -> tuple[list, list]:
    """Split the query's rows by day and return the training labels and the test examples."""
    examples = fetch_sql_rows(folder, query)
    train_labels = [
        label for *_, label, day in examples if day < DEFAULT_FIRST_SCORED_DAY
    ]
    return train_labels, [
        example for *example, day in examples if day >= DEFAULT_FIRST_SCORED_DAY
    ]


def test_approx_reach_is_close_to_exact_distinct_count(spark, folder):
    estimates = {
        (deal, day): user_count
        for deal, day, user_count in approx_deal_reach(spark, folder).collect()
    }
    exact = {
        (deal, day): user_count
        for deal, day, user_count in fetch_sql_rows(folder, sql.EXACT_DEAL_REACH_SQL)
    }
    assert estimates == pytest.approx(exact, rel=0.05)


def test_multi_day_reach_merges_stored_sketches(spark, deliver, warehouse):
    users = {day: range(10_000 * day, 10_000 * day + 20_000) for day in (1, 2, 3)}
    impression_requests = [
        impression_request(f"r{day}", at("00:00"), uid=str(user))
        for day in users
        for user in users[day]
    ]
    bid_requests = [
        bid_request(f"r{day}", at(f"04-0{day} 00:00"), ["d1"]) for day in users
    ]
    approx_deal_reach(
        spark,
        deliver({IMPRESSION_REQUESTS: impression_requests, BID_REQUESTS: bid_requests}),
        warehouse.root,
    )
    (row,) = deal_reach(warehouse, [date(2024, 4, 1), date(2024, 4, 2)]).collect()
    assert row.user_count == pytest.approx(30_000, rel=0.03)


def test_price_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact = {
        (day, buyer): prices
        for day, buyer, prices in fetch_sql_rows(folder, sql.SORTED_BID_PRICES_SQL)
    }
    rows = approx_bid_price_quantiles(spark, folder).collect()
    assert len(rows) == len(exact)
    for day, buyer, count, *estimates in rows:
        prices = exact[day, buyer]
        assert count == len(prices)
        for quantile, price in zip((0.5, 0.9, 0.99), estimates):
            assert price in prices
            assert bisect_left(prices, price) <= (quantile + 0.005) * count
            assert bisect_right(prices, price) >= (quantile - 0.005) * count


def test_propensity_model_outperforms_base_rate(
    spark, folder, warehouse, sample_tables
):
    train_labels, test_examples = train_test_split_examples(
        folder, sql.BID_PROPENSITY_EXAMPLES_SQL
    )
    rows = bid_propensity_model(spark, folder, warehouse.root).collect()
    assert_same_rows([row[:3] for row in rows], test_examples)
    assert all(0 < row.bid_probability < 1 for row in rows)

    def log_loss(probabilities) -> float:
        return -fmean(
            math.log(prob if row.did_bid else 1 - prob)
            for row, prob in zip(rows, probabilities)
        )

    errors = log_loss(row.bid_probability for row in rows), log_loss(
        [fmean(train_labels)] * len(rows)
    )
    assert errors == pytest.approx(
        (
            read_evaluation_report(warehouse)["model_error"],
            read_evaluation_report(warehouse)["baseline_error"],
        )
    )
    assert folder != sample_tables or errors[0] <= 0.95 * errors[1]


def test_price_model_outperforms_mean_baseline(spark, folder, warehouse, sample_tables):
    train_labels, test_examples = train_test_split_examples(
        folder, sql.BID_PRICE_EXAMPLES_SQL
    )
    rows = bid_price_model(spark, folder, warehouse.root).collect()
    assert_same_rows([row[:3] for row in rows], test_examples)

    def log_rmse(log_predictions) -> float:
        return math.sqrt(
            fmean(
                (pred - math.log(row.top_price_cpm_usd)) ** 2
                for row, pred in zip(rows, log_predictions)
            )
        )

    errors = (
        log_rmse(math.log(row.predicted_cpm_usd) for row in rows),
        log_rmse([fmean(map(math.log, train_labels))] * len(rows)),
    )
    assert errors == pytest.approx(
        (
            read_evaluation_report(warehouse)["model_error"],
            read_evaluation_report(warehouse)["baseline_error"],
        )
    )
    assert folder != sample_tables or errors[0] <= 0.8 * errors[1]


@pytest.mark.parametrize(
    "earlier_prices", [None, [], ["2"]], ids=["no history", "never bid", "always bid"]
)
def test_models_score_with_little_or_no_training_data(spark, deliver, earlier_prices):
    if earlier_prices is not None:
        deliver(
            {
                BID_REQUESTS: [bid_request("r1", at("01:00"))],
                RESPONSES: [response("r1", at("01:00"), earlier_prices)],
            }
        )
    new_buyer_request = bid_request("r2", at("04-02 01:00"), endpoint_source_id="new")
    folder = deliver(
        {
            BID_REQUESTS: [new_buyer_request],
            RESPONSES: [response("r3", at("04-02 01:00"), ["5"], source_id="new")],
        }
    )
    assert 0 < bid_propensity_model(spark, folder).first().bid_probability < 1
    assert bid_price_model(spark, folder).first().predicted_cpm_usd == pytest.approx(
        2 if earlier_prices else 1
    )


def test_forecast_outperforms_flat_baseline(spark, folder, warehouse, sample_tables):
    volumes = {
        (buyer, hour): count
        for buyer, hour, count in fetch_sql_rows(folder, sql.HOURLY_BUYER_VOLUMES_SQL)
    }
    last_day = Hours.between_days(max(hour for _, hour in volumes).date())
    train_volumes = {
        key: count for key, count in volumes.items() if key[1] < last_day.first
    }
    rows = hourly_volume_forecast(spark, folder, warehouse.root).collect()
    expected = {
        (buyer, hour, volumes.get((buyer, hour), 0))
        for buyer, _ in train_volumes
        for hour in last_day
    }
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(row.forecast_count >= 0 for row in rows)

    actual, forecast = Counter(), Counter()
    for row in rows:
        actual[row.event_hour] += row.actual_count
        forecast[row.event_hour] += row.forecast_count
    baseline = (
        sum(train_volumes.values())
        / 24
        / len({hour.date() for _, hour in train_volumes})
    )
    errors = (
        fmean(abs(forecast[hour] - actual[hour]) for hour in last_day),
        fmean(abs(baseline - actual[hour]) for hour in last_day),
    )
    assert errors == pytest.approx(
        (
            read_evaluation_report(warehouse)["model_error"],
            read_evaluation_report(warehouse)["baseline_error"],
        )
    )
    assert folder != sample_tables or errors[0] <= 0.75 * errors[1]


def test_outage_does_not_lower_forecast(spark, deliver):
    volumes = {"04-01": 100, "04-02": 3, "04-03": 100, "04-05": 1}
    requests = [
        bid_request("r1", at(f"{day} 12:00"))
        for day, count in volumes.items()
        for _ in range(count)
    ]
    noon_df = hourly_volume_forecast(spark, deliver({BID_REQUESTS: requests})).filter(
        "hour(event_hour) = 12"
    )
    assert noon_df.first().forecast_count == pytest.approx(100)
