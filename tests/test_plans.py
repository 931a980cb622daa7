"""Tests for the physical plan properties that keep the jobs fast on a large cluster."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bidtally import Hours, Inputs
from bidtally.operators.aggregates import with_group_aggregate
from bidtally.operators.joins import salted_join
from bidtally.plans.deals.daily import compute_window_measures
from bidtally.plans.deals.reports import top_deals_per_dsp
from bidtally.plans.estimates.sketches import approx_heavy_deals
from bidtally.session import (
    checkpointed,
    run_in_parallel,
    new_run_folder_path,
    scratch_space,
)
from bidtally.sources.schemas import PLACEMENT_DOMAINS
from tests.building import at

ONE_HOUR = Hours([at("02:00")])


@pytest.fixture
def inputs(spark, sample_tables) -> Inputs:
    return Inputs.from_folder(spark, sample_tables)


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate cluster-scale data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def plan(capsys, as_on_a_cluster):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_deal_measures_use_one_salted_join_and_prune_every_scan(inputs, plan):
    """Expect three joins: each side of the salted join first joins to the salt counts, which rescan the lookup."""
    plan_text = plan(compute_window_measures(inputs, ONE_HOUR))
    assert len(re.findall(r"^\(\d+\) \w+Join", plan_text, re.MULTILINE)) == 3
    pushed_filters = re.findall("PushedFilters: .*", plan_text)
    assert len(pushed_filters) == 6 and all(
        "_day,2024-04-01" in filters for filters in pushed_filters
    )
    assert not re.search("ReadSchema: .*(uid|seat_id|etl_batch_tag)", plan_text)


@pytest.mark.parametrize("report", [top_deals_per_dsp])
def test_rankings_apply_window_group_limit_before_shuffle(spark, inputs, plan, report):
    assert re.search(
        "WindowGroupLimit .* Partial", plan(report(spark, inputs), "simple")
    )


@pytest.mark.parametrize("report", [top_deals_per_dsp, approx_heavy_deals])
def test_shared_subplans_reuse_exchange(spark, inputs, plan, report):
    df = report(spark, inputs)
    df.collect()
    assert "ReusedExchange" in plan(df)


def test_group_aggregate_spreads_skewed_key_across_partitions(spark, as_on_a_cluster):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    with_size_df = with_group_aggregate(df, "key", F.count("*").alias("size"), "id")
    partition_counts = (
        with_size_df.filter("size = 10000")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 10_000
    assert max(row["count"] for row in partition_counts) < 2_000


def test_salted_join_spreads_key_skewed_on_both_sides_across_partitions(
    spark, as_on_a_cluster
):
    left, right = (
        spark.range(3000).selectExpr(f"id AS {name}", "IF(id % 3 = 0, -1, id) AS key")
        for name in "ab"
    )
    joined = salted_join(left, right.filter("b <> 1"), ["key"], "left")
    partition_stats = (
        joined.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("b")).collect()
    )
    assert sum(row[1] for row in partition_stats) == 1000 * 1000 + 2000
    assert (
        sum(row[2] for row in partition_stats)
        == 999 * sum(range(0, 3000, 3)) + sum(range(3000)) - 1
    )
    assert max(row[1] for row in partition_stats) < 300_000


def test_scratch_space_deletes_only_its_own_checkpoints_on_exit(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    outer_df = checkpointed(spark.range(3))
    with scratch_space(spark):
        (scratch_df,) = run_in_parallel(spark, checkpointed, [outer_df])
        assert exists_on_disk(scratch_df)
    assert exists_on_disk(outer_df) and not exists_on_disk(scratch_df)


def test_cluster_requires_checkpoint_dir():
    def make_fake_session(master: str, checkpoint_dir: str | None):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert new_run_folder_path(make_fake_session("yarn", "hdfs:///shared/")).startswith(
        "hdfs:///shared/bidtally-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_run_folder_path(make_fake_session("yarn", None))
