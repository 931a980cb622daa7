"""Identity resolution: cluster the user ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.operators.aggregates import with_group_aggregate
from bidtally.operators.components import find_connected_components
from bidtally.plans.logs import OPTED_OUT_UID
from bidtally.session import checkpointed
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import IMPRESSION_REQUESTS


def uid_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster uids that are transitively connected by shared sync ids, labelling each cluster with its minimum uid.

    Each uid gets an edge to the minimum uid of its sync id, which avoids generating all pairwise edges.
    """
    requests = (
        Inputs.of(spark, source)
        .read(IMPRESSION_REQUESTS)
        .filter(F.col("uid") != OPTED_OUT_UID)
    )
    id_pairs = checkpointed(requests.select("uid", "sync_uid").distinct())
    edges = with_group_aggregate(
        id_pairs.dropna(), "sync_uid", F.min("uid").alias("first_uid"), "uid"
    )
    components = find_connected_components(edges.select("uid", "first_uid")).toDF(
        "uid", "cluster_uid"
    )
    candidates = id_pairs.selectExpr("uid", "uid AS cluster_uid").union(components)
    members = candidates.groupBy("uid").agg(F.min("cluster_uid").alias("cluster_uid"))
    members_with_size = with_group_aggregate(
        members, "cluster_uid", F.count("*").alias("cluster_size"), "uid"
    )
    return members_with_size.select("uid", "cluster_uid", "cluster_size")
