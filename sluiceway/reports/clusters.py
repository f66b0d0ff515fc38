"""Reports on the effects of sharing client quotas across clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.aggregates import delayed_count, sum_columns, total_wait
from sluiceway.operators.components import connected_components
from sluiceway.operators.joins import join_lookup
from sluiceway.operators.sliding import violation_count, trailing_counts
from sluiceway.operators.throttle import throttle
from sluiceway.rules import DEFAULT_RULES, Rules
from sluiceway.service.admission import admit_requests, route_requests
from sluiceway.service.grants import QUOTA_KEYS, make_client_limiter
from sluiceway.sources.scratch import leaves_only_its_result, materialize


@leaves_only_its_result
def cross_cluster_blocking(grants: DataFrame) -> DataFrame:
    """Aggregate delays by quota type, waiting cluster and blocking cluster.

    A delayed request is blocked by the request ``burst`` positions before it.
    """
    grants = materialize(
        grants.select(*QUOTA_KEYS, "source_cluster", "position", "burst", "wait_ms")
    )
    waiting_df = grants.where(F.col("wait_ms") > 0).withColumnRenamed(
        "source_cluster", "waiting_cluster"
    )
    blocking_df = grants.select(
        *QUOTA_KEYS,
        (F.col("position") + F.col("burst")).alias("position"),
        F.col("source_cluster").alias("blocking_cluster"),
    )
    return (
        waiting_df.join(blocking_df, [*QUOTA_KEYS, "position"])
        .groupBy("quota_type", "waiting_cluster", "blocking_cluster")
        .agg(
            delayed_count(),
            F.count_distinct("client_id").alias("clients"),
            total_wait(),
        )
    )


def local_limiter_overshoot(
    requests: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute how far each client would exceed its limit if clusters throttled independently."""
    keys = ["quota_type", "client_id"]
    admitted_df = admit_requests(requests, rules)
    local_grants_df = throttle(admitted_df, make_client_limiter("source_cluster"))
    global_counts_df = trailing_counts(
        local_grants_df, (*keys, "burst", "period_ms"), "grant_ms", F.col("period_ms")
    )
    overshoot_df = global_counts_df.groupBy(*keys).agg(
        F.sum("at_instant").alias("grants"),
        F.sum(violation_count(F.col("burst"))).alias("breaches"),
        F.max("in_period").alias("peak_grants"),
    )
    client_clusters_df = admitted_df.select(*keys, "source_cluster").distinct()
    return (
        client_clusters_df.groupBy(*keys)
        .agg(F.count("*").alias("clusters"))
        .join(overshoot_df, keys)
    )


@leaves_only_its_result
def cluster_groups(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find the connected components of clusters linked by shared clients.

    Clusters in a group must use the same service instance. Returns one row per cluster, with the
    group's minimum cluster name as ``group_name``.
    """
    cluster = F.col("source_cluster")
    usage_df = materialize(
        route_requests(requests, rules.policies)
        .where(cluster.isNotNull())
        .groupBy("client_id", cluster)
        .agg(F.count("*").alias("requests"))
    )
    # Link each client's clusters to its minimum cluster to avoid generating all pairwise edges.
    min_clusters_df = usage_df.groupBy("client_id").agg(F.min(cluster).alias("home"))
    edges_df = materialize(
        join_lookup(
            usage_df, min_clusters_df, ["client_id"], spread_by="source_cluster"
        )
        .groupBy(cluster, "home")
        .agg(
            F.count_if(cluster == F.col("home")).alias("clients"),
            *sum_columns("requests"),
        )
    )
    components_df = connected_components(edges_df.select(cluster, "home")).toDF(
        "source_cluster", "root"
    )
    members_df = materialize(
        edges_df.groupBy(cluster)
        .agg(*sum_columns("clients", "requests"))
        .join(components_df, "source_cluster", "left")
        .withColumn("group_name", F.coalesce("root", cluster))
    )
    group_totals_df = members_df.groupBy("group_name").agg(
        F.count("*").alias("group_clusters"),
        F.sum("clients").alias("group_clients"),
        F.sum("requests").alias("group_requests"),
    )
    enriched_df = join_lookup(
        members_df, group_totals_df, ["group_name"], spread_by="source_cluster"
    )
    return enriched_df.select(cluster, *group_totals_df.columns)
