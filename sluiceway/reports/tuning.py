"""What-if analyses on a stored request log, for tuning rate limits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.aggregates import (
    delayed_count,
    max_wait,
    sum_columns,
    total_wait,
)
from sluiceway.operators.refill import throttle_fixed_window, throttle_token_bucket
from sluiceway.operators.sizing import find_min_bursts
from sluiceway.operators.slices import running_max, with_running_aggregates
from sluiceway.operators.sliding import violation_count, trailing_counts
from sluiceway.operators.throttle import Limiter, throttle, throttle_scenarios
from sluiceway.rules import GLOBAL_POLICY, GRACE_MS, DEFAULT_RULES, Policy, Rules
from sluiceway.service.admission import admit_requests, is_expired, route_requests
from sluiceway.service.grants import CLIENT_LIMITER, QUOTA_KEYS
from sluiceway.sources.scratch import leaves_only_its_result, materialize


def peak_demand(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find each client's peak period. Its request count is the burst needed to avoid any wait."""
    keys = ("quota_type", "client_id", "burst", "period_ms")
    # Negating the timestamp turns the trailing window into one that starts at each arrival.
    time_reversed = admit_requests(requests, rules).withColumn(
        "backwards", -F.col("arrival_ms")
    )
    peak = F.max(F.struct("in_period", "backwards"))
    return (
        trailing_counts(time_reversed, keys, "backwards", F.col("period_ms"))
        .groupBy(*keys)
        .agg(
            F.sum("at_instant").alias("requests"),
            peak["in_period"].alias("peak_requests"),
            (-peak["backwards"]).alias("peak_start_ms"),
            (peak["in_period"] > F.col("burst")).alias("over_limit"),
        )
        .drop("burst", "period_ms")
    )


def find_minimal_bursts(
    requests: DataFrame, max_wait_ms: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the smallest burst per client and quota type that keeps waits within ``max_wait_ms``."""
    min_bursts = find_min_bursts(
        admit_requests(requests, rules),
        QUOTA_KEYS,
        "arrival_ms",
        "period_ms",
        max_wait_ms,
    )
    return min_bursts.select(
        "quota_type", "client_id", "requests", "min_burst", "max_wait_ms"
    )


def burst_sweep(
    requests: DataFrame,
    candidates: Mapping[str, Sequence[int]],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute wait metrics and stale grant counts for each quota type's candidate bursts."""
    scenario_filters = {
        burst: F.col("quota_type").isin(
            [name for name in candidates if burst in candidates[name]]
        )
        for bursts in candidates.values()
        for burst in bursts
    }
    grants = throttle_scenarios(
        admit_requests(requests, rules), CLIENT_LIMITER, "burst", scenario_filters
    )
    per_client = grants.groupBy("quota_type", "burst", "client_id").agg(
        F.count("*").alias("grants"),
        delayed_count(),
        F.count_if(is_expired("grant_ms", rules.grace_ms)).alias("stale"),
        total_wait(),
        max_wait(),
    )
    return per_client.groupBy("quota_type", "burst").agg(
        *sum_columns("grants", "delayed"),
        F.count_if(F.col("delayed") > 0).alias("delayed_clients"),
        *sum_columns("stale", "total_wait_ms"),
        F.max("max_wait_ms").alias("max_wait_ms"),
    )


def grace_sweep(
    requests: DataFrame,
    candidates_ms: Sequence[int],
    policies: Sequence[Policy] = DEFAULT_RULES.policies,
) -> DataFrame:
    """Compute expired request counts and wait metrics for each candidate grace period."""
    routed = route_requests(requests, policies)
    scenario_filters = {grace: ~is_expired(grace_ms=grace) for grace in candidates_ms}
    expired = (
        routed.where(~scenario_filters[min(scenario_filters)])
        .withColumn(
            "grace_ms", F.explode(F.lit(list(scenario_filters)).cast("array<bigint>"))
        )
        .where(is_expired(grace_ms=F.col("grace_ms")))
    )
    decisions = throttle_scenarios(
        routed, CLIENT_LIMITER, "grace_ms", scenario_filters
    ).unionByName(expired, allowMissingColumns=True)
    per_client = decisions.groupBy("quota_type", "grace_ms", "client_id").agg(
        F.count_if(F.col("wait_ms").isNull()).alias("expired"),
        F.count("wait_ms").alias("granted"),
        delayed_count(),
        total_wait(),
    )
    return per_client.groupBy("quota_type", "grace_ms").agg(
        *sum_columns("expired"),
        F.count_if(F.col("expired") > 0).alias("expired_clients"),
        *sum_columns("granted", "delayed", "total_wait_ms"),
    )


def compare_refill_rules(
    requests: DataFrame, policy: Policy = GLOBAL_POLICY, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Compare each client's wait times under sliding log, fixed window and token bucket limiters.

    ``breaches`` counts the grants that push any sliding window of one period over the burst.
    """
    admitted = admit_requests(requests, Rules((policy,), grace_ms))
    arrivals = admitted.select("client_id", "arrival_ms", "request_id")
    limiter = Limiter(
        ["client_id"], "arrival_ms", ["request_id"], policy.burst, policy.period_ms
    )
    wait_aggs = (delayed_count(), total_wait(), max_wait())

    def summarize_grants(grants: DataFrame) -> DataFrame:
        window_counts = trailing_counts(
            grants, limiter.keys, "grant_ms", limiter.period_column, *wait_aggs
        )
        return window_counts.groupBy("client_id").agg(
            *sum_columns("delayed", "total_wait_ms"),
            F.max("max_wait_ms").alias("max_wait_ms"),
            F.sum(violation_count(limiter.burst_column)).alias("breaches"),
        )

    zero_violations = F.lit(0).alias("breaches")
    metrics_by_rule = {
        "sliding_log": throttle(arrivals, limiter)
        .groupBy("client_id")
        .agg(*wait_aggs, zero_violations),
        "fixed_window": summarize_grants(throttle_fixed_window(arrivals, limiter)),
        "token_bucket": summarize_grants(throttle_token_bucket(arrivals, limiter)),
    }
    labeled_metrics = (
        result.select(
            "client_id", F.lit(name).alias("refill_rule"), *result.columns[1:]
        )
        for name, result in metrics_by_rule.items()
    )
    return reduce(DataFrame.unionByName, labeled_metrics)


@leaves_only_its_result
def resend_cost(
    requests: DataFrame, within_ms: int = 5000, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare total wait with and without resends, for each client and quota type that has any.

    A resend repeats the client, cluster and deadline of a request at most ``within_ms`` earlier.
    """
    arrival = F.col("arrival_ms")
    deadline = F.col("expires_at_ms")
    # Requests without a deadline never count as resends, so give each a unique grouping key.
    admitted = admit_requests(requests, rules).withColumn(
        "loner", F.when(deadline.isNull(), F.col("request_id"))
    )
    flagged = with_running_aggregates(
        admitted,
        (*QUOTA_KEYS, "source_cluster", "expires_at_ms", "loner"),
        ["arrival_ms", "request_id"],
        {"previous_ms": running_max(arrival, inclusive=False)},
    ).select(
        *QUOTA_KEYS,
        "request_id",
        "arrival_ms",
        "burst",
        "period_ms",
        F.coalesce(arrival - F.col("previous_ms") <= within_ms, F.lit(False)).alias(
            "is_resend"
        ),
    )
    as_sent = F.col("as_sent")
    scenario_filters = {True: F.lit(True), False: ~F.col("is_resend")}
    return (
        throttle_scenarios(
            materialize(flagged), CLIENT_LIMITER, "as_sent", scenario_filters
        )
        .groupBy("quota_type", "client_id")
        .agg(
            F.count_if(as_sent).alias("requests"),
            F.count_if("is_resend").alias("resends"),
            F.sum(F.when(as_sent, F.col("wait_ms"))).alias("total_wait_ms"),
            F.sum(F.when(~as_sent, F.col("wait_ms"))).alias("wait_without_resends_ms"),
        )
        .where(F.col("resends") > 0)
    )
