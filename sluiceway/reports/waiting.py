"""Reports on wait times, the most delayed clients, and used or wasted quota.

``grants`` is the result of ``grant_requests`` and ``decisions`` that of ``decide_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.aggregates import (
    delayed_count,
    max_wait,
    sum_columns,
    total_wait,
)
from sluiceway.functions.times import MINUTE_MS, floor_div, floor_to, utc_date
from sluiceway.operators.quantiles import value_distribution, percentile
from sluiceway.operators.ranking import top_n_per_group
from sluiceway.rules import GRACE_MS
from sluiceway.service.admission import is_expired


def summarize_clients(decisions: DataFrame, grace_ms: int = GRACE_MS) -> DataFrame:
    """Summarize waits and expired, granted, delayed and stale counts per client and quota type."""
    return decisions.groupBy("quota_type", "client_id").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("grant_ms").isNull()).alias("expired"),
        F.count("grant_ms").alias("granted"),
        delayed_count(),
        F.count_if(is_expired("grant_ms", grace_ms)).alias("stale"),
        total_wait(),
        max_wait(),
    )


def roll_up_outcomes(decisions: DataFrame) -> DataFrame:
    """Roll up outcomes by date, quota type and cluster. ``depth`` counts the grouped columns."""
    dimensions = ("arrival_date", "quota_type", "source_cluster")
    per_client = (
        decisions.withColumn("arrival_date", utc_date("arrival_ms"))
        .groupBy(*dimensions, "client_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("grant_ms").isNull()).alias("expired"),
            delayed_count(),
            total_wait(),
        )
    )
    rolled_up = per_client.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        *sum_columns("requests"),
        F.count_distinct("client_id").alias("clients"),
        *sum_columns("expired", "delayed", "total_wait_ms"),
    )
    return rolled_up.select(
        "depth", *(name for name in rolled_up.columns if name != "depth")
    )


def stale_grants(grants: DataFrame, grace_ms: int = GRACE_MS) -> DataFrame:
    """Return grants issued after their request expired (wasted quota), with ``overdue_ms``."""
    overdue = F.col("grant_ms") - grace_ms - F.col("expires_at_ms")
    return grants.where(is_expired("grant_ms", grace_ms)).select(
        "request_id",
        "quota_type",
        "client_id",
        "source_cluster",
        "grant_ms",
        "wait_ms",
        overdue.alias("overdue_ms"),
    )


def wait_percentiles(
    grants: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact wait time percentiles, maximum and mean per arrival date and quota type."""
    group_keys = ("arrival_date", "quota_type")
    distribution = value_distribution(
        grants.withColumn("arrival_date", utc_date("arrival_ms")), group_keys, "wait_ms"
    )
    wait_sum = F.sum(F.col("wait_ms").cast("decimal(19, 0)") * F.col("frequency"))
    return distribution.groupBy(*group_keys).agg(
        F.sum("frequency").alias("grants"),
        *(
            percentile("wait_ms", percent).alias(f"p{percent}_ms")
            for percent in percentiles
        ),
        max_wait(),
        (wait_sum.cast("double") / F.sum("frequency")).alias("mean_wait_ms"),
    )


def top_delayed_clients(grants: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top clients by total wait per arrival date and quota type, with their share."""
    group_keys = ("arrival_date", "quota_type")
    per_client = (
        grants.where(F.col("wait_ms") > 0)
        .groupBy(
            utc_date("arrival_ms").alias("arrival_date"), "quota_type", "client_id"
        )
        .agg(delayed_count(), total_wait())
    )
    share = F.col("total_wait_ms") / F.col("group_total")
    return top_n_per_group(
        per_client, group_keys, "total_wait_ms", "client_id", top_n
    ).select(
        *group_keys,
        "place",
        "client_id",
        "delayed",
        "total_wait_ms",
        share.alias("wait_share"),
    )


def quota_utilization(grants: DataFrame) -> DataFrame:
    """Compute utilization and the number of saturated periods per client, quota type and minute."""
    burst, period = F.col("burst"), F.col("period_ms")
    group_keys = ("quota_type", "client_id", "minute_ms")
    per_period = (
        grants.withColumn("minute_ms", floor_to("grant_ms", MINUTE_MS))
        .groupBy(
            *group_keys,
            burst,
            period,
            floor_div(F.col("grant_ms") - F.col("minute_ms"), period),
        )
        .agg(F.count("*").alias("grants"))
    )
    capacity = burst.cast("long") * MINUTE_MS / period
    return (
        per_period.groupBy(*group_keys, burst, period)
        .agg(
            *sum_columns("grants"),
            F.count_if(F.col("grants") == burst).alias("full_periods"),
        )
        .select(
            *group_keys,
            "grants",
            (F.col("grants") / capacity).alias("utilization"),
            "full_periods",
        )
    )
