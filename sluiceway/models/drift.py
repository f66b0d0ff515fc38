"""Estimate each cluster's clock drift from the request deadlines it sends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.times import DAY_MS, MINUTE_MS
from sluiceway.rules import GRACE_MS


def fit_clock_drift(
    routed: DataFrame, min_lead_ms: int = -GRACE_MS, max_lead_ms: int = MINUTE_MS
) -> DataFrame:
    """Fit the least-squares slope of lead time (deadline - arrival) per cluster, in ms per day.

    Clients choose their own timeouts, so each client and key has its own intercept. Lead times
    outside the given range indicate outages or incorrect units and are excluded.

    Epoch timestamps are large relative to their spread. To avoid precision loss, sums are computed
    as exact decimals and shifted to each group's first arrival before being cast to double.
    """
    arrival = F.col("arrival_ms")
    deadline = F.col("expires_at_ms")
    x = arrival.cast("decimal(16, 0)")
    y = deadline - arrival
    n = F.count("*").cast("decimal(15, 0)")
    origin = F.min(x)
    sum_x = F.sum(x) - n * origin
    moments = {
        "n": n,
        "x": sum_x,
        "y": F.sum(y),
        "xx": F.sum(x * x) - origin * (F.sum(x) + sum_x),
        "xy": F.sum(x * y) - origin * F.sum(y),
    }
    sender_moments = (
        routed.where(F.col("source_cluster").isNotNull())
        .where(deadline.between(arrival + min_lead_ms, arrival + max_lead_ms))
        .groupBy("source_cluster", "client_id", "quota_type")
        .agg(*(moment.cast("double").alias(name) for name, moment in moments.items()))
    )
    slope = F.try_divide(F.expr("sum(xy - x * y / n)"), F.expr("sum(xx - x * x / n)"))
    return sender_moments.groupBy("source_cluster").agg(
        F.sum("n").cast("long").alias("samples"),
        (slope * DAY_MS).alias("drift_ms_per_day"),
    )
