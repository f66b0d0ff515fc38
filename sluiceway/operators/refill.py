"""Alternatives to the plain sliding log for limiting a key to ``burst`` grants per period.

Like ``throttle``, each adds ``grant_ms`` and ``wait_ms`` to a DataFrame.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.operators import kernels
from sluiceway.operators.sequential import apply_rule
from sluiceway.operators.throttle import (
    Limiter,
    throttle,
    throttle_and_flag_busy_periods,
)
from sluiceway.sources.scratch import materialize


def throttle_with_deadlines(
    rows: DataFrame, limiter: Limiter, deadline: Column
) -> DataFrame:
    """Apply a sliding log rate limit, shedding rows that would be granted after their deadline.

    Shed rows get a null grant and consume no quota. Shedding only makes other grants earlier, so a
    busy period in which the plain throttle misses no deadline is unchanged. Only the remaining busy
    periods are processed row by row.
    """
    misses_deadline = F.col("grant_ms") > deadline
    baseline_df = materialize(
        throttle_and_flag_busy_periods(rows, limiter, "_sheds", misses_deadline)
    )
    affected_df = baseline_df.where("_sheds").select(rows.columns)
    recomputed_df = apply_rule(
        affected_df, limiter, kernels.SheddingSlidingLog, deadline
    )
    return (
        baseline_df.where("NOT _sheds")
        .select(recomputed_df.columns)
        .union(recomputed_df)
    )


def throttle_fixed_window(rows: DataFrame, limiter: Limiter) -> DataFrame:
    """Apply a fixed window rate limit of ``burst`` grants per window.

    A grant outside any window starts a new window that lasts one period.
    """
    return apply_rule(rows, limiter, kernels.FixedWindow)


def throttle_token_bucket(rows: DataFrame, limiter: Limiter) -> DataFrame:
    """Apply a token bucket rate limit. The bucket starts full and refills evenly over a period.

    This is equivalent to spacing rows one refill interval apart and granting each up to
    ``burst - 1`` intervals early. Burst and period must be numbers, with period divisible by burst.
    """
    burst, period = limiter.burst, limiter.period
    if (
        isinstance(burst, str)
        or isinstance(period, str)
        or period % burst
        or limiter.served_by
    ):
        raise ValueError(
            "a token bucket needs a whole refill interval and rows served by time"
        )
    refill_interval = period // burst
    arrival = F.col(limiter.time)
    grant = F.greatest(arrival, F.col("grant_ms") - (period - refill_interval))
    return throttle(rows, replace(limiter, burst=1, period=refill_interval)).select(
        *rows.columns, grant.alias("grant_ms"), (grant - arrival).alias("wait_ms")
    )
