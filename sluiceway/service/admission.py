"""Admission control: select the requests that match a policy and have not expired."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.times import MINUTE_MS
from sluiceway.operators.joins import broadcast_if_small
from sluiceway.rules import GRACE_MS, DEFAULT_RULES, Policy, Rules

MAX_INLINE_POLICIES = 16
_POLICY_COLUMN_TYPES = {"quota_type": "string", "burst": "int", "period_ms": "long"}


def with_policy(
    df: DataFrame, policies: Sequence[Policy], by: str = "request_key"
) -> DataFrame:
    """Set ``quota_type``, ``burst`` and ``period_ms`` from the policy that matches exactly.

    ``by`` is ``request_key`` or ``quota_type``. Rows that match no policy get nulls.
    """
    return df.withColumns(
        {
            name: F.coalesce(
                *(
                    F.when(F.col(by) == getattr(policy, by), getattr(policy, name))
                    for policy in policies
                )
            ).cast(data_type)
            for name, data_type in _POLICY_COLUMN_TYPES.items()
        }
    )


def route_requests(
    requests: DataFrame, policies: Sequence[Policy] | DataFrame = DEFAULT_RULES.policies
) -> DataFrame:
    """Keep the requests whose key has a policy, and add that policy's columns.

    A policy table must have one row per key; rows whose burst or period is below 1 are ignored.
    Small tables are inlined as a filter to allow predicate pushdown; larger ones are joined.
    """
    if isinstance(policies, DataFrame):
        is_valid = (F.col("burst") >= 1) & (F.col("period_ms") >= 1)
        valid_policies = policies.where(is_valid).select(
            "request_key", *_POLICY_COLUMN_TYPES
        )
        policies = [
            Policy(*row) for row in valid_policies.head(MAX_INLINE_POLICIES + 1)
        ]
        if not 0 < len(policies) <= MAX_INLINE_POLICIES:
            return requests.join(broadcast_if_small(valid_policies), "request_key")
    has_policy = F.col("request_key").isin([policy.request_key for policy in policies])
    return with_policy(requests.where(has_policy), policies)


def is_expired(
    time_col: str = "arrival_ms", grace_ms: Column | int = GRACE_MS
) -> Column:
    """Return whether ``time_col`` is past the deadline plus grace period; false if no deadline."""
    # Subtract the grace period from the timestamp: adding it to the maximum deadline overflows.
    deadline = F.col("expires_at_ms")
    return deadline.isNotNull() & (deadline < F.col(time_col) - grace_ms)


def is_late_arriving(threshold_ms: int = MINUTE_MS) -> Column:
    """Return whether a request's ingestion lag exceeds the threshold for a regular load."""
    return F.col("landed_ms") > F.col("arrival_ms") + threshold_ms


def drop_expired(
    requests: DataFrame, time_col: str = "arrival_ms", grace_ms: int = GRACE_MS
) -> DataFrame:
    """Drop expired requests so that they consume no quota."""
    return requests.where(~is_expired(time_col, grace_ms))


def admit_requests(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the unexpired requests that match a policy, with that policy's columns."""
    return drop_expired(
        route_requests(requests, rules.policies), grace_ms=rules.grace_ms
    )
