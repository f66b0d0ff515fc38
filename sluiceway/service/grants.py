"""Compute grant times for the requests in a decoded log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.asof import with_enclosing_marks
from sluiceway.operators.refill import throttle_with_deadlines
from sluiceway.operators.throttle import Limiter, compute_closing_state, throttle
from sluiceway.rules import GRACE_MS, DEFAULT_RULES, Rules
from sluiceway.service.admission import (
    admit_requests,
    drop_expired,
    is_expired,
    route_requests,
)

# A client has one quota per type, which all of its clusters share.
QUOTA_KEYS = ("client_id", "quota_type")
CLIENT_LIMITER = Limiter(
    QUOTA_KEYS, "arrival_ms", ("request_id",), "burst", "period_ms"
)
_LIMITER_PER_KEY = replace(CLIENT_LIMITER, keys=("client_id", "request_key"))

GRANT_COLUMNS = (
    "request_id",
    "quota_type",
    "client_id",
    "source_cluster",
    "arrival_ms",
    "grant_ms",
    "wait_ms",
)


def make_client_limiter(*extra_keys: str) -> Limiter:
    """Return a client limiter with a separate quota per combination of ``extra_keys`` values."""
    return replace(CLIENT_LIMITER, keys=(*QUOTA_KEYS, *extra_keys))


def grant_requests(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Admit and throttle requests. A request that expires while queued is still granted."""
    return throttle(admit_requests(requests, rules), CLIENT_LIMITER)


def decide_requests(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return all requests that match a policy, either granted or expired (null ``grant_ms``)."""
    expired = route_requests(requests, rules.policies).where(
        is_expired(grace_ms=rules.grace_ms)
    )
    return grant_requests(requests, rules).unionByName(
        expired, allowMissingColumns=True
    )


def grant_by_policy_table(
    requests: DataFrame, policies: DataFrame, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Grant requests using a policy table. Each key has its own quota, even if types repeat."""
    admitted = route_requests(drop_expired(requests, grace_ms=grace_ms), policies)
    return throttle(admitted, _LIMITER_PER_KEY)


def grant_by_client_limits(
    requests: DataFrame, limits: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Grant requests using limit overrides per client and key, falling back to the policy."""
    overrides = limits.select(*_LIMITER_PER_KEY.keys, "burst", "period_ms")
    return throttle(
        admit_requests(requests, rules), _LIMITER_PER_KEY, overrides=overrides
    )


def grant_or_shed(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Grant requests, shedding any that would expire while queued to free quota for later ones.

    Adds ``outcome`` (``granted`` or ``shed``). Shed requests get null ``grant_ms`` and ``wait_ms``.
    """
    effective_deadline = F.try_add(F.col("expires_at_ms"), F.lit(rules.grace_ms))
    decisions = throttle_with_deadlines(
        admit_requests(requests, rules), CLIENT_LIMITER, effective_deadline
    )
    outcome = F.when(F.col("grant_ms").isNull(), "shed").otherwise("granted")
    return decisions.withColumn("outcome", outcome)


def grant_across_restarts(
    requests: DataFrame, restarts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Simulate grants for a service that keeps its limiter state and queue in memory only.

    Each restart resets quotas and begins a run identified by ``run_start_ms``. A request still
    queued at the next restart is flagged ``lost`` and has null ``grant_ms`` and ``wait_ms``.
    """
    with_run_bounds = with_enclosing_marks(
        admit_requests(requests, rules), "arrival_ms", restarts.select("restarted_ms")
    ).withColumnsRenamed({"previous_mark": "run_start_ms", "next_mark": "run_end_ms"})
    is_lost = F.coalesce(F.col("grant_ms") >= F.col("run_end_ms"), F.lit(False))
    return throttle(with_run_bounds, make_client_limiter("run_start_ms")).withColumns(
        {
            "lost": is_lost,
            **{name: F.when(~is_lost, F.col(name)) for name in ("grant_ms", "wait_ms")},
        }
    )


def snapshot_limiter_state(grants: DataFrame) -> DataFrame:
    """Return each limiter's state after these grants, from which ``throttle`` can resume.

    Adds ``next_free_ms``, the earliest time another request can be granted; it is null until the
    initial burst is exhausted.
    """
    is_exhausted = F.col("grants") >= F.col("burst")
    next_free = F.when(is_exhausted, F.col("recent_grants_ms")[0] + F.col("period_ms"))
    state = compute_closing_state(grants, make_client_limiter("burst", "period_ms"))
    return state.withColumn("next_free_ms", next_free).drop("burst", "period_ms")
