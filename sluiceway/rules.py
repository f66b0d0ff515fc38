"""Service configuration: a rate limit per message key and the grace period for deadlines."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """A per-client limit of ``burst`` grants per ``period_ms`` for requests with ``request_key``.

    ``quota_type`` is the policy's label in replies, logs and reports.
    """

    request_key: str
    quota_type: str
    burst: int
    period_ms: int

    def __post_init__(self) -> None:
        if self.burst < 1 or self.period_ms < 1:
            raise ValueError(f"burst and period must be at least 1: {self}")


# Default rate limits, and the deadline grace period that allows for producer clock drift.
GLOBAL_POLICY = Policy("global", "global", burst=50, period_ms=1000)
IDENTIFY_POLICY = Policy("identify", "identify", burst=1, period_ms=5000)
GRACE_MS = 5000


@dataclass(frozen=True)
class Rules:
    """A complete configuration of the service."""

    policies: tuple[Policy, ...] = (GLOBAL_POLICY, IDENTIFY_POLICY)
    grace_ms: int = GRACE_MS

    def __post_init__(self) -> None:
        keys = {policy.request_key for policy in self.policies}
        types = {policy.quota_type for policy in self.policies}
        if not 0 < len(self.policies) == len(keys) == len(types):
            raise ValueError(
                "rules need at least one policy, each with its own key and type"
            )
        if self.grace_ms < 0:
            raise ValueError(f"grace must not be negative: {self.grace_ms}")


DEFAULT_RULES = Rules()
