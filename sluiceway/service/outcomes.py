"""Classify records by outcome and build the service's three output tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.rules import DEFAULT_RULES, Rules
from sluiceway.service.admission import is_expired, with_policy
from sluiceway.service.decisions import DECISION_SCHEMA, build_decision_log
from sluiceway.service.envelopes import (
    RAW_COLUMNS,
    RAW_SCHEMA,
    RECORD_ID_COLUMNS,
    get_rejection_reason,
    deduplicate_records,
)
from sluiceway.service.grants import CLIENT_LIMITER
from sluiceway.service.replies import REPLY_SCHEMA, build_responses

RECORD_LIMITER = replace(CLIENT_LIMITER, tiebreak=RECORD_ID_COLUMNS)
RECORD_ID_SCHEMA = "msg_partition INT, msg_offset BIGINT"

OUTPUT_SCHEMAS = {
    "replies": REPLY_SCHEMA,
    "decisions": f"{RECORD_ID_SCHEMA}, {DECISION_SCHEMA}",
    "rejected": f"""
        {RECORD_ID_SCHEMA}, client_id STRING, arrival_ms BIGINT, reason STRING, {RAW_SCHEMA}
    """,
}


def is_granted() -> Column:
    """Return whether a classified record is granted quota."""
    return F.col("outcome") == "granted"


def is_rejected() -> Column:
    """Return whether a classified record is rejected as invalid or unroutable."""
    return ~F.col("outcome").isin("granted", "expired")


def classify_records(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the policy columns and ``outcome`` to decoded records, then deduplicate them.

    The outcome is the first match among ``malformed``, ``no_client``, ``unrouted``, ``expired``
    and ``granted``. Only rejected records keep their raw bytes.
    """
    routed_outcome = (
        F.when(F.col("quota_type").isNull(), "unrouted")
        .when(is_expired(grace_ms=rules.grace_ms), "expired")
        .otherwise("granted")
    )
    classified = with_policy(decoded, rules.policies).withColumn(
        "outcome", F.coalesce(get_rejection_reason(), routed_outcome)
    )
    return deduplicate_records(classified, keep_raw=is_rejected())


def select_granted_records(classified: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the granted records, with the columns that the limiter and later stages need."""
    required_cols = (
        "quota_type",
        "client_id",
        "source_cluster",
        "arrival_ms",
        "burst",
        "period_ms",
    )
    return classified.where(is_granted()).select(
        *RECORD_ID_COLUMNS, *required_cols, *extra_cols
    )


def build_service_outputs(
    classified: DataFrame, grants: DataFrame
) -> dict[str, DataFrame]:
    """Build the replies, decision log and rejected records, as defined in ``OUTPUT_SCHEMAS``."""
    expired = classified.where(F.col("outcome") == "expired")
    decisions = grants.unionByName(expired, allowMissingColumns=True)
    return {
        "replies": build_responses(grants, RECORD_ID_COLUMNS),
        "decisions": build_decision_log(decisions, RECORD_ID_COLUMNS),
        "rejected": classified.where(is_rejected()).select(
            *RECORD_ID_COLUMNS,
            "client_id",
            "arrival_ms",
            F.col("outcome").alias("reason"),
            *RAW_COLUMNS,
        ),
    }
