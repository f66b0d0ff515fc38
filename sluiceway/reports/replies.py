"""Audits of a live service, based on replies observed on the network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.times import HOUR_MS, floor_to
from sluiceway.operators.asof import with_enclosing_marks
from sluiceway.operators.quantiles import value_distribution, percentile
from sluiceway.operators.sliding import trailing_counts
from sluiceway.rules import DEFAULT_RULES, Rules
from sluiceway.service.admission import is_expired, route_requests, with_policy

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def get_first_replies(replies_df: DataFrame) -> DataFrame:
    """Return the earliest ``reply_ms`` for each non-null ``request_id``."""
    valid_df = replies_df.where(F.col("request_id").isNotNull())
    return valid_df.groupBy("request_id").agg(F.min("reply_ms").alias("reply_ms"))


def reconcile_requests_with_replies(
    requests_df: DataFrame, replies_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign a status to each request ID in either input. Duplicate replies count once.

    Admitted requests are ``missing``, ``answered`` or ``doubled``. Other requests are ``ignored``,
    or ``unexpected`` if they got a reply. Replies with no matching request are marked ``orphan``.
    """
    is_admitted = F.col("quota_type").isNotNull() & ~is_expired(grace_ms=rules.grace_ms)
    flagged_requests_df = with_policy(requests_df, rules.policies).select(
        "request_id", "arrival_ms", is_admitted.alias("expects_reply")
    )
    reply_stats_df = (
        replies_df.where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            F.count_distinct("reply_ms").alias("replies"),
            F.min("reply_ms").alias("first_reply_ms"),
        )
    )
    expects_reply = F.col("expects_reply")
    reply_count = F.coalesce("replies", F.lit(0))
    status = (
        F.when(expects_reply.isNull(), "orphan")
        .when(
            ~expects_reply, F.when(reply_count == 0, "ignored").otherwise("unexpected")
        )
        .when(reply_count == 0, "missing")
        .when(reply_count == 1, "answered")
        .otherwise("doubled")
    )
    return flagged_requests_df.join(reply_stats_df, "request_id", "full").select(
        "request_id",
        status.alias("status"),
        reply_count.alias("replies"),
        "first_reply_ms",
        (F.col("first_reply_ms") - F.col("arrival_ms")).alias("latency_ms"),
    )


def find_limit_violations(
    replies_df: DataFrame, restarts_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the timestamps at which a client's replies in the trailing period exceeded its limit.

    ``after_restart`` flags violations explained by a restart in that period, which resets limiters.
    """
    sent_df = with_policy(
        replies_df.where(F.col("client_id").isNotNull()).distinct(),
        rules.policies,
        by="quota_type",
    ).where(F.col("burst").isNotNull())
    period = F.col("period_ms")
    violations_df = (
        trailing_counts(
            sent_df,
            ("quota_type", "client_id", "burst", "period_ms"),
            "reply_ms",
            period,
        )
        .withColumn("excess", F.col("in_period") - F.col("burst"))
        .where(F.col("excess") > 0)
    )
    after_restart = F.coalesce(
        F.col("previous_mark") > F.col("reply_ms") - period, F.lit(False)
    )
    return with_enclosing_marks(
        violations_df, "reply_ms", restarts_df.select("restarted_ms")
    ).select(
        "quota_type",
        "client_id",
        "reply_ms",
        F.col("in_period").alias("replies_in_period"),
        "excess",
        after_restart.alias("after_restart"),
    )


def compute_hourly_reply_lag(grants_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Summarize the lag from computed grant to first observed reply, per quota type and hour."""
    group_keys = ("quota_type", "hour_ms")
    lags_df = grants_df.join(
        get_first_replies(replies_df), "request_id", "left"
    ).select(
        "quota_type",
        floor_to("grant_ms", HOUR_MS).alias("hour_ms"),
        (F.col("reply_ms") - F.col("grant_ms")).alias("lag_ms"),
    )
    lag = F.col("lag_ms")
    frequency = F.col("frequency")
    return (
        value_distribution(lags_df, group_keys, "lag_ms")
        .groupBy(*group_keys)
        .agg(
            F.sum(frequency).alias("grants"),
            F.sum(F.when(lag.isNotNull(), frequency).otherwise(0)).alias("answered"),
            F.sum(F.when(lag < 0, frequency).otherwise(0)).alias("early"),
            percentile("lag_ms", 50).alias("median_lag_ms"),
            F.max(lag).alias("max_lag_ms"),
        )
    )


def estimate_latency_percentiles(
    requests_df: DataFrame,
    replies_df: DataFrame,
    percentiles: tuple[int, ...] = (50, 95, 99),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate percentiles of the latency from arrival to first reply, per quota type and cluster."""
    latency = F.col("reply_ms") - F.col("arrival_ms")
    estimates = F.percentile_approx(
        latency, [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        route_requests(requests_df, rules.policies)
        .join(get_first_replies(replies_df), "request_id")
        .groupBy("quota_type", "source_cluster")
        .agg(
            F.count("*").alias("answered"),
            *(estimates[i].alias(f"p{pct}_ms") for i, pct in enumerate(percentiles)),
        )
    )
