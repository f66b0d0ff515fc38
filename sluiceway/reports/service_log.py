"""What the text log of a live service tells about its decisions, waits and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.log_lines import (
    DECISION_LOG_TEMPLATES,
    FAILED_START_LINE,
    STARTED_LINE,
    parse_event_type,
    parse_decision,
)
from sluiceway.operators.slices import running_max, running_sum, with_running_aggregates
from sluiceway.rules import DEFAULT_RULES, Rules
from sluiceway.sources.scratch import materialize


def parse_logged_decisions(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per line that states a decision in full. Copies of a line count once."""
    quota_types = [policy.quota_type for policy in rules.policies]
    # As a generator, the line is not parsed again for the filter.
    fields = F.inline(F.array(parse_decision(F.col("message"), quota_types)))
    return (
        log.select("*", fields)
        .where(F.col("event").isNotNull())
        .select(
            "run_id",
            "line_no",
            "event",
            F.unix_millis("logged_at").alias("event_ms"),
            "quota_type",
            "client_id",
            "source_cluster",
        )
        .distinct()
    )


def compute_logged_waits(decisions: DataFrame) -> DataFrame:
    """Each ``incoming`` line with the ``granted`` line that closes it, and the time between.

    Lines carry no request id, so within a run, type, client and cluster they are paired first in,
    first out. The n-th incoming line holds ticket n. A granted line calls the next ticket, unless
    none is open; such stray lines number as many as grants were ever ahead of arrivals.
    """
    queue = ("run_id", "client_id", "quota_type", "source_cluster")
    is_incoming = F.col("event") == "incoming"
    arrivals = F.col("arrivals")
    grants = F.col("grants")
    counted = with_running_aggregates(
        materialize(decisions.where(F.col("event") != "expired")),
        queue,
        ["line_no"],
        {
            "arrivals": running_sum(is_incoming.cast("long")),
            "grants": running_sum((~is_incoming).cast("long")),
        },
        {"strays": running_max(F.greatest(grants - arrivals, F.lit(0)))},
    )
    # A stray line repeats the ticket that was called last, so the first caller is the one.
    ticket = F.when(is_incoming, arrivals).otherwise(grants - F.col("strays"))
    opening, closing = (
        F.when(side, F.col("line_no")) for side in (is_incoming, ~is_incoming)
    )
    return (
        counted.groupBy(*queue, ticket)
        .agg(
            F.min(opening).alias("line_no"),
            F.min(closing).alias("granted_line_no"),
            (F.min_by("event_ms", closing) - F.min_by("event_ms", opening)).alias(
                "wait_ms"
            ),
        )
        .where(F.col("line_no").isNotNull())
        .select(
            "run_id", "line_no", "quota_type", "client_id", "granted_line_no", "wait_ms"
        )
    )


def summarize_runs(log: DataFrame) -> DataFrame:
    """Per run of the service: whether it started, what it handled and what it left unanswered."""
    message, kind = F.col("message"), F.col("kind")
    kind_of_line = (
        F.when(message == FAILED_START_LINE, "failed")
        .when(message == STARTED_LINE, "started")
        .otherwise(parse_event_type(message))
    )
    lines = log.select(
        "run_id",
        "line_no",
        F.unix_millis("logged_at").alias("at_ms"),
        kind_of_line.alias("kind"),
    ).distinct()
    start_status = (
        F.when(F.bool_or(kind == "failed"), "failed")
        .when(F.bool_or(kind == "started"), "started")
        .otherwise("unknown")
    )
    return (
        lines.groupBy("run_id")
        .agg(
            start_status.alias("start_status"),
            F.count("*").alias("lines"),
            F.min("at_ms").alias("first_ms"),
            F.max("at_ms").alias("last_ms"),
            *(
                F.count_if(kind == event).alias(event)
                for event in DECISION_LOG_TEMPLATES
            ),
        )
        .withColumn(
            "unanswered", F.greatest(F.col("incoming") - F.col("granted"), F.lit(0))
        )
    )
