"""Column expressions for formatting and parsing the service's log lines."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Service log messages. Each decision template takes the quota type, client and cluster.
DECISION_LOG_TEMPLATES = {
    "expired": "Incoming expired '%s' quota request from client '%s' in cluster %s, ignoring",
    "incoming": "Incoming '%s' quota request from client '%s' in cluster %s",
    "granted": "Granted '%s' quota request for client '%s' in cluster %s",
}
DECISION_LEVELS = {"expired": "INFO", "incoming": "DEBUG", "granted": "DEBUG"}
UNKNOWN_CLUSTER = "null"
STARTED_LINE = "Initialization done!"
FAILED_START_LINE = "Error initializing Kafka"


def decision_log_level(event: Column) -> Column:
    """Return the log level for an event."""
    return F.coalesce(
        *(F.when(event == name, level) for name, level in DECISION_LEVELS.items())
    )


def render_decision(
    event: Column, quota_type: Column, client: Column, cluster: Column
) -> Column:
    """Format the log line for an event. Values are inserted without escaping."""
    values = (quota_type, client, F.coalesce(cluster, F.lit(UNKNOWN_CLUSTER)))

    def render_template(template: str) -> Column:
        prefix, *suffixes = map(F.lit, template.split("%s"))
        return F.concat(
            prefix, *(part for pair in zip(values, suffixes) for part in pair)
        )

    return F.coalesce(
        *(
            F.when(event == name, render_template(template))
            for name, template in DECISION_LOG_TEMPLATES.items()
        )
    )


def parse_event_type(message: Column) -> Column:
    """Identify the event type from a log line's prefix, even if the line is truncated."""
    return F.coalesce(
        *(
            F.when(message.startswith(template.partition("%s")[0]), name)
            for name, template in DECISION_LOG_TEMPLATES.items()
        )
    )


def parse_decision(message: Column, quota_types: Sequence[str]) -> Column:
    """Parse a decision log line into ``struct(event, quota_type, client_id, source_cluster)``.

    Returns null if no template matches. Values are not escaped, so a line can be ambiguous, in
    which case the longest possible client name is matched.
    """
    capture_groups = ("(" + "|".join(map(re.escape, quota_types)) + ")", "(.*)", "(.*)")

    def parse_as_event(event: str) -> Column:
        pattern = r"(?s)\A" + DECISION_LOG_TEMPLATES[event] % capture_groups + r"\z"
        quota_type, client, cluster = (
            F.regexp_extract(message, pattern, n) for n in (1, 2, 3)
        )
        fields = F.struct(
            F.lit(event).alias("event"),
            quota_type.alias("quota_type"),
            client.alias("client_id"),
            F.nullif(cluster, F.lit(UNKNOWN_CLUSTER)).alias("source_cluster"),
        )
        return F.when(message.rlike(pattern), fields)

    return F.coalesce(*map(parse_as_event, DECISION_LOG_TEMPLATES))
