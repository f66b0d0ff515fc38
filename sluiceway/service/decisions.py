"""The decision log: event rows recording how the service handled each request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.log_lines import decision_log_level, render_decision

DECISION_SCHEMA = """
    event STRING, level STRING, event_ms BIGINT, quota_type STRING, client_id STRING,
    source_cluster STRING, message STRING
"""


def build_decision_log(
    decisions: DataFrame, id_cols: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Emit ``incoming`` and ``granted`` for each request with a ``grant_ms``, else ``expired``."""
    events = F.when(F.col("grant_ms").isNull(), F.lit(["expired"])).otherwise(
        F.lit(["incoming", "granted"])
    )
    event = F.col("event")
    context_cols = [
        F.col(name) for name in ("quota_type", "client_id", "source_cluster")
    ]
    event_ms = F.when(event == "granted", F.col("grant_ms")).otherwise(
        F.col("arrival_ms")
    )
    return decisions.withColumn("event", F.explode(events)).select(
        *id_cols,
        event,
        decision_log_level(event).alias("level"),
        event_ms.alias("event_ms"),
        *context_cols,
        render_decision(event, *context_cols).alias("message"),
    )
