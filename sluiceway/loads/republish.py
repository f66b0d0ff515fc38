"""Convert the request log back into a raw topic to replay real traffic against the service."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.messages import build_kafka_headers, encode_utf8
from sluiceway.functions.times import floor_div
from sluiceway.operators.joins import broadcast_if_small
from sluiceway.operators.slices import running_sum, with_running_aggregates
from sluiceway.service.envelopes import DEFAULT_WIRE_FORMAT, WireFormat
from sluiceway.sources.broker import REQUEST_TOPIC
from sluiceway.sources.folders import Folder
from sluiceway.sources.scratch import materialize, scratch_scope

# Kafka's timestamp type for broker-assigned timestamps.
_LOG_APPEND_TIME = 1


@scratch_scope()
def republish(
    requests: DataFrame,
    capture: Folder,
    start_ms: int,
    partitions: int,
    wire: WireFormat = DEFAULT_WIRE_FORMAT,
) -> None:
    """Write requests as Kafka records, shifting timestamps so the first arrives at ``start_ms``.

    A client's records share a partition, and offsets start at 0 in arrival order. Shifted deadlines
    are clamped to the 64-bit range. Does nothing if the capture is already published.
    """
    if partitions < 1:
        raise ValueError(f"a topic needs at least one partition, not {partitions}")
    if capture.is_published():
        return
    first_arrival = F.min("arrival_ms").alias("first_ms")
    client_stats = materialize(
        requests.groupBy("client_id").agg(F.count("*").alias("records"), first_arrival)
    )
    total_records, first_ms = client_stats.agg(
        F.sum("records"), F.min("first_ms")
    ).first()
    assignments = broadcast_if_small(
        materialize(_partition_clients(client_stats, total_records or 1, partitions))
    )
    numbered = with_running_aggregates(
        requests.join(assignments, "client_id"),
        ["msg_partition"],
        ["arrival_ms", "request_id"],
        {"place": running_sum(F.lit(1))},
    )

    def shift_timestamp(time_column: str) -> Column:
        shifted = F.col(time_column).cast("decimal(21, 0)") + start_ms - (first_ms or 0)
        overflow_bound = F.when(shifted < 0, -(2**63)).when(shifted > 0, 2**63 - 1)
        return F.coalesce(shifted.try_cast("long"), overflow_bound)

    json_prefix = F.lit(f"{{{json.dumps(wire.deadline_field)}:")
    headers = {
        "request_id": F.col("request_id"),
        wire.client_header: F.col("client_id"),
        wire.cluster_header: F.col("source_cluster"),
    }
    capture.publish(
        numbered.select(
            (F.col("place") - 1).alias("msg_offset"),
            "msg_partition",
            F.lit(REQUEST_TOPIC).alias("topic"),
            encode_utf8(F.col("request_key")).alias("msg_key"),
            encode_utf8(
                F.concat(json_prefix, shift_timestamp("expires_at_ms"), F.lit("}"))
            ).alias("msg_value"),
            F.timestamp_millis(shift_timestamp("arrival_ms")).alias("msg_timestamp"),
            F.lit(_LOG_APPEND_TIME).alias("timestamp_type"),
            build_kafka_headers(headers).alias("headers"),
        )
    )


def _partition_clients(
    client_stats: DataFrame, total_records: int, partitions: int
) -> DataFrame:
    """Split the cumulative record count into equal ranges and assign clients by start offset.

    Unlike hash partitioning, this ensures no partition exceeds its share by more than one client.
    """
    hashed = client_stats.withColumn("draw", F.xxhash64("client_id"))
    record_count = F.col("records")
    cumulative = with_running_aggregates(
        hashed, [], ["draw", "client_id"], {"end": running_sum(record_count)}
    )
    partition_id = floor_div((F.col("end") - record_count) * partitions, total_records)
    return cumulative.select(
        "client_id", partition_id.cast("int").alias("msg_partition")
    )
