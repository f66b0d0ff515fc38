"""Build and parse Kafka reply records. A reply has no payload; receiving one signals the grant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.functions.messages import (
    build_kafka_headers,
    get_header_text,
    encode_utf8,
    decode_utf8,
)
from sluiceway.sources.schemas import HEADERS_TYPE

REPLY_SCHEMA = f"key BINARY, value BINARY, headers {HEADERS_TYPE}"
_ID_SEPARATOR = ":"


def build_responses(
    grants: DataFrame,
    identity: Sequence[str] = ("request_id",),
    **extra_headers: Column,
) -> DataFrame:
    """Build one reply per grant, keyed by quota type.

    The ``request_id`` header is the correlation ID. It holds the ``identity`` columns joined by
    colons, such as ``3:1200`` for a partition and offset.
    """
    headers = {
        "request_id": F.concat_ws(_ID_SEPARATOR, *identity),
        "client_id": F.col("client_id"),
        "source_cluster": F.col("source_cluster"),
        "grant_ms": F.col("grant_ms"),
    }
    return grants.select(
        encode_utf8(F.col("quota_type")).alias("key"),
        F.lit(None).cast("binary").alias("value"),
        build_kafka_headers(headers | extra_headers).alias("headers"),
    )


def parse_responses(
    replies: DataFrame,
    identity: str = "request_id BIGINT",
    times: Sequence[str] = ("grant_ms",),
) -> DataFrame:
    """Parse replies into columns. ``identity`` is the schema of the ``request_id`` header parts."""
    headers = F.col("headers")
    id_parts = F.split(get_header_text(headers, "request_id"), _ID_SEPARATOR)
    return replies.select(
        *(
            F.get(id_parts, index).cast(field.dataType).alias(field.name)
            for index, field in enumerate(StructType.fromDDL(identity))
        ),
        decode_utf8(F.col("key")).alias("quota_type"),
        get_header_text(headers, "client_id").alias("client_id"),
        get_header_text(headers, "source_cluster").alias("source_cluster"),
        *(get_header_text(headers, name).cast("long").alias(name) for name in times),
        F.col("value").isNotNull().alias("has_payload"),
    )
