"""From raw broker records to requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.messages import (
    get_header_text,
    parse_json_integer,
    decode_utf8,
)
from sluiceway.sources.schemas import HEADERS_TYPE

RECORD_ID_COLUMNS = ("msg_partition", "msg_offset")

REQUEST_SCHEMA = """
    msg_partition INT, msg_offset BIGINT, request_key STRING, client_id STRING,
    source_cluster STRING, arrival_ms BIGINT, expires_at_ms BIGINT, is_malformed BOOLEAN
"""
RAW_SCHEMA = f"msg_key BINARY, msg_value BINARY, headers {HEADERS_TYPE}"
RAW_COLUMNS = ("msg_key", "msg_value", "headers")


@dataclass(frozen=True)
class WireFormat:
    """The names under which senders put a request's fields into a record."""

    deadline_field: str = "requestExpiresAt"
    client_header: str = "client_id"
    cluster_header: str = "source_cluster"


DEFAULT_WIRE_FORMAT = WireFormat()


def extract_key_and_arrival(envelopes: DataFrame) -> DataFrame:
    """Add ``request_key``, the key as text, and ``arrival_ms``, the broker's time."""
    return envelopes.withColumns(
        {
            "request_key": decode_utf8(F.col("msg_key")),
            "arrival_ms": F.unix_millis("msg_timestamp"),
        }
    )


def extract_headers(
    envelopes: DataFrame, wire: WireFormat = DEFAULT_WIRE_FORMAT
) -> DataFrame:
    """Add ``client_id`` and ``source_cluster``. Of repeated headers the last counts."""
    headers = F.col("headers")
    return envelopes.withColumns(
        {
            "client_id": get_header_text(headers, wire.client_header),
            "source_cluster": get_header_text(headers, wire.cluster_header),
        }
    )


def decode_payload(
    envelopes: DataFrame, wire: WireFormat = DEFAULT_WIRE_FORMAT
) -> DataFrame:
    """Add ``expires_at_ms`` and ``is_malformed``, which tells a bad payload from no deadline."""
    deadline = parse_json_integer(F.col("msg_value"), wire.deadline_field)
    # As a generator, the payload is not parsed again for each filter that uses the result.
    return envelopes.select(
        "*", F.inline(F.array(deadline)).alias("expires_at_ms", "is_malformed")
    )


def decode_envelopes(
    envelopes: DataFrame, wire: WireFormat = DEFAULT_WIRE_FORMAT
) -> DataFrame:
    """Each record as a request, with its raw key, value and headers beside it."""
    decoded = decode_payload(
        extract_headers(extract_key_and_arrival(envelopes), wire), wire
    )
    return decoded.drop("topic", "msg_timestamp", "timestamp_type")


def get_rejection_reason() -> Column:
    """Why a decoded record is no request, ``malformed`` or ``no_client``; null if it is one."""
    return F.when(F.col("is_malformed"), "malformed").when(
        F.col("client_id").isNull(), "no_client"
    )


def deduplicate_records(records: DataFrame, keep_raw: Column) -> DataFrame:
    """Merge each record's copies. Raw bytes cross the shuffle only where ``keep_raw`` holds."""
    slim = records.withColumns(
        {name: F.when(keep_raw, F.col(name)) for name in RAW_COLUMNS}
    )
    return slim.distinct()
