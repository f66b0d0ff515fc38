"""Jobs that process raw records captured from the request topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.loads.ingest import RequestStore
from sluiceway.service import envelopes
from sluiceway.service.capture import replay_capture
from sluiceway.service.envelopes import RECORD_ID_COLUMNS
from sluiceway.sources import broker
from sluiceway.sources.scratch import scratch_folder
from sluiceway.sources.tables import get_table_path


def _read_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    return broker.read_requests(spark, get_table_path(data_dir, "request_envelopes"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured record's key, arrival time and payload size, without deduplicating."""
    payload_size = F.octet_length("msg_value").alias("payload_bytes")
    extracted = envelopes.extract_key_and_arrival(_read_capture(spark, data_dir))
    return extracted.select(
        *RECORD_ID_COLUMNS, "topic", "request_key", "arrival_ms", payload_size
    )


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each captured record's deadline and flag malformed payloads."""
    decoded = envelopes.decode_payload(_read_capture(spark, data_dir))
    return decoded.select(*RECORD_ID_COLUMNS, "expires_at_ms", "is_malformed")


def extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the client id and source cluster from each captured record's headers."""
    extracted = envelopes.extract_headers(_read_capture(spark, data_dir))
    return extracted.select(*RECORD_ID_COLUMNS, "client_id", "source_cluster")


def ingest_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest captured records into request and quarantine tables, and return the rows of both."""
    store = RequestStore(scratch_folder(spark, "ingest"))
    store.load(_read_capture(spark, data_dir))
    return store.all_records()


def quota_service_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the capture through the full service in batch mode, accounting for every record."""
    output = scratch_folder(spark, "service-replay")
    return replay_capture(
        spark, get_table_path(data_dir, "request_envelopes"), output.path
    )
