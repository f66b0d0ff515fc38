"""Decode raw envelopes into a request table and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.times import utc_date
from sluiceway.service.envelopes import (
    RAW_COLUMNS,
    RAW_SCHEMA,
    RECORD_ID_COLUMNS,
    REQUEST_SCHEMA,
    DEFAULT_WIRE_FORMAT,
    WireFormat,
    decode_envelopes,
    get_rejection_reason,
    deduplicate_records,
)
from sluiceway.session import run_concurrently
from sluiceway.sources.folders import Folder
from sluiceway.sources.scratch import materialize, scratch_scope

_DAY_COLUMN = "arrival_date"


class RequestStore:
    """Two tables partitioned by UTC arrival date that together hold each record exactly once.

    ``requests`` holds every record with a client and a parseable payload, regardless of its key or
    deadline. ``quarantine`` holds the rest, with their raw bytes and the rejection ``reason``.
    """

    def __init__(self, folder: Folder, wire: WireFormat = DEFAULT_WIRE_FORMAT) -> None:
        self._requests = folder / "requests"
        self._quarantine = folder / "quarantine"
        self._wire = wire

    @scratch_scope()
    def load(self, envelopes: DataFrame) -> None:
        """Append records not already stored. Inputs may overlap, but loads must run serially."""
        is_invalid = F.col("reason").isNotNull()
        decoded = decode_envelopes(envelopes, self._wire).withColumns(
            {"reason": get_rejection_reason(), _DAY_COLUMN: utc_date("arrival_ms")}
        )
        records = materialize(deduplicate_records(decoded, keep_raw=is_invalid))
        accepted = records.where(~is_invalid).drop("reason", *RAW_COLUMNS)
        run_concurrently(
            envelopes.sparkSession,
            lambda: _append_new_records(accepted, self._requests),
            lambda: _append_new_records(records.where(is_invalid), self._quarantine),
        )

    def requests(self) -> DataFrame:
        """Return the accepted requests."""
        return self._requests.read(f"{REQUEST_SCHEMA}, {_DAY_COLUMN} DATE")

    def quarantined(self) -> DataFrame:
        """Return the quarantined records."""
        return self._quarantine.read(
            f"{REQUEST_SCHEMA}, {RAW_SCHEMA}, reason STRING, {_DAY_COLUMN} DATE"
        )

    def all_records(self) -> DataFrame:
        """Union the decoded columns of both tables, with the source table name in ``stored_in``."""
        requests = (
            self.requests().drop(_DAY_COLUMN).withColumn("stored_in", F.lit("requests"))
        )
        quarantined = self.quarantined().withColumn("stored_in", F.lit("quarantine"))
        return requests.unionByName(quarantined.select(requests.columns))


def _append_new_records(records: DataFrame, table: Folder) -> None:
    if table.exists():
        # Duplicates share an arrival date, so prune the scan to the incoming date partitions.
        days = records.agg(F.collect_set(_DAY_COLUMN)).first()[0]
        existing = table.read(records.schema).where(F.col(_DAY_COLUMN).isin(days))
        records = records.join(existing, list(RECORD_ID_COLUMNS), "anti")
    # Rebalance to write well-sized files and split date partitions too large for one task.
    records.hint("rebalance", _DAY_COLUMN).write.partitionBy(_DAY_COLUMN).mode(
        "append"
    ).parquet(table.path)
