"""End-to-end Structured Streaming job for the quota service."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluiceway.functions.times import MINUTE_MS
from sluiceway.loads.ledger import GrantLedger, compute_horizon
from sluiceway.rules import DEFAULT_RULES, Rules
from sluiceway.service.decisions import build_decision_log
from sluiceway.service.envelopes import (
    RECORD_ID_COLUMNS,
    DEFAULT_WIRE_FORMAT,
    WireFormat,
    decode_envelopes,
)
from sluiceway.service.outcomes import (
    OUTPUT_SCHEMAS,
    RECORD_LIMITER,
    select_granted_records,
    classify_records,
    build_service_outputs,
)
from sluiceway.service.replies import build_responses
from sluiceway.session import run_concurrently
from sluiceway.sources.broker import (
    MAX_BATCH_RECORDS,
    Topic,
    validate_no_feedback_loop,
    send_responses,
    stream_requests,
)
from sluiceway.sources.folders import Folder, publish_all
from sluiceway.streaming.batches import RETAINED_VERSIONS, start_foreach_batch
from sluiceway.streaming.intake import DeduplicatingIngestor
from sluiceway.streaming.timers import WallClockRelease

# Maximum backward clock adjustment tolerated without needing already evicted limiter state.
_CLOCK_CORRECTION_MS = MINUTE_MS


class QuotaService:
    """Reads raw requests, drops invalid and expired ones, applies quotas, replies and logs.

    The classified ``records`` and each batch's ``grants`` are persisted first. The ``replies``,
    ``decisions``, ``rejected`` records and limiter ``state`` are derived from those two tables, so
    retries are idempotent: a replayed batch reuses its decisions and writes only missing outputs.

    Args:
        source: The request topic, or the path of a directory to watch for captured records.
        output: The directory for the output tables and the stream checkpoint.
        rules: The limits to apply.
        wire: The wire format used by request producers.
        wall_clock: Evaluate expiry and grants in processing time, as a live service requires.
            Replies and their ``granted`` log entries are then deferred to the :meth:`sender`.
            Otherwise each record's event time is used.
        judged_at_ms: Evaluate all records at this fixed time instead, e.g. the end of an outage.
        max_batch_records: Maximum batch size. A larger backlog is split and processed in order.
    """

    def __init__(
        self,
        source: Topic | str,
        output: Folder,
        rules: Rules = DEFAULT_RULES,
        wire: WireFormat = DEFAULT_WIRE_FORMAT,
        wall_clock: bool = False,
        judged_at_ms: int | None = None,
        max_batch_records: int = MAX_BATCH_RECORDS,
    ) -> None:
        validate_no_feedback_loop(output.spark, source, output.path)
        # Use the record timestamp to break ties between records evaluated at the same instant.
        limiter = replace(RECORD_LIMITER, tiebreak=("recorded_us", *RECORD_ID_COLUMNS))
        if judged_at_ms is not None:
            now = F.lit(judged_at_ms).cast("long")
        elif wall_clock:
            now = F.unix_millis(F.current_timestamp())
        else:
            now = F.unix_millis("msg_timestamp")
            limiter = RECORD_LIMITER
        time_cols = {"now_ms": now, "recorded_us": F.unix_micros("msg_timestamp")}
        envelopes_df = stream_requests(
            output.spark, source, max_batch_records
        ).withColumns(time_cols)
        decoded_df = decode_envelopes(envelopes_df, wire).drop("arrival_ms")
        self._stream = decoded_df.withColumnRenamed("now_ms", "arrival_ms")
        self._source = source
        self._output = output
        self._rules = rules
        self._wall_clock = wall_clock
        # A topic yields each offset once, but a capture may duplicate a record in any later file.
        needs_dedup = not isinstance(source, Topic)
        self._intake = DeduplicatingIngestor(
            output, limiter.order, max_batch_records, needs_dedup
        )
        schema = select_granted_records(
            classify_records(self._stream, rules), "recorded_us"
        ).schema
        self.ledger = GrantLedger(
            output, limiter, schema, keep_states=RETAINED_VERSIONS
        )

    def start(self) -> StreamingQuery:
        """Start processing requests, or resume from the checkpoint and saved limiter state."""
        return start_foreach_batch(self._stream, self._output, self._take_in)

    def sender(self, sink: Topic | str) -> WallClockRelease:
        """Return a job that sends each reply, with its ``sent_ms``, at its wall-clock grant time."""
        validate_no_feedback_loop(self._output.spark, self._source, sink)
        return WallClockRelease(
            self.ledger, self._output / "sending", partial(self._send, sink)
        )

    def read(self, table: str) -> DataFrame:
        """Read the ``replies``, ``decisions`` or ``rejected`` records written so far."""
        return (self._output / table).read(OUTPUT_SCHEMAS[table])

    def outcomes(self) -> DataFrame:
        """Return each processed record with its ``outcome``, ``grant_ms`` (if any) and ``batch``."""

        def read_with_batch_id(table: str, schema: str) -> DataFrame:
            return (self._output / table).read(f"{schema}, batch BIGINT")

        granted_df = read_with_batch_id("grants", self.ledger.schema.toDDL())
        expired_df = read_with_batch_id("decisions", OUTPUT_SCHEMAS["decisions"]).where(
            "event = 'expired'"
        )
        rejected_df = read_with_batch_id("rejected", OUTPUT_SCHEMAS["rejected"])
        outcome = F.coalesce("reason", "event", F.lit("granted")).alias("outcome")
        return (
            granted_df.unionByName(expired_df, allowMissingColumns=True)
            .unionByName(rejected_df, allowMissingColumns=True)
            .select(*RECORD_ID_COLUMNS, "client_id", outcome, "grant_ms", "batch")
        )

    def _take_in(self, records_df: DataFrame, micro_batch_id: int) -> None:
        for batch_id, classified_df in self._intake.batches(
            micro_batch_id, classify_records(records_df, self._rules)
        ):
            self._decide(classified_df, batch_id)

    def _decide(self, classified_df: DataFrame, batch_id: int) -> None:
        grants_df = self.ledger.grant(
            batch_id, select_granted_records(classified_df, "recorded_us")
        )
        outputs = build_service_outputs(classified_df, grants_df)
        # Event-time lateness is unbounded, so limiter state is only evicted in wall-clock mode.
        horizon = None
        if self._wall_clock:
            horizon = compute_horizon(self.ledger.clock(batch_id), _CLOCK_CORRECTION_MS)
            outputs["decisions"] = outputs["decisions"].where("event != 'granted'")
            del outputs["replies"]
        partitions = {
            (self._output / name).part("batch", batch_id): df
            for name, df in outputs.items()
        }
        run_concurrently(
            self._output.spark,
            lambda: self.ledger.close(batch_id, grants_df, horizon),
            lambda: publish_all(partitions),
        )

    def _send(self, sink: Topic | str, due_df: DataFrame, release_id: int) -> None:
        responses_df = build_responses(
            due_df, RECORD_ID_COLUMNS, sent_ms=F.col("released_ms")
        )
        send_responses(responses_df, sink, release_id)
        if self._wall_clock:
            # The sender's log partitions count down from -1 to avoid colliding with batch IDs.
            partition = (self._output / "decisions").part("batch", -1 - release_id)
            partition.publish(
                build_decision_log(due_df, RECORD_ID_COLUMNS).where("event = 'granted'")
            )
