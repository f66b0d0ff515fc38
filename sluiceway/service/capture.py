"""Run the whole service as one batch job over a stored capture of the request topic."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.operators.throttle import throttle
from sluiceway.rules import DEFAULT_RULES, Rules
from sluiceway.service.envelopes import (
    RECORD_ID_COLUMNS,
    DEFAULT_WIRE_FORMAT,
    WireFormat,
    decode_envelopes,
)
from sluiceway.service.outcomes import (
    RECORD_LIMITER,
    select_granted_records,
    is_granted,
    classify_records,
    build_service_outputs,
)
from sluiceway.sources.broker import read_requests, validate_no_feedback_loop
from sluiceway.sources.folders import Folder, publish_all


def replay_capture(
    spark: SparkSession,
    capture_path: str,
    output_path: str,
    rules: Rules = DEFAULT_RULES,
    wire: WireFormat = DEFAULT_WIRE_FORMAT,
) -> DataFrame:
    """Replay a capture and return every record with its ``outcome`` and ``grant_ms``.

    Writes the tables ``records``, ``grants``, ``replies``, ``decisions`` and ``rejected`` to the
    output folder. Reruns are idempotent and write only the missing tables. Raises
    ``FileExistsError`` if the folder holds outputs from a different capture or configuration.
    """
    validate_no_feedback_loop(spark, capture_path, output_path)
    envelopes = read_requests(spark, capture_path)
    output = Folder(spark, output_path)
    size = Folder(spark, capture_path).size_in_bytes()
    _claim_output_folder(
        output, repr((sorted(envelopes.inputFiles()), size, rules, wire))
    )

    classified = (output / "records").publish(
        classify_records(decode_envelopes(envelopes, wire), rules)
    )
    grants = (output / "grants").publish(
        throttle(select_granted_records(classified), RECORD_LIMITER)
    )
    publish_all(
        {
            output / name: df
            for name, df in build_service_outputs(classified, grants).items()
        }
    )

    columns = (
        "quota_type",
        "client_id",
        "source_cluster",
        "arrival_ms",
        "outcome",
        "grant_ms",
    )
    return (
        grants.withColumn("outcome", F.lit("granted"))
        .unionByName(classified.where(~is_granted()), allowMissingColumns=True)
        .select(*RECORD_ID_COLUMNS, *columns)
    )


def _claim_output_folder(output: Folder, job_signature: str) -> None:
    """Create this job's ownership marker in the folder, or raise if another job owns it."""
    marker_dir = output / "_made_from"
    job_marker = marker_dir / hashlib.sha256(job_signature.encode()).hexdigest()
    if marker_dir.exists() and not job_marker.exists():
        raise FileExistsError(
            f"{output.path} holds the outputs of other input or settings"
        )
    job_marker.create()
