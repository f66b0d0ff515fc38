"""Request sources and reply sinks, backed by Kafka topics or Parquet folders."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from sluiceway.sources.folders import Folder
from sluiceway.sources.schemas import REQUEST_ENVELOPES_SCHEMA

# The environment variable for the Kafka bootstrap servers, and the default if it is unset.
BROKERS_ENV_VAR = "KAFKA_HOST"
DEFAULT_BROKERS = "localhost:9094"

KAFKA_FORMAT = "kafka"
REQUEST_TOPIC = "quota-requests"
REPLY_TOPIC = "quota-replies"

# Maximum number of records per micro-batch, regardless of backlog size.
MAX_BATCH_RECORDS = 50_000_000

_KAFKA_TO_ENVELOPE_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
}


def configured_brokers() -> str:
    """Return the bootstrap servers from the environment, falling back to the default."""
    return os.environ.get(BROKERS_ENV_VAR) or DEFAULT_BROKERS


@dataclass(frozen=True)
class Topic:
    """A Kafka topic. ``options`` are passed to Spark's connector, which must be on the classpath."""

    name: str
    brokers: str = field(default_factory=configured_brokers)
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self) -> dict[str, str]:
        """Return the connector options for reading the topic, including headers."""
        return self._with_brokers(subscribe=self.name, includeHeaders="true")

    def stream_options(self, max_records: int = MAX_BATCH_RECORDS) -> dict[str, str]:
        """Return the connector options for streaming at most ``max_records`` per trigger."""
        return {"maxOffsetsPerTrigger": str(max_records)} | self.source_options()

    def sink_options(self) -> dict[str, str]:
        """Return the connector options for writing to the topic."""
        return self._with_brokers(topic=self.name)

    def _with_brokers(self, **options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **options, **self.options}


def validate_no_feedback_loop(
    spark: SparkSession, source: Topic | str, sink: Topic | str
) -> None:
    """Raise if the source would read from the sink, as an empty reply looks like a new request."""
    if isinstance(source, Topic) and isinstance(sink, Topic):
        has_feedback_loop = (source.brokers, source.name) == (sink.brokers, sink.name)
    elif isinstance(source, str) and isinstance(sink, str):
        has_feedback_loop = Folder(spark, source).contains(Folder(spark, sink))
    else:
        has_feedback_loop = False
    if has_feedback_loop:
        raise ValueError(
            f"outputs need their own place, apart from the requests in {source}"
        )


def as_envelopes(kafka_records: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to match the schema of a stored capture."""
    return kafka_records.withColumnsRenamed(_KAFKA_TO_ENVELOPE_COLUMNS)


def read_requests(spark: SparkSession, source: Topic | str) -> DataFrame:
    """Read raw request records from a topic, or from a Parquet capture with an explicit schema."""
    if isinstance(source, Topic):
        return as_envelopes(
            spark.read.load(format=KAFKA_FORMAT, **source.source_options())
        )
    return spark.read.schema(REQUEST_ENVELOPES_SCHEMA).parquet(
        source, recursiveFileLookup=True
    )


def stream_requests(
    spark: SparkSession, source: Topic | str, max_records: int = MAX_BATCH_RECORDS
) -> DataFrame:
    """Stream raw request records. A topic yields at most ``max_records`` per trigger.

    A folder yields all its new files, since a per-trigger file limit would read them out of order.
    The caller is responsible for splitting them into batches.
    """
    if isinstance(source, Topic):
        options = source.stream_options(max_records)
        return as_envelopes(spark.readStream.load(format=KAFKA_FORMAT, **options))
    return Folder(spark, source).read_stream(REQUEST_ENVELOPES_SCHEMA)


def write_responses(replies: DataFrame, sink: Topic | str) -> None:
    """Write replies to a topic, or to a Parquet folder that must not already exist."""
    if isinstance(sink, Topic):
        replies.write.format(KAFKA_FORMAT).options(**sink.sink_options()).mode(
            "append"
        ).save()
    else:
        replies.write.parquet(sink)


def send_responses(replies: DataFrame, sink: Topic | str, batch_id: int) -> None:
    """Send a numbered batch of replies: at least once to a topic, exactly once to a folder."""
    if isinstance(sink, Topic):
        write_responses(replies, sink)
    else:
        Folder(replies.sparkSession, sink).part("release", batch_id).publish(replies)
