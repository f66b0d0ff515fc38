"""Tests for the Kafka source and sink, using a fake connector."""

import time

import pytest

from sluiceway.cli import main
from sluiceway.service.envelopes import decode_envelopes
from sluiceway.service.outcomes import RECORD_ID_SCHEMA
from sluiceway.service.replies import REPLY_SCHEMA, parse_responses
from sluiceway.sources.broker import (
    Topic,
    read_requests,
    validate_no_feedback_loop,
    write_responses,
)
from tests.support.fake_kafka import FakeKafka
from tests.support.frames import make_df, collect_sorted
from tests.support.made_up import Request, envelope, write_table


@pytest.fixture
def brokers(spark, tmp_path, monkeypatch):
    spark.dataSource.register(FakeKafka)
    monkeypatch.setattr("sluiceway.sources.broker.KAFKA_FORMAT", FakeKafka.name())
    monkeypatch.setenv("KAFKA_HOST", str(tmp_path))
    return tmp_path


def produce(broker_dir, requests):
    path = broker_dir / "quota-requests" / "0.parquet"
    write_table(path, "request_envelopes", map(envelope, requests))


def test_reads_bootstrap_servers_from_environment(monkeypatch):
    monkeypatch.delenv("KAFKA_HOST", raising=False)
    assert Topic("in").source_options() == {
        "kafka.bootstrap.servers": "localhost:9094",
        "subscribe": "in",
        "includeHeaders": "true",
    }
    assert int(Topic("in").stream_options()["maxOffsetsPerTrigger"]) > 0
    assert Topic("in").stream_options(7)["maxOffsetsPerTrigger"] == "7"
    # These are dummy broker addresses.
    monkeypatch.setenv("KAFKA_HOST", "one.invalid:1,two.invalid:2")
    assert Topic("out", options={"kafka.acks": "all"}).sink_options() == {
        "kafka.bootstrap.servers": "one.invalid:1,two.invalid:2",
        "topic": "out",
        "kafka.acks": "all",
    }


def test_reads_and_writes_topics_in_batch_mode(spark, brokers):
    produce(brokers, [Request(7, arrival_ms=5, expires_at_ms=9)])
    requests_df = decode_envelopes(read_requests(spark, Topic("quota-requests")))
    columns = ("msg_offset", "request_key", "client_id", "arrival_ms", "expires_at_ms")
    assert collect_sorted(requests_df, *columns) == [(7, "identify", "a", 5, 9)]

    write_responses(make_df(spark, [(b"global", None, [])], REPLY_SCHEMA), Topic("out"))
    assert collect_sorted(spark.read.parquet(f"{brokers}/out")) == [
        (b"global", None, [])
    ]


def test_live_service_uses_wall_clock_and_replies_when_due(spark, brokers):
    start_ms = int(time.time() * 1000)
    deadlines = [None, 60_000, start_ms + 600_000]
    produce(brokers, [Request(n, expires_at_ms=ms) for n, ms in enumerate(deadlines)])
    assert main(["serve", "--output", f"{brokers}/service", "--once"]) == 0

    topic_dir = brokers / "quota-replies"
    replies_df = parse_responses(spark.read.parquet(str(topic_dir)), RECORD_ID_SCHEMA)
    (first_offset, first_grant), (second_offset, second_grant) = collect_sorted(
        replies_df, "msg_offset", "grant_ms"
    )
    assert (first_offset, second_offset) == (0, 2)
    assert start_ms <= first_grant == second_grant - 5000
    assert (
        max(path.stat().st_mtime for path in topic_dir.iterdir()) * 1000 >= second_grant
    )


def test_rejects_request_topic_as_reply_topic(spark):
    validate_no_feedback_loop(spark, Topic("requests"), Topic("replies"))
    with pytest.raises(ValueError, match="own place"):
        validate_no_feedback_loop(
            spark, Topic("requests"), Topic("requests", options={"kafka.acks": "all"})
        )
