import pytest

from sluiceway.cli import main
from sluiceway.loads.corrections import CorrectedGrants
from sluiceway.loads.daily import write_partitioned_by_day
from sluiceway.loads.limits import LimitTable
from sluiceway.plans.plain_sql import load_sql
from sluiceway.service.outcomes import RECORD_ID_SCHEMA
from sluiceway.service.replies import parse_responses
from sluiceway.sources.broker import as_envelopes
from sluiceway.sources.schemas import (
    HEADERS_TYPE,
    QUOTA_REQUESTS_SCHEMA,
    REQUEST_ENVELOPES_SCHEMA,
)
from tests.support.frames import assert_matches_sql, make_df, collect_sorted
from tests.support.made_up import (
    SMALLEST,
    Request,
    envelope,
    make_requests,
    write_table,
)


@pytest.fixture
def capture(spark, tmp_path):
    records = map(envelope, make_requests([0, 1]))
    write_table(tmp_path / "capture" / "records.parquet", "request_envelopes", records)
    return str(tmp_path / "capture")


def test_serve_replies_to_requests_from_file_source(spark, capture, tmp_path, caplog):
    path_args = ["--input", capture, "--output", f"{tmp_path}/out"]
    assert (
        main(["serve", *path_args, "--reply-folder", f"{tmp_path}/sent", "--once"]) == 0
    )
    replies_df = parse_responses(
        spark.read.parquet(f"{tmp_path}/sent"), RECORD_ID_SCHEMA
    )
    assert collect_sorted(replies_df, "msg_offset", "grant_ms") == [(0, 0), (1, 5000)]
    assert "Initialization done!" in caplog.messages
    assert not spark.streams.active


def test_startup_failure_logs_error_and_returns_exit_code_one(spark, tmp_path, caplog):
    assert (
        main(["serve", "--input", f"{tmp_path}/missing", "--output", f"{tmp_path}/out"])
        == 1
    )
    assert "Error initializing Kafka" in caplog.messages
    assert "Initialization done!" not in caplog.messages


@pytest.mark.parametrize(
    ("command", "table"), [("replay", "replies"), ("ingest", "requests")]
)
def test_batch_commands_write_output_tables(spark, capture, tmp_path, command, table):
    assert main([command, "--input", capture, "--output", f"{tmp_path}/out"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == 2


def test_daily_stops_at_last_complete_day(spark, folder):
    write_partitioned_by_day(
        make_df(spark, make_requests([0, 10**9]), QUOTA_REQUESTS_SCHEMA), folder / "log"
    )
    path_args = ["--input", f"{folder.path}/log", "--output", f"{folder.path}/out"]
    assert main(["daily", *path_args, "--through", "1970-01-02"]) == 0
    assert collect_sorted(
        spark.read.parquet(f"{folder.path}/out/grants"), "request_id"
    ) == [(0,)]


def test_regrant_runs_initial_load_then_merges(folder, tmp_path):
    for name, request in (
        ("first", Request(0, arrival_ms=10)),
        ("late", Request(1, arrival_ms=0)),
    ):
        write_table(tmp_path / name, "quota_requests", [request])
        assert (
            main(["regrant", "--input", f"{tmp_path}/{name}", "--output", folder.path])
            == 0
        )
    assert collect_sorted(
        CorrectedGrants(folder).read(), "grant_ms", "merge_action"
    ) == [
        (0, "inserted"),
        (5000, "updated"),
    ]


def test_limits_applies_change_feed(odd_dir, folder):
    feed_path = f"{odd_dir}/limit_changes.parquet"
    assert main(["limits", "--input", feed_path, "--output", folder.path]) == 0
    query = load_sql("limit_changes_merge")
    assert assert_matches_sql(LimitTable(folder).limits(), odd_dir, query)


def test_lists_and_runs_job(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "unrouted_keys" in capsys.readouterr().out
    assert (
        main(
            ["run", "unrouted_keys", "--data", odd_dir, "--output", f"{tmp_path}/keys"]
        )
        == 0
    )
    assert ("Global", "global") in collect_sorted(
        spark.read.parquet(f"{tmp_path}/keys"), "request_key", "likely_key"
    )


def test_limit_option_overrides_default_limits(spark, capture, tmp_path):
    path_args = ["--input", capture, "--output", f"{tmp_path}/out"]
    assert (
        main(["replay", *path_args, "--limit", "identify=1/70", "--grace-ms", "0"]) == 0
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out/grants"), "grant_ms") == [
        (0,),
        (70,),
    ]
    with pytest.raises(SystemExit):
        main(["replay", *path_args, "--limit", "identify=0/70"])


def test_converts_kafka_records_to_envelope_schema(spark):
    connector_schema = f"""
        key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP,
        timestampType INT, headers {HEADERS_TYPE}
    """
    envelopes_df = as_envelopes(make_df(spark, [], connector_schema))
    assert dict(envelopes_df.dtypes) == dict(
        make_df(spark, [], REQUEST_ENVELOPES_SCHEMA).dtypes
    )


def test_republish_is_idempotent_and_output_is_replayable(spark, tmp_path):
    requests = [
        Request(5, arrival_ms=900, expires_at_ms=SMALLEST),
        Request(3, arrival_ms=901),
    ]
    write_table(tmp_path / "log", "quota_requests", requests)
    path_args = ["--input", f"{tmp_path}/log", "--output", f"{tmp_path}/topic"]
    for _ in range(2):
        assert (
            main(["republish", *path_args, "--start-ms", "100", "--partitions", "3"])
            == 0
        )
    assert (
        main(["replay", "--input", f"{tmp_path}/topic", "--output", f"{tmp_path}/out"])
        == 0
    )
    records_df = spark.read.parquet(f"{tmp_path}/out/records")
    assert collect_sorted(
        records_df, "msg_offset", "arrival_ms", "expires_at_ms", "outcome"
    ) == [
        (0, 100, SMALLEST, "expired"),
        (1, 101, None, "granted"),
    ]
