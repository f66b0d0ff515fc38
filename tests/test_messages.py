"""Tests for message decoding and encoding. All corrupt bytes and log lines are synthetic test data."""

from pyspark.sql import functions as F

from sluiceway.functions.log_lines import parse_decision, render_decision
from sluiceway.service.envelopes import WireFormat, decode_envelopes
from sluiceway.service.replies import build_responses, parse_responses
from sluiceway.sources.schemas import REQUEST_ENVELOPES_SCHEMA
from tests.support.frames import make_df, sort_rows, collect_sorted
from tests.support.made_up import (
    CLIENTS,
    LARGEST,
    SMALLEST,
    Request,
    envelope,
    to_utc_datetime,
)

DEEPLY_NESTED_PAYLOAD = b'[{"requestExpiresAt":' * 600 + b"1" + b"}]" * 600
EXPECTED_DEADLINES = {
    None: None,
    b"{}": None,
    b'{"requestExpiresAt":null}': None,
    b'{"RequestExpiresAt":5}': None,
    b'{"inner":{"requestExpiresAt":"x"}}': None,
    b'{"requestExpiresAt":5}': 5,
    b'{"requestExpiresAt":0}': 0,
    b' {"requestExpiresAt" : -1}\n': -1,
    b'{"request\\u0045xpiresAt":4}': 4,
    b'{"a":1,"a":[{}],"_checksum":"own field","requestExpiresAt":6}': 6,
    b'{"requestExpiresAt":"first","requestExpiresAt":7}': 7,
    b'{"requestExpiresAt":7,"requestExpiresAt":null}': None,
    b'{"requestExpiresAt":9223372036854775807}': LARGEST,
    b'{"requestExpiresAt":-9223372036854775808}': SMALLEST,
    b'{"note":"' + "é".encode() * 20_000 + b'","requestExpiresAt":8}': 8,
    b'{"requestExpiresAt":{"a":1,"a":2},"request\\u0045xpiresAt":-9}': -9,
    b'{"a":' + DEEPLY_NESTED_PAYLOAD + b',"requestExpiresAt":10}': 10,
    b'{"requestExpiresAt":11,"a":-' + b"9" * 1500 + b'.5e+3,"b":["]\\"",true,{}]}': 11,
    b'{"a":' + DEEPLY_NESTED_PAYLOAD + b"}": None,
}
MALFORMED_PAYLOADS = [
    b"",
    b" ",
    b"null",
    b"5",
    b'"text"',
    b"[{}]",
    b"\xff\xfe",
    b'{"note":"\xc3"}',
    b"\xef\xbb\xbf{}",
    b"{oops",
    b"{'requestExpiresAt':5}",
    b'{"a":NaN}',
    b"{} x",
    b"{}{}",
    b"{},{}",
    b'{},{"_checksum":0}]',
    b'{"requestExpiresAt":5',
    b'{"requestExpiresAt":5,}',
    b'{"requestExpiresAt":05}',
    b'{"requestExpiresAt":"5"}',
    b'{"requestExpiresAt":""}',
    b'{"requestExpiresAt":5.0}',
    b'{"requestExpiresAt":5e2}',
    b'{"requestExpiresAt":true}',
    b'{"requestExpiresAt":[5]}',
    b'{"requestExpiresAt":{"a":1,"a":2}}',
    b'{"requestExpiresAt":5,"requestExpiresAt":"last"}',
    b'{"requestExpiresAt":9223372036854775808}',
    b'{"requestExpiresAt":' + b"9" * 60 + b"}",
    b'{"requestExpiresAt":7,"requestExpiresAt":{"a":1,"a":2}}',
    b'{"requestExpiresAt":' + b"9" * 1500 + b"}",
    b'{"requestExpiresAt":' + DEEPLY_NESTED_PAYLOAD + b"}",
    *(
        b'{"a":' + DEEPLY_NESTED_PAYLOAD + suffix
        for suffix in (b"", b"]", b",}", b"}}", b"} v", b',"b":s}', b',"b":01}')
    ),
    *(
        b'{"a":' + DEEPLY_NESTED_PAYLOAD + suffix
        for suffix in (b',"b":-}', b',"b":"\t"}', b',"b":"\\x"}', b',"b":[1 2]}')
    ),
]


def decode_and_collect(spark, column, values, *output_columns, **options):
    rows = [envelope(Request(n), **{column: value}) for n, value in enumerate(values)]
    decoded_df = decode_envelopes(
        make_df(spark, rows, REQUEST_ENVELOPES_SCHEMA), **options
    )
    return [
        row[1:] for row in collect_sorted(decoded_df, "msg_offset", *output_columns)
    ]


def test_well_formed_payloads(spark):
    result = decode_and_collect(
        spark, "msg_value", EXPECTED_DEADLINES, "expires_at_ms", "is_malformed"
    )
    assert result == [(deadline, False) for deadline in EXPECTED_DEADLINES.values()]


def test_malformed_payloads(spark):
    result = decode_and_collect(
        spark, "msg_value", MALFORMED_PAYLOADS, "expires_at_ms", "is_malformed"
    )
    assert dict(zip(MALFORMED_PAYLOADS, result)) == dict.fromkeys(
        MALFORMED_PAYLOADS, (None, True)
    )


def test_uses_last_header_with_exact_name_match(spark):
    cases = [
        (None, None),
        ([], None),
        ([None, (None, b"x")], None),
        ([("Client_Id", b"x")], None),
        ([("client_id", b"")], ""),
        ([("client_id", b"x"), ("trace", b"y"), ("client_id", b" z ")], " z "),
        ([("client_id", b"x"), ("client_id", None)], None),
        ([("client_id", b"x"), ("client_id", b"\xed\xa0\x80")], None),
    ]
    result = decode_and_collect(
        spark, "headers", [headers for headers, _ in cases], "client_id"
    )
    assert result == [(client,) for _, client in cases]


def test_floors_arrival_time_to_milliseconds(spark):
    timestamps = [to_utc_datetime(5, micros=999), to_utc_datetime(0, micros=-1)]
    assert decode_and_collect(spark, "msg_timestamp", timestamps, "arrival_ms") == [
        (5,),
        (-1,),
    ]


def test_supports_custom_field_and_header_names(spark):
    wire_format = WireFormat(
        deadline_field="use.by (ms)", client_header="source_cluster"
    )
    payloads = [b'{"use.by (ms)":5}', b'{"use.by (ms)": 6}', b'{"use-by (ms)":7}']
    result = decode_and_collect(
        spark, "msg_value", payloads, "expires_at_ms", "client_id", wire=wire_format
    )
    assert result == [(5, "east"), (6, "east"), (None, "east")]


def test_reply_has_null_value_and_request_id_header(spark):
    grants_df = make_df(
        spark,
        [(3, 1200, "global", "a", None, -7)],
        "part INT, place BIGINT, quota_type STRING, client_id STRING, source_cluster STRING,"
        " grant_ms BIGINT",
    )
    replies_df = build_responses(grants_df, identity=["part", "place"])
    key, value, headers = replies_df.first()
    assert (key, value) == (b"global", None)
    assert dict(headers) == {
        "request_id": b"3:1200",
        "client_id": b"a",
        "source_cluster": None,
        "grant_ms": b"-7",
    }
    parsed_df = parse_responses(replies_df, "part INT, place BIGINT")
    assert collect_sorted(parsed_df) == [(3, 1200, "global", "a", None, -7, False)]


def test_log_line_round_trip(spark):
    decisions = [
        (event, "global", client, cluster)
        for event in ("expired", "incoming", "granted")
        for client in [*CLIENTS, "%s", "x" * 20_000]
        for cluster in (None, "", "east, ignoring", "line\n")
    ]
    decisions_df = make_df(
        spark, decisions, "event STRING, type STRING, client STRING, cluster STRING"
    )
    lines_df = decisions_df.select(
        render_decision(*map(F.col, decisions_df.columns)).alias("line")
    )
    parsed_df = lines_df.select(
        parse_decision(F.col("line"), ["global"]).alias("fields")
    )
    assert collect_sorted(parsed_df.select("fields.*")) == sort_rows(decisions)


def test_parse_decision_requires_full_line_match(spark):
    lines = [
        None,
        "Granted 'global' quota request from client 'a' in cluster east",
        "Granted 'other' quota request for client 'a' in cluster east",
        "\nGranted 'global' quota request for client 'a' in cluster east",
        "Incoming expired 'global' quota request from client 'a' in cluster east, ignoring\n",
        "Incoming 'global' quota request from client 'a' in clus",
    ]
    lines_df = make_df(spark, [(line,) for line in lines], "line STRING")
    assert (
        lines_df.where(parse_decision(F.col("line"), ["global"]).isNotNull()).collect()
        == []
    )
