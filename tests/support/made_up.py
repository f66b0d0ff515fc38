"""Synthetic test data, including corrupt payloads and truncated log lines.

The edge-case tables straddle the Unix epoch so that half of their timestamps are negative.
"""

import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from sluiceway.functions.times import DAY_MS, HOUR_MS

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
CLIENTS = [
    "a",
    "A",
    "a ",
    "",
    "café",
    "café",
    "x' in cluster y",
    "two\nlines",
    "\U0001f41d",
]
CLUSTERS = [None, "", "east", "west", "north"]

_TIMESTAMP = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_BYTES = pa.binary()
_INT = pa.int32()
_LONG = pa.int64()
SCHEMAS = {
    "quota_requests": {
        "request_id": _LONG,
        "request_key": _TEXT,
        "client_id": _TEXT,
        "source_cluster": _TEXT,
        "arrival_ms": _LONG,
        "expires_at_ms": _LONG,
        "landed_ms": _LONG,
    },
    "request_envelopes": {
        "msg_offset": _LONG,
        "msg_partition": _INT,
        "topic": _TEXT,
        "msg_key": _BYTES,
        "msg_value": _BYTES,
        "msg_timestamp": _TIMESTAMP,
        "timestamp_type": _INT,
        "headers": pa.list_(pa.struct({"key": _TEXT, "value": _BYTES})),
    },
    "quota_policies": {
        "request_key": _TEXT,
        "quota_type": _TEXT,
        "burst": _INT,
        "period_ms": _LONG,
    },
    "limit_changes": {
        "change_id": _LONG,
        "client_id": _TEXT,
        "request_key": _TEXT,
        "burst": _INT,
        "period_ms": _LONG,
        "removed": pa.bool_(),
        "changed_at": _TIMESTAMP,
    },
    "observed_replies": {
        "request_id": _LONG,
        "quota_type": _TEXT,
        "client_id": _TEXT,
        "source_cluster": _TEXT,
        "reply_ms": _LONG,
    },
    "service_restarts": {"restart_id": _LONG, "restarted_ms": _LONG, "reason": _TEXT},
    "service_log": {
        "run_id": _LONG,
        "line_no": _LONG,
        "logged_at": _TIMESTAMP,
        "log_level": _TEXT,
        "message": _TEXT,
    },
    "events": {"event_id": _LONG, "user_id": _LONG, "ts": pa.timestamp("us")},
}


class Request(NamedTuple):
    request_id: int
    request_key: str | None = "identify"
    client_id: str = "a"
    source_cluster: str | None = "east"
    arrival_ms: int = 0
    expires_at_ms: int | None = None
    landed_ms: int = 0


def make_requests(
    arrivals: Iterable[int], first_id: int = 0, **fields
) -> list[Request]:
    """Create one request per arrival time, with sequential IDs and otherwise identical fields."""
    return [
        Request(n, arrival_ms=ms, **fields) for n, ms in enumerate(arrivals, first_id)
    ]


def to_utc_datetime(epoch_ms: int, micros: int = 0) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        milliseconds=epoch_ms, microseconds=micros
    )


def envelope(request: Request, **changes) -> tuple:
    """Convert a request to a captured Kafka record, applying ``changes`` as column overrides."""
    deadline = request.expires_at_ms
    headers = {"client_id": request.client_id, "source_cluster": request.source_cluster}
    record = {
        "msg_offset": request.request_id,
        "msg_partition": 0,
        "topic": "quota-requests",
        "msg_key": (
            None if request.request_key is None else request.request_key.encode()
        ),
        "msg_value": (
            None if deadline is None else b'{"requestExpiresAt":%d}' % deadline
        ),
        "msg_timestamp": to_utc_datetime(
            request.arrival_ms, micros=request.request_id * 37 % 1000
        ),
        "timestamp_type": 1,
        "headers": [
            (key, value.encode()) for key, value in headers.items() if value is not None
        ],
    }
    return tuple((record | changes).values())


def write_table(path: Path, name: str, rows: Iterable[tuple]) -> None:
    """Atomically write rows to a single Parquet file."""
    schema = pa.schema(SCHEMAS[name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f"_{path.name}")
    pq.write_table(table, staging_path)
    staging_path.rename(path)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``folder``. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_edge_case_requests(seed: int = 1) -> list[Request]:
    """Generate three days of bursts with ties, retries, a hot client and midnight crossings."""
    rng = random.Random(seed)
    bursts = [
        ("global", "hot", start, 170)
        for start in (-400, DAY_MS - 300, DAY_MS + 9 * HOUR_MS)
    ]
    bursts += [("identify", "hot", start, 45) for start in (-70_000, DAY_MS - 20_000)]
    bursts += [("global", "new", DAY_MS + 9 * HOUR_MS, 70)]
    keys = ["global", "identify"] * 5 + [None, "", "Global", " identify ", "ping"]
    for _ in range(70):
        start = rng.choice([-20, -1, 0, 5, 24, 33]) * HOUR_MS - rng.randrange(
            0, 130_000, 5000
        )
        bursts.append(
            (rng.choice(keys), rng.choice(CLIENTS), start, rng.randint(1, 12))
        )

    rows = []
    for key, client, time, size in bursts:
        gaps = (
            [0, 0, 1, 5, 20, 21]
            if key == "global"
            else [0, 0, 1, 5000, 5001, 10_000, 10_001]
        )
        deadline = None
        for _ in range(size):
            time += rng.choice(gaps)
            deadlines = [
                time + ttl
                for ttl in (-5001, -5000, -4000, -1000, 0, 2000, 30_000, 60_000)
            ]
            deadline = rng.choice(
                [*deadlines, deadline, deadline, None, LARGEST, SMALLEST]
            )
            landed_ms = time + rng.choice(
                [0, 3, 200, 200, 200, 200, 60_000, 60_001, DAY_MS]
            )
            rows.append((key, client, rng.choice(CLUSTERS), time, deadline, landed_ms))
    nodes = rng.sample(range(10, 22), 12)
    for edge_id, edge in enumerate(zip(nodes, nodes[1:])):
        rows += [
            ("global", f"link {edge_id}", f"isle {node}", edge_id, None, edge_id)
            for node in edge
        ]
    ids = rng.sample(range(-50, 3 * len(rows)), len(rows))
    return [Request(request_id, *row) for request_id, row in zip(ids, rows)]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all input tables with nulls, duplicates, ties, extreme values and a hot client."""
    rng = random.Random(seed)
    requests = make_edge_case_requests(seed)
    restarts = [-60_000, 0, 0, 150, DAY_MS + 700]
    start = datetime(2024, 3, 9, 2, 30)
    tables_to_duplicate = {
        "request_envelopes": [
            _make_edge_case_envelope(request, rng) for request in requests
        ],
        "limit_changes": [
            _make_edge_case_limit_change(change_id, rng) for change_id in range(80)
        ],
        "observed_replies": [
            reply
            for request in requests
            for reply in _make_edge_case_replies(request, rng)
        ],
        "service_log": [
            _make_edge_case_log_line(line_no, rng) for line_no in range(900)
        ],
        "events": [
            (
                rng.randrange(60),
                rng.choice([None, 1, 1, 1, 2, 3]),
                (
                    None
                    if n % 17 == 0
                    else start + timedelta(hours=n % 70, microseconds=n % 3)
                ),
            )
            for n in range(150)
        ],
    }
    return {
        "quota_requests": requests,
        "quota_policies": [
            ("global", "shared", 7, 300),
            ("identify", "shared", 1, 5000),
            ("ping", "ping", 0, 1000),
        ],
        "service_restarts": [(n, time, None) for n, time in enumerate(restarts)],
        **{
            name: rows + rng.choices(rows, k=len(rows) // 10)
            for name, rows in tables_to_duplicate.items()
        },
    }


def _make_edge_case_envelope(request: Request, rng: random.Random) -> tuple:
    bad_payloads = [
        b"",
        b"\xff\xfe",
        b"[1]",
        b'{"requestExpiresAt":',
        b'{"requestExpiresAt":"7"}',
    ]
    faults = [
        {"msg_value": rng.choice(bad_payloads)},
        {"msg_value": b' {"inner": {"requestExpiresAt": 1}} '},
        {"msg_key": b"\xc0"},
        {
            "headers": rng.choice(
                [None, [], [("client_id", None)], [("client_id", b"\xff")]]
            )
        },
        {
            "headers": [
                ("client_id", b"first"),
                ("Client_Id", b"x"),
                ("client_id", b"hot"),
            ]
        },
    ]
    changes = rng.choice(faults) if rng.random() < 0.1 else {}
    return envelope(request, msg_partition=rng.choice([0, 0, 0, 1, 7]), **changes)


def _make_edge_case_limit_change(change_id: int, rng: random.Random) -> tuple:
    return (
        change_id,
        rng.choice([*CLIENTS, "hot", "hot"]),
        rng.choice(["global", "identify", "ping"]),
        rng.choice([None, 0, 1, 2, 3, 9, 2**31 - 1]),
        rng.choice([None, -5, 1, 700, 9000, 9000]),
        rng.random() < 0.2,
        to_utc_datetime(rng.randrange(4)),
    )


def _make_edge_case_replies(request: Request, rng: random.Random) -> list[tuple]:
    delays = [-1, 0, 1, 1, 1, 1, 1, 1, 1000, 1001, 30_000, 30_001]
    return [
        (
            rng.choice([request.request_id] * 18 + [None, request.request_id + 10**6]),
            request.request_key,
            rng.choice([request.client_id] * 19 + [None]),
            request.source_cluster,
            request.arrival_ms + rng.choice(delays),
        )
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]


def _make_edge_case_log_line(line_no: int, rng: random.Random) -> tuple:
    template = "'{}' quota request {} client '{}' in cluster {}"
    client = rng.choice([*CLIENTS, *["hot"] * 12])
    cluster = "east" if client == "hot" else rng.choice(["null", "", "a, ignoring"])
    quota_type = rng.choice(["global"] * 8 + ["identify", "Global"])
    incoming, granted = (
        template.format(quota_type, w, client, cluster) for w in ("from", "for")
    )
    run_id = rng.choice([1, 1, 1, 1, 2, 3])
    startup = {
        1: "Initialization done!",
        2: "Error initializing Kafka",
        3: "Initialization done! ",
    }
    others = [None, "", "Granted 'glo", f" Incoming {incoming}", startup[run_id]]
    expired = f"Incoming expired {incoming}, ignoring"
    message = rng.choice(
        [f"Incoming {incoming}", f"Granted {granted}"] * 12 + [expired, *others]
    )
    logged_at = (
        None
        if rng.random() < 0.05
        else to_utc_datetime(7 * line_no - 3000, rng.randrange(1000))
    )
    return run_id, line_no, logged_at, "DEBUG", message
