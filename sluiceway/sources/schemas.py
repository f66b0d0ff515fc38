"""Input table schemas. ``*_ms`` columns are epoch timestamps or durations in milliseconds."""

HEADERS_TYPE = "ARRAY<STRUCT<key: STRING, value: BINARY>>"

# Decoded requests. ``landed_ms`` is the ingestion time, which may be days late.
QUOTA_REQUESTS_SCHEMA = """
    request_id BIGINT, request_key STRING, client_id STRING, source_cluster STRING,
    arrival_ms BIGINT, expires_at_ms BIGINT, landed_ms BIGINT
"""

# Raw records from the request topic. Rows with the same partition and offset are duplicates.
REQUEST_ENVELOPES_SCHEMA = f"""
    msg_offset BIGINT, msg_partition INT, topic STRING, msg_key BINARY, msg_value BINARY,
    msg_timestamp TIMESTAMP, timestamp_type INT, headers {HEADERS_TYPE}
"""

QUOTA_POLICIES_SCHEMA = (
    "request_key STRING, quota_type STRING, burst INT, period_ms BIGINT"
)

# Change feed of per-client limits. Rows with the same change_id are duplicates.
LIMIT_CHANGES_SCHEMA = """
    change_id BIGINT, client_id STRING, request_key STRING, burst INT, period_ms BIGINT,
    removed BOOLEAN, changed_at TIMESTAMP
"""

# Replies from the live service, captured from network traffic.
OBSERVED_REPLIES_SCHEMA = """
    request_id BIGINT, quota_type STRING, client_id STRING, source_cluster STRING, reply_ms BIGINT
"""

SERVICE_RESTARTS_SCHEMA = "restart_id BIGINT, restarted_ms BIGINT, reason STRING"

# Shipped process logs. Rows with the same run_id and line_no are duplicates.
SERVICE_LOG_SCHEMA = "run_id BIGINT, line_no BIGINT, logged_at TIMESTAMP, log_level STRING, message STRING"

# The subset of product event columns needed for throttling.
EVENTS_SCHEMA = "event_id BIGINT, user_id BIGINT, ts TIMESTAMP_NTZ"
