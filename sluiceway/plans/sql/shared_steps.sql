-- Steps that the other statements in this folder can select from.
WITH standard_policies (request_key, quota_type, burst, period_ms) AS (
    VALUES ('global', 'global', 50, 1000::BIGINT), ('identify', 'identify', 1, 5000::BIGINT)
),
routed AS (
    SELECT *, coalesce(expires_at_ms < arrival_ms - 5000, false) AS is_expired
    FROM quota_requests JOIN standard_policies USING (request_key)
),
admitted AS (
    SELECT *, row_number() OVER (
        PARTITION BY quota_type, client_id ORDER BY arrival_ms, request_id) - 1 AS i
    FROM routed WHERE NOT is_expired
),
granted AS (
    SELECT *,
        i // burst * period_ms + max(arrival_ms - i // burst * period_ms) OVER (
            PARTITION BY quota_type, client_id, i % burst ORDER BY i) AS grant_ms,
        grant_ms - arrival_ms AS wait_ms
    FROM admitted
),
decided AS (
    SELECT routed.*, grant_ms, wait_ms FROM routed LEFT JOIN granted USING (request_id)
),
current_limits AS (
    SELECT client_id, request_key, burst, period_ms, change_id
    FROM limit_changes
    WHERE removed OR (burst >= 1 AND period_ms >= 1)
    QUALIFY NOT removed AND row_number() OVER (
        PARTITION BY client_id, request_key ORDER BY changed_at DESC, change_id DESC) = 1
),
first_replies AS (
    SELECT request_id, min(reply_ms) AS reply_ms FROM observed_replies GROUP BY ALL
),
opened_envelopes AS (
    SELECT *,
        try(decode(msg_key)) AS request_key,
        epoch_ms(date_trunc('millisecond', make_timestamp(epoch_us(msg_timestamp)))) AS arrival_ms,
        try(decode(list_filter(headers, lambda h: h.key = 'client_id')[-1].value)) AS client_id,
        try(decode(list_filter(headers, lambda h: h.key = 'source_cluster')[-1].value))
            AS source_cluster,
        TRY_CAST(try(decode(msg_value)) AS JSON) AS payload
    FROM request_envelopes
),
decoded_envelopes AS (
    SELECT msg_partition, msg_offset, request_key, client_id, source_cluster, arrival_ms,
        CASE WHEN json_type(payload, '$.requestExpiresAt') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(payload ->> '$.requestExpiresAt' AS BIGINT) END AS expires_at_ms,
        msg_value IS NOT NULL AND expires_at_ms IS NULL AND (
            json_type(payload) IS DISTINCT FROM 'OBJECT'
            OR coalesce(json_type(payload, '$.requestExpiresAt'), 'NULL') <> 'NULL'
        ) AS is_malformed
    FROM opened_envelopes
),
judged_records AS (
    SELECT DISTINCT *, CASE
        WHEN is_malformed THEN 'malformed'
        WHEN client_id IS NULL THEN 'no_client'
        WHEN quota_type IS NULL THEN 'unrouted'
        WHEN expires_at_ms < arrival_ms - 5000 THEN 'expired'
        ELSE 'granted' END AS outcome
    FROM decoded_envelopes LEFT JOIN standard_policies USING (request_key)
),
decided_records AS (
    SELECT *, CASE WHEN outcome = 'granted' THEN
        i // burst * period_ms + max(arrival_ms - i // burst * period_ms) OVER (
            PARTITION BY outcome, quota_type, client_id, i % burst ORDER BY i) END AS grant_ms
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY outcome, quota_type, client_id
            ORDER BY arrival_ms, msg_partition, msg_offset) - 1 AS i
        FROM judged_records
    )
),
log_lines AS (
    SELECT DISTINCT run_id, line_no, message,
        epoch_ms(date_trunc('millisecond', make_timestamp(epoch_us(logged_at)))) AS event_ms,
        CASE
            WHEN starts_with(message, 'Incoming expired ''') THEN 'expired'
            WHEN starts_with(message, 'Incoming ''') THEN 'incoming'
            WHEN starts_with(message, 'Granted ''') THEN 'granted'
        END AS event
    FROM service_log
),
logged_decisions AS (
    SELECT run_id, line_no, event, event_ms,
        parts.t AS quota_type, parts.c AS client_id, nullif(parts.s, 'null') AS source_cluster
    FROM (
        SELECT *, regexp_extract(
            CASE WHEN event <> 'expired' THEN message
                WHEN ends_with(message, ', ignoring') THEN left(message, -10) END,
            '(?s)^[^'']*''(global|identify)'' quota request (from|for) '
                || 'client ''(.*)'' in cluster (.*)$',
            ['t', 'word', 'c', 's']) AS parts
        FROM log_lines WHERE event IS NOT NULL
    )
    WHERE parts.word = if(event = 'granted', 'for', 'from')
)
