WITH trials AS (
    SELECT *, coalesce(expires_at_ms < arrival_ms - grace_ms, false) AS is_dropped
    FROM (SELECT *, unnest([0, 1000, 5000, 10000, 60000])::BIGINT AS grace_ms FROM routed)
),
throttled AS (
    SELECT *, i // burst * period_ms - arrival_ms + max(arrival_ms - i // burst * period_ms) OVER (
        PARTITION BY grace_ms, is_dropped, quota_type, client_id, i % burst ORDER BY i) AS wait_ms
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY grace_ms, is_dropped, quota_type, client_id
            ORDER BY arrival_ms, request_id) - 1 AS i
        FROM trials
    )
)
SELECT quota_type, grace_ms, count(*) FILTER (is_dropped) AS expired,
    count(DISTINCT client_id) FILTER (is_dropped) AS expired_clients,
    count(*) FILTER (NOT is_dropped) AS granted,
    count(*) FILTER (NOT is_dropped AND wait_ms > 0) AS delayed,
    coalesce(sum(wait_ms) FILTER (NOT is_dropped), 0)::BIGINT AS total_wait_ms
FROM throttled GROUP BY ALL
