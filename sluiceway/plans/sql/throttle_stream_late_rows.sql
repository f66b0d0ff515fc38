SELECT request_id, quota_type, client_id, arrival_ms,
    n // burst * period_ms + max(latest_ms - n // burst * period_ms) OVER (
        PARTITION BY quota_type, client_id, n % burst ORDER BY n) AS grant_ms,
    grant_ms - arrival_ms AS wait_ms,
    arrival_ms < latest_ms AS is_late
FROM (
    SELECT *, row_number() OVER served - 1 AS n, max(arrival_ms) OVER served AS latest_ms
    FROM admitted
    WINDOW served AS (PARTITION BY quota_type, client_id ORDER BY landed_ms, request_id)
)
