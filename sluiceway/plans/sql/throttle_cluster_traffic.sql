SELECT request_id, source_cluster, request_key, arrival_ms,
    i // 20 * 2500 + max(arrival_ms - i // 20 * 2500) OVER (
        PARTITION BY source_cluster, request_key, i % 20 ORDER BY i) AS grant_ms,
    grant_ms - arrival_ms AS wait_ms
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY source_cluster, request_key ORDER BY arrival_ms, request_id) - 1 AS i
    FROM quota_requests
)
