SELECT request_id, quota_type, client_id, source_cluster, arrival_ms,
    i // burst * period_ms + max(arrival_ms - i // burst * period_ms) OVER (
        PARTITION BY request_key, client_id, i % burst ORDER BY i) AS grant_ms,
    grant_ms - arrival_ms AS wait_ms
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY request_key, client_id ORDER BY arrival_ms, request_id) - 1 AS i
    FROM quota_requests JOIN quota_policies USING (request_key)
    WHERE burst >= 1 AND period_ms >= 1
        AND (expires_at_ms IS NULL OR expires_at_ms >= arrival_ms - 5000)
)
