SELECT request_id, quota_type, client_id, burst, period_ms,
    i // burst * period_ms + max(arrival_ms - i // burst * period_ms) OVER (
        PARTITION BY quota_type, client_id, i % burst ORDER BY i) AS grant_ms,
    grant_ms - arrival_ms AS wait_ms
FROM (
    SELECT request_id, quota_type, client_id, arrival_ms, i,
        coalesce(own.burst, admitted.burst) AS burst,
        coalesce(own.period_ms, admitted.period_ms) AS period_ms
    FROM admitted LEFT JOIN current_limits AS own USING (client_id, request_key)
)
