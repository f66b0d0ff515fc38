SELECT quota_type, client_id, window_start_ms, count(*) AS requests,
    count(*) - burst * 10000 // period_ms AS excess
FROM (
    SELECT *, floor(arrival_ms / 5000)::BIGINT * 5000 - unnest([0, 5000]) AS window_start_ms
    FROM admitted
)
GROUP BY quota_type, client_id, window_start_ms, burst, period_ms
HAVING excess > 0
