SELECT quota_type, client_id, count(*) AS requests, max(in_period) AS peak_requests,
    first(arrival_ms ORDER BY in_period DESC, arrival_ms) AS peak_start_ms,
    max(in_period) > burst AS over_limit
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY quota_type, client_id ORDER BY arrival_ms
        RANGE BETWEEN CURRENT ROW AND period_ms - 1 FOLLOWING) AS in_period
    FROM admitted
)
GROUP BY quota_type, client_id, burst
