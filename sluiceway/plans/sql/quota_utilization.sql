SELECT quota_type, client_id, minute_ms, sum(n)::BIGINT AS grants,
    sum(n) / (burst * 60000 / period_ms) AS utilization, count(*) FILTER (n = burst) AS full_periods
FROM (
    SELECT quota_type, client_id, burst, period_ms, floor(grant_ms / period_ms) AS period_number,
        floor(grant_ms / 60000)::BIGINT * 60000 AS minute_ms, count(*) AS n
    FROM granted GROUP BY ALL
)
GROUP BY quota_type, client_id, minute_ms, burst, period_ms
