SELECT arrival_date, quota_type, grants,
    waits[(grants * 50 + 99) // 100] AS p50_ms,
    waits[(grants * 90 + 99) // 100] AS p90_ms,
    waits[(grants * 99 + 99) // 100] AS p99_ms,
    waits[-1] AS max_wait_ms, list_avg(waits) AS mean_wait_ms
FROM (
    SELECT epoch_ms(arrival_ms)::DATE AS arrival_date, quota_type, count(*) AS grants,
        list(wait_ms ORDER BY wait_ms) AS waits
    FROM granted GROUP BY ALL
)
