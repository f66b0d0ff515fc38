SELECT quota_type, client_id, count(*) AS grants,
    list(grant_ms ORDER BY i)[greatest(count(*) - burst + 1, 1):] AS recent_grants_ms,
    if(count(*) >= burst, recent_grants_ms[1] + period_ms, NULL) AS next_free_ms,
    max(grant_ms) + period_ms AS idle_from_ms
FROM granted GROUP BY quota_type, client_id, burst, period_ms
