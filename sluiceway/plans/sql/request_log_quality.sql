SELECT source_cluster, count(*) AS requests,
    count(*) FILTER (request_key IS NULL OR request_key = '') AS no_key,
    count(*) FILTER (client_id = '') AS no_client,
    count(*) FILTER (expires_at_ms IS NULL) AS no_deadline,
    count(*) FILTER (abs(expires_at_ms::HUGEINT - arrival_ms) > 86400000) AS wild_deadlines,
    count(*) FILTER (landed_ms > arrival_ms + 60000) AS late,
    count(*) - count(DISTINCT (request_key, client_id, arrival_ms, expires_at_ms)) AS twins,
    max(landed_ms - arrival_ms) AS max_landing_delay_ms
FROM quota_requests GROUP BY ALL
