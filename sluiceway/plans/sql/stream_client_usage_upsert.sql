SELECT quota_type, client_id, count(*) AS requests, count(*) FILTER (is_expired) AS expired,
    min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms,
    list(source_cluster ORDER BY arrival_ms, request_id)[-1] AS last_cluster
FROM routed GROUP BY quota_type, client_id
