SELECT quota_type, source_cluster AS waiting_cluster, blocking_cluster, count(*) AS delayed,
    count(DISTINCT client_id) AS clients, sum(wait_ms)::BIGINT AS total_wait_ms
FROM (
    SELECT *, lag(source_cluster, burst) OVER (
        PARTITION BY quota_type, client_id ORDER BY i) AS blocking_cluster
    FROM granted
)
WHERE wait_ms > 0 GROUP BY ALL
