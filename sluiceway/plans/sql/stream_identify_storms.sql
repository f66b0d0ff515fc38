WITH gaps AS (
    SELECT *, arrival_ms - lag(arrival_ms) OVER (PARTITION BY client_id ORDER BY arrival_ms) AS gap
    FROM quota_requests WHERE request_key = 'identify'
),
sessions AS (
    SELECT *,
        count(*) FILTER (gap > 10000) OVER (PARTITION BY client_id ORDER BY arrival_ms) AS storm
    FROM gaps
)
SELECT client_id, min(arrival_ms) AS start_ms, max(arrival_ms) AS end_ms, count(*) AS requests,
    count(DISTINCT source_cluster) AS clusters
FROM sessions GROUP BY client_id, storm HAVING requests >= 5
