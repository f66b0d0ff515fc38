WITH gaps AS (
    SELECT *,
        arrival_ms - lag(arrival_ms) OVER (PARTITION BY source_cluster ORDER BY arrival_ms) AS gap
    FROM routed WHERE is_expired AND source_cluster IS NOT NULL
),
incidents AS (
    SELECT source_cluster, min(arrival_ms) AS start_ms, max(arrival_ms) AS end_ms,
        count(*) AS expired, count(DISTINCT client_id) AS clients
    FROM (
        SELECT *, count(*) FILTER (gap > 60000) OVER (
            PARTITION BY source_cluster ORDER BY arrival_ms) AS run
        FROM gaps
    )
    GROUP BY source_cluster, run HAVING expired >= 5
)
SELECT incidents.*, count(*) AS requests
FROM incidents JOIN routed USING (source_cluster)
WHERE arrival_ms BETWEEN start_ms AND end_ms
GROUP BY ALL
