WITH points AS (
    SELECT *, expires_at_ms - arrival_ms AS y,
        (arrival_ms - min(arrival_ms) OVER (PARTITION BY source_cluster, client_id, request_key))
            / 86400000 AS x
    FROM routed
    WHERE source_cluster IS NOT NULL
        AND expires_at_ms BETWEEN arrival_ms - 5000 AND arrival_ms + 60000
),
centred AS (
    SELECT source_cluster, x - avg(x) OVER sender AS dx, y - avg(y) OVER sender AS dy
    FROM points WINDOW sender AS (PARTITION BY source_cluster, client_id, request_key)
)
SELECT source_cluster, count(*) AS samples,
    sum(dx * dy) / nullif(sum(dx * dx), 0) AS drift_ms_per_day
FROM centred GROUP BY ALL
