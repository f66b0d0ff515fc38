WITH local_grants AS (
    SELECT *, n // burst * period_ms + max(arrival_ms - n // burst * period_ms) OVER (
        PARTITION BY quota_type, client_id, source_cluster, n % burst ORDER BY n) AS grant_ms
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY quota_type, client_id, source_cluster ORDER BY i) - 1 AS n
        FROM admitted
    )
),
pooled AS (
    SELECT *, grant_ms - lag(grant_ms, burst) OVER in_time < period_ms AS is_breach,
        count(*) OVER (in_time RANGE BETWEEN period_ms - 1 PRECEDING AND CURRENT ROW) AS in_period
    FROM local_grants
    WINDOW in_time AS (PARTITION BY quota_type, client_id ORDER BY grant_ms)
)
SELECT quota_type, client_id, count(DISTINCT [source_cluster]) AS clusters, count(*) AS grants,
    count(*) FILTER (is_breach) AS breaches, max(in_period) AS peak_grants
FROM pooled GROUP BY ALL
