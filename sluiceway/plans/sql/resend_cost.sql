WITH originals AS (
    SELECT * FROM admitted
    QUALIFY expires_at_ms IS NULL OR coalesce(arrival_ms - lag(arrival_ms) OVER (
        PARTITION BY quota_type, client_id, source_cluster, expires_at_ms ORDER BY i) > 5000, true)
),
alone AS (
    SELECT request_id,
        n // burst * period_ms - arrival_ms + max(arrival_ms - n // burst * period_ms) OVER (
            PARTITION BY quota_type, client_id, n % burst ORDER BY n) AS wait_alone_ms
    FROM (
        SELECT *, row_number() OVER (PARTITION BY quota_type, client_id ORDER BY i) - 1 AS n
        FROM originals
    )
)
SELECT quota_type, client_id, count(*) AS requests, count(*) - count(wait_alone_ms) AS resends,
    sum(wait_ms)::BIGINT AS total_wait_ms, sum(wait_alone_ms)::BIGINT AS wait_without_resends_ms
FROM granted LEFT JOIN alone USING (request_id)
GROUP BY ALL HAVING resends > 0
