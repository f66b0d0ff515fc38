WITH trials AS (
    SELECT * EXCLUDE (burst),
        unnest(if(quota_type = 'global', [25, 50, 100, 200], [1, 2, 4, 16])) AS burst
    FROM admitted
),
throttled AS (
    SELECT *,
        i // burst * period_ms + max(arrival_ms - i // burst * period_ms) OVER (
            PARTITION BY quota_type, client_id, burst, i % burst ORDER BY i) AS grant_ms,
        grant_ms - arrival_ms AS wait_ms
    FROM trials
)
SELECT quota_type, burst, count(*) AS grants, count(*) FILTER (wait_ms > 0) AS delayed,
    count(DISTINCT client_id) FILTER (wait_ms > 0) AS delayed_clients,
    count(*) FILTER (expires_at_ms < grant_ms - 5000) AS stale,
    sum(wait_ms)::BIGINT AS total_wait_ms, max(wait_ms) AS max_wait_ms
FROM throttled GROUP BY ALL
