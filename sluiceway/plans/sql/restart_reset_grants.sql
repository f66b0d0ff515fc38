WITH in_runs AS (
    SELECT * EXCLUDE (i),
        (SELECT max(restarted_ms) FROM service_restarts WHERE restarted_ms <= arrival_ms)
            AS run_start_ms,
        (SELECT min(restarted_ms) FROM service_restarts WHERE restarted_ms > arrival_ms)
            AS run_end_ms
    FROM admitted
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_start_ms, quota_type, client_id ORDER BY arrival_ms, request_id) - 1 AS i
    FROM in_runs
),
due AS (
    SELECT *,
        i // burst * period_ms + max(arrival_ms - i // burst * period_ms) OVER (
            PARTITION BY run_start_ms, quota_type, client_id, i % burst ORDER BY i) AS due_ms,
        coalesce(due_ms >= run_end_ms, false) AS lost
    FROM numbered
)
SELECT request_id, quota_type, client_id, arrival_ms, run_start_ms,
    if(lost, NULL, due_ms) AS grant_ms, lost
FROM due
