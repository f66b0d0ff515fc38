WITH first_load AS (
    SELECT request_id,
        n // burst * period_ms + max(arrival_ms - n // burst * period_ms) OVER (
            PARTITION BY quota_type, client_id, n % burst ORDER BY n) AS first_grant_ms
    FROM (
        SELECT *, row_number() OVER (PARTITION BY quota_type, client_id ORDER BY i) - 1 AS n
        FROM admitted WHERE landed_ms <= arrival_ms + 60000
    )
)
SELECT request_id, quota_type, client_id, first_grant_ms, grant_ms,
    CASE
        WHEN first_grant_ms IS NULL THEN 'inserted'
        WHEN first_grant_ms <> grant_ms THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM granted LEFT JOIN first_load USING (request_id)
