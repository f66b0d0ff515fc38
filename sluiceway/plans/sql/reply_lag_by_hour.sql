SELECT quota_type, hour_ms, count(*) AS grants, count(lag_ms) AS answered,
    count(*) FILTER (lag_ms < 0) AS early,
    list(lag_ms ORDER BY lag_ms NULLS LAST)[(count(lag_ms) + 1) // 2] AS median_lag_ms,
    max(lag_ms) AS max_lag_ms
FROM (
    SELECT quota_type, floor(grant_ms / 3600000)::BIGINT * 3600000 AS hour_ms,
        reply_ms - grant_ms AS lag_ms
    FROM granted LEFT JOIN first_replies USING (request_id)
)
GROUP BY quota_type, hour_ms
