SELECT request_id,
    CASE
        WHEN quota_requests.arrival_ms IS NULL THEN 'orphan'
        WHEN admitted.i IS NULL THEN if(seen IS NULL, 'ignored', 'unexpected')
        WHEN seen IS NULL THEN 'missing'
        ELSE if(seen = 1, 'answered', 'doubled')
    END AS status,
    coalesce(seen, 0) AS replies, first_reply_ms,
    first_reply_ms - quota_requests.arrival_ms AS latency_ms
FROM quota_requests
LEFT JOIN admitted USING (request_id)
FULL JOIN (
    SELECT request_id, count(DISTINCT reply_ms) AS seen, min(reply_ms) AS first_reply_ms
    FROM observed_replies WHERE request_id IS NOT NULL GROUP BY ALL
) USING (request_id)
