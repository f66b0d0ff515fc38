WITH spans AS (SELECT * FROM granted WHERE wait_ms > 0),
depths AS (
    SELECT span.*, span.i - oldest.i + 1 AS waiting,
        span.arrival_ms > lag(span.grant_ms) OVER (
            PARTITION BY span.quota_type, span.client_id ORDER BY span.i) AS is_new
    FROM spans AS span
    ASOF JOIN (SELECT quota_type, client_id, grant_ms, min(i) AS i FROM spans GROUP BY ALL) oldest
        ON span.quota_type = oldest.quota_type AND span.client_id = oldest.client_id
        AND span.arrival_ms < oldest.grant_ms
),
episodes AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY quota_type, client_id ORDER BY i) AS n
    FROM depths
)
SELECT quota_type, client_id, min(arrival_ms) AS start_ms, max(grant_ms) AS end_ms,
    count(*) AS delayed, max(waiting) AS peak_waiting, max(wait_ms) AS max_wait_ms
FROM episodes GROUP BY quota_type, client_id, n
