SELECT quota_type, arrival_date, client_id,
    (sum(n) OVER (PARTITION BY quota_type, arrival_date))::BIGINT AS day_requests,
    n AS estimated_requests
FROM (
    SELECT quota_type, epoch_ms(arrival_ms)::DATE AS arrival_date, client_id, count(*) AS n
    FROM routed GROUP BY ALL
)
QUALIFY n * 100 > day_requests
