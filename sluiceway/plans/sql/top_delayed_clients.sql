SELECT arrival_date, quota_type,
    row_number() OVER (per_day ORDER BY total_wait_ms DESC, client_id)::INT AS place,
    client_id, delayed, total_wait_ms, total_wait_ms / sum(total_wait_ms) OVER per_day AS wait_share
FROM (
    SELECT epoch_ms(arrival_ms)::DATE AS arrival_date, quota_type, client_id, count(*) AS delayed,
        sum(wait_ms)::BIGINT AS total_wait_ms
    FROM granted WHERE wait_ms > 0 GROUP BY ALL
)
WINDOW per_day AS (PARTITION BY arrival_date, quota_type)
QUALIFY place <= 10
