WITH pieces AS (
    SELECT minute_ms, greatest(arrival_ms, minute_ms) AS from_ms,
        least(grant_ms, minute_ms + 60000) AS to_ms
    FROM (
        SELECT *,
            unnest(range(floor(arrival_ms / 60000)::BIGINT * 60000, grant_ms, 60000)) AS minute_ms
        FROM granted WHERE wait_ms > 0
    )
),
depths AS (
    SELECT *, sum(step) OVER (PARTITION BY minute_ms ORDER BY at_ms) AS waiting
    FROM (SELECT *, unnest([from_ms, to_ms]) AS at_ms, unnest([1, -1]) AS step FROM pieces)
)
SELECT minute_ms, max(waiting)::BIGINT AS peak_waiting,
    (sum(to_ms - from_ms) FILTER (step = 1))::BIGINT AS waited_ms
FROM depths GROUP BY ALL
