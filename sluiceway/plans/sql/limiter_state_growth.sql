WITH busy AS (
    SELECT DISTINCT (quota_type, client_id) AS limiter, floor(arrival_ms / 3600000)::BIGINT AS h
    FROM admitted
),
births AS (SELECT limiter, min(h) AS h FROM busy GROUP BY limiter),
grid AS (SELECT unnest(generate_series(min(h), max(h))) AS this FROM busy),
counted AS (
    SELECT this * 3600000 AS hour_ms,
        (SELECT count(*) FROM births WHERE h = this) AS created,
        (SELECT count(*) FROM births WHERE h <= this) AS limiters,
        (SELECT count(DISTINCT limiter) FROM busy WHERE h BETWEEN this - 23 AND this) AS active
    FROM grid
)
SELECT *, limiters - active AS idle FROM counted
