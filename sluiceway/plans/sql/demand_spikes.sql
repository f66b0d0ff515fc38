WITH hourly AS (
    SELECT quota_type, client_id, floor(arrival_ms / 3600000)::BIGINT AS h, count(*) AS requests
    FROM routed GROUP BY ALL
),
baselines AS (
    SELECT judged.*, coalesce(sum(earlier.requests), 0) AS total,
        24 * coalesce(sum(earlier.requests * earlier.requests), 0) - total * total AS spread
    FROM hourly AS judged
    LEFT JOIN hourly AS earlier
        ON earlier.quota_type = judged.quota_type AND earlier.client_id = judged.client_id
        AND earlier.h BETWEEN judged.h - 24 AND judged.h - 1
    WHERE judged.requests >= 50 AND judged.h >= (SELECT min(h) + 24 FROM hourly)
    GROUP BY judged.quota_type, judged.client_id, judged.h, judged.requests
)
SELECT quota_type, client_id, h * 3600000 AS hour_ms, requests, total / 24 AS baseline_mean,
    sqrt(spread) / 24 AS baseline_sd
FROM baselines WHERE 24 * requests - total > 4 * sqrt(spread)
