SELECT quota_type, client_id, count(*) AS requests, count(*) FILTER (is_expired) AS expired,
    count(grant_ms) AS granted, count(*) FILTER (wait_ms > 0) AS delayed,
    count(*) FILTER (expires_at_ms < grant_ms - 5000) AS stale,
    coalesce(sum(wait_ms), 0)::BIGINT AS total_wait_ms, max(wait_ms) AS max_wait_ms
FROM decided GROUP BY ALL
