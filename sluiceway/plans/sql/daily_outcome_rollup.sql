SELECT (3 - bit_count(grouping(arrival_date, quota_type, source_cluster)))::INT AS depth,
    arrival_date, quota_type, source_cluster,
    count(*) AS requests, count(DISTINCT client_id) AS clients,
    count(*) FILTER (is_expired) AS expired, count(*) FILTER (wait_ms > 0) AS delayed,
    coalesce(sum(wait_ms), 0)::BIGINT AS total_wait_ms
FROM (SELECT *, epoch_ms(arrival_ms)::DATE AS arrival_date FROM decided)
GROUP BY ROLLUP (arrival_date, quota_type, source_cluster)
HAVING requests > 0
