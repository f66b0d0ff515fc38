SELECT request.request_key, count(*) AS requests, count(DISTINCT client_id) AS clients,
    count(DISTINCT source_cluster) AS clusters, min(arrival_ms) AS first_arrival_ms,
    max(arrival_ms) AS last_arrival_ms, likely.request_key AS likely_key
FROM quota_requests AS request
ANTI JOIN quota_policies USING (request_key)
LEFT JOIN quota_policies AS likely ON likely.request_key = translate(
    trim(request.request_key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY ALL
