SELECT request_id, quota_type, client_id, source_cluster, arrival_ms,
    arrival_ms + 30000 AS timeout_ms
FROM admitted
WHERE NOT EXISTS (
    SELECT 1 FROM observed_replies AS reply
    WHERE reply.request_id = admitted.request_id
        AND reply_ms BETWEEN arrival_ms AND arrival_ms + 30000
)
