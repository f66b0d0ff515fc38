SELECT request_id, quota_type, client_id, source_cluster, grant_ms, false AS has_payload
FROM granted
