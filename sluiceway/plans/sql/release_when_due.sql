SELECT request_id, quota_type, client_id, source_cluster, arrival_ms, grant_ms, wait_ms
FROM granted WHERE grant_ms < (SELECT max(arrival_ms) FROM admitted)
