SELECT request_id, quota_type, client_id, source_cluster, grant_ms, wait_ms,
    grant_ms - 5000 - expires_at_ms AS overdue_ms
FROM granted WHERE expires_at_ms < grant_ms - 5000
