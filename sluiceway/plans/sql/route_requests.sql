SELECT request_id, quota_type, client_id, burst, period_ms
FROM quota_requests JOIN quota_policies USING (request_key)
WHERE burst >= 1 AND period_ms >= 1
