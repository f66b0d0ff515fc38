SELECT * EXCLUDE (landed_ms) FROM quota_requests
WHERE expires_at_ms IS NULL OR expires_at_ms >= arrival_ms - 5000
