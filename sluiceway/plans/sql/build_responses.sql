SELECT quota_type AS key, NULL::VARCHAR AS value,
    concat('request_id=', request_id, ', client_id=', client_id,
        ', source_cluster', '=' || source_cluster, ', grant_ms=', grant_ms) AS headers
FROM granted
