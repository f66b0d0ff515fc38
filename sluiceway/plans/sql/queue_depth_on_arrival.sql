SELECT request.request_id, request.quota_type, request.client_id, request.wait_ms,
    count(earlier.i) AS ahead, min_by(earlier.request_id, earlier.i) AS oldest_waiting_id
FROM granted AS request
LEFT JOIN (SELECT * FROM granted WHERE wait_ms > 0) AS earlier
    ON earlier.quota_type = request.quota_type AND earlier.client_id = request.client_id
    AND earlier.i < request.i AND earlier.grant_ms > request.arrival_ms
GROUP BY ALL
