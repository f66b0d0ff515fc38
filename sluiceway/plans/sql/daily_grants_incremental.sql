SELECT request_id, epoch_ms(arrival_ms)::DATE AS arrival_date, quota_type, client_id, grant_ms,
    wait_ms
FROM granted
