SELECT request_id, quota_type, client_id,
    if(epoch_ms(arrival_ms)::DATE < epoch_ms(max(arrival_ms) OVER ())::DATE, 'batch', 'stream')
        AS phase,
    grant_ms, wait_ms
FROM granted
