SELECT epoch_ms(date_trunc('minute', epoch_ms(arrival_ms))) AS minute_ms,
    if(request_key IN ('global', 'identify'), request_key, 'other') AS quota_type,
    count(*) AS records,
    count(*) FILTER (msg_value IS NULL) AS null_payloads,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT ON (msg_partition, msg_offset) * FROM opened_envelopes)
GROUP BY ALL
