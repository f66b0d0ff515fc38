SELECT request_id, event, level, if(event = 'granted', grant_ms, arrival_ms) AS event_ms,
    quota_type, client_id, source_cluster,
    printf(line, quota_type, client_id, coalesce(source_cluster, 'null')) AS message
FROM decided
JOIN (VALUES
    (true, 'expired', 'INFO',
        'Incoming expired ''%s'' quota request from client ''%s'' in cluster %s, ignoring'),
    (false, 'incoming', 'DEBUG', 'Incoming ''%s'' quota request from client ''%s'' in cluster %s'),
    (false, 'granted', 'DEBUG', 'Granted ''%s'' quota request for client ''%s'' in cluster %s')
) AS logged (is_expired, event, level, line) USING (is_expired)
