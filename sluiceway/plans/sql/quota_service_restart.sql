SELECT msg_partition, msg_offset, event, if(event = 'granted', grant_ms, arrival_ms) AS event_ms,
    quota_type, client_id, source_cluster
FROM decided_records
JOIN (VALUES ('expired', 'expired'), ('granted', 'incoming'), ('granted', 'granted'))
    AS logged (outcome, event) USING (outcome)
