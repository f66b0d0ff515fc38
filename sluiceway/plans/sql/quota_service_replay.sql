SELECT msg_partition, msg_offset, quota_type, client_id, source_cluster, arrival_ms, outcome,
    grant_ms
FROM decided_records
