SELECT msg_partition, msg_offset, quota_type, client_id, source_cluster, grant_ms
FROM decided_records WHERE outcome = 'granted'
