SELECT msg_partition, msg_offset, client_id, source_cluster FROM opened_envelopes
