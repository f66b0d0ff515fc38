SELECT msg_partition, msg_offset, expires_at_ms, is_malformed FROM decoded_envelopes
