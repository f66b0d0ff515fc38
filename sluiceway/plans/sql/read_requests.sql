SELECT msg_partition, msg_offset, topic, request_key, arrival_ms,
    octet_length(msg_value)::INT AS payload_bytes
FROM opened_envelopes
