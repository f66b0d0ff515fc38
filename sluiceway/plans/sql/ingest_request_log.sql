SELECT DISTINCT *, if(is_malformed OR client_id IS NULL, 'quarantine', 'requests') AS stored_in
FROM decoded_envelopes
