SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(DISTINCT msg_offset) AS records, count(*) - records AS copies,
    count(*) FILTER (gap > 0) AS gaps, last_offset - first_offset + 1 - records AS missing,
    greatest(max(gap), 0) AS longest_gap
FROM (
    SELECT *, msg_offset - 1 - lag(msg_offset) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset) AS gap
    FROM request_envelopes
)
GROUP BY msg_partition
