SELECT event_id, user_id, ts,
    to_hours(i // 3 * 24) + max(ts - to_hours(i // 3 * 24)) OVER (
        PARTITION BY user_id, i % 3 ORDER BY i) AS grant_ts,
    epoch_us(grant_ts) - epoch_us(ts) AS wait_us
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) - 1 AS i
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
