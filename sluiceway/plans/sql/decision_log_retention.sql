SELECT event_date, quota_type, client_id, event,
    if(event_date > today - 7, request_id, NULL) AS request_id,
    count(*) AS events, min(event_ms) AS first_ms, max(event_ms) AS last_ms
FROM (
    SELECT *, if(event = 'granted', grant_ms, arrival_ms) AS event_ms,
        epoch_ms(event_ms)::DATE AS event_date,
        epoch_ms(max(arrival_ms) OVER ())::DATE AS today
    FROM decided
    JOIN (VALUES (true, 'expired'), (false, 'incoming'), (false, 'granted'))
        AS logged (is_expired, event) USING (is_expired)
)
GROUP BY ALL
