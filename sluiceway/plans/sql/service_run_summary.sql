SELECT run_id,
    CASE
        WHEN bool_or(message = 'Error initializing Kafka') THEN 'failed'
        WHEN bool_or(message = 'Initialization done!') THEN 'started'
        ELSE 'unknown'
    END AS start_status,
    count(*) AS lines, min(event_ms) AS first_ms, max(event_ms) AS last_ms,
    count(*) FILTER (event = 'expired') AS expired,
    count(*) FILTER (event = 'incoming') AS incoming,
    count(*) FILTER (event = 'granted') AS granted,
    greatest(incoming - granted, 0) AS unanswered
FROM log_lines GROUP BY run_id
