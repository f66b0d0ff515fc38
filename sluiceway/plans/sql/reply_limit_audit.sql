SELECT DISTINCT quota_type, client_id, reply_ms, replies_in_period,
    replies_in_period - burst AS excess,
    EXISTS (
        SELECT 1 FROM service_restarts
        WHERE restarted_ms > reply_ms - period_ms AND restarted_ms <= reply_ms
    ) AS after_restart
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY quota_type, client_id ORDER BY reply_ms
        RANGE BETWEEN period_ms - 1 PRECEDING AND CURRENT ROW) AS replies_in_period
    FROM (SELECT DISTINCT * FROM observed_replies WHERE client_id IS NOT NULL)
    JOIN standard_policies USING (quota_type)
)
WHERE replies_in_period > burst
