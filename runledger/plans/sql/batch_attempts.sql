WITH earliest AS (
    SELECT * FROM run_events
    WHERE batch IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY launch_id, batch, kind ORDER BY event_time, event_id) = 1
)
SELECT launch_id, batch, coalesce(s.node, e.node) AS node,
       s.event_time AS started_at, e.event_time AS ended_at, e.exit_code,
       CASE WHEN e.event_id IS NULL THEN 'no_exit'
            WHEN e.exit_code IS NULL THEN 'unknown'
            WHEN e.exit_code = 0 THEN 'succeeded'
            ELSE 'failed' END AS outcome,
       CASE WHEN ended_at >= started_at
            THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END AS seconds
FROM (FROM earliest WHERE kind = 'batch_start') s
FULL JOIN (FROM earliest WHERE kind = 'batch_exit') e USING (launch_id, batch)
