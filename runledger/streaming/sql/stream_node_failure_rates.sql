WITH windowed AS (
    SELECT coalesce(node, 'unknown') AS node, launch_id, batch, exit_code,
           time_bucket(INTERVAL 6 HOURS, event_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM run_events
    WHERE kind = 'batch_exit' AND batch IS NOT NULL AND exit_code IS NOT NULL
)
SELECT node, window_start, count(DISTINCT (launch_id, batch)) AS exits,
       count(DISTINCT (launch_id, batch)) FILTER (exit_code <> 0) AS failures,
       failures / exits AS failure_rate
FROM windowed
GROUP BY node, window_start
