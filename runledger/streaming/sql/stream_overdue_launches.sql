WITH started AS (
    SELECT launch_id, min(event_time) AS started_at, started_at + INTERVAL 48 HOURS AS deadline
    FROM run_events
    WHERE kind = 'start'
    GROUP BY launch_id
)
SELECT launch_id, started_at, deadline, max(batch) FILTER (kind = 'batch_start') AS last_batch
FROM started
JOIN run_events USING (launch_id)
WHERE event_time <= deadline AND deadline < (SELECT max(event_time) FROM run_events)
GROUP BY launch_id, started_at, deadline
HAVING count(*) FILTER (
    kind = 'finish' OR (kind IN ('setup_exit', 'batch_exit') AND exit_code <> 0)) = 0
