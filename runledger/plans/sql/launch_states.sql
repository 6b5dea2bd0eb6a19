WITH reported AS (
    SELECT launch_id,
           max(event_time) FILTER (kind = 'finish') AS finished_at,
           min(event_time) FILTER (kind IN ('setup_exit', 'batch_exit') AND exit_code <> 0) AS failed_at,
           min(event_time) + INTERVAL 48 HOUR AS deadline, max(event_time) AS last_event_at,
           max(max(event_time)) OVER () AS present
    FROM run_events
    GROUP BY launch_id
)
SELECT launch_id,
       CASE WHEN finished_at IS NOT NULL THEN 'finished'
            WHEN failed_at IS NOT NULL THEN 'failed'
            WHEN site = 'cluster' AND last_event_at <= deadline AND deadline < present THEN 'killed'
            ELSE 'running' END AS state,
       coalesce(finished_at, failed_at, CASE WHEN state = 'killed' THEN deadline ELSE present END) AS until
FROM reported
LEFT JOIN launches USING (launch_id)
