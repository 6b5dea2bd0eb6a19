SELECT launch_id,
       CASE WHEN bool_or(kind = 'finish') THEN 'finished'
            WHEN bool_or(kind IN ('setup_exit', 'batch_exit') AND exit_code <> 0) THEN 'failed'
            ELSE 'open' END AS state,
       count(DISTINCT batch) FILTER (kind = 'batch_start') AS batches_started,
       count(DISTINCT batch) FILTER (kind = 'batch_exit' AND exit_code = 0) AS batches_succeeded,
       min(event_time) AS first_event_at, max(event_time) AS last_event_at
FROM run_events
GROUP BY launch_id
