-- uses: plan_batches
WITH reports AS (
    SELECT launch_id, batch, list(exit_code) FILTER (kind = 'batch_exit') AS codes
    FROM run_events
    WHERE kind IN ('batch_start', 'batch_exit')
    GROUP BY ALL
)
SELECT p.launch_id, p.batch, scenario, batch_seed,
       CASE WHEN list_count(codes) > 0 THEN 'failed'
            WHEN r.batch IS NOT NULL THEN 'interrupted'
            ELSE 'not_reached' END AS state
FROM plan_batches p
LEFT JOIN reports r ON r.launch_id = p.launch_id AND r.batch = p.batch
WHERE p.launch_id IN (SELECT launch_id FROM run_events)
  AND p.launch_id NOT IN (SELECT launch_id FROM run_events WHERE kind = 'finish')
  AND list_contains(codes, 0) IS NOT TRUE
